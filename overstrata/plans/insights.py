"""Per-client insights, each derived from one stratification of ``deposit_accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import commentary, insights, reports
from overstrata.cohorts import DIGIT_CODES, DIGIT_STATUS_CODES
from overstrata.operators.declarations import Stratification
from overstrata.operators.stratify import stratify
from overstrata.sources.tables import read_accounts


def _table(spark: SparkSession, data_dir: str, report: Stratification) -> DataFrame:
    return stratify(
        read_accounts(spark, data_dir), report, mark_totals=True, skip_empty=True
    )


def _build_nsf_pay_ratio_by_cohort(
    spark: SparkSession, data_dir: str, skip_empty: bool = True
) -> DataFrame:
    return insights.stratify_both_cohorts(
        read_accounts(spark, data_dir),
        reports.nsf_pay_ratio,
        DIGIT_CODES,
        skip_empty=skip_empty,
    )


def item_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts per account status, split into paid and returned."""
    status_summary_df = _table(
        spark, data_dir, reports.status_summary(DIGIT_CODES.everyone)
    )
    return insights.item_disposition(status_summary_df)


def top_statuses_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three account statuses with the largest share of items."""
    status_summary_df = _table(
        spark, data_dir, reports.status_summary(DIGIT_CODES.everyone)
    )
    return insights.top_statuses(status_summary_df)


def item_disproportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the types of open account with a disproportionately high or low share of items."""
    type_volume_df = _table(spark, data_dir, reports.type_volume(DIGIT_CODES.open))
    return insights.item_disproportion(type_volume_df)


def deposit_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposit counts per cohort: top bin, zero and high-frequency shares, and mean."""
    accounts_df = read_accounts(spark, data_dir)
    distribution_df = insights.stratify_both_cohorts(
        accounts_df, reports.deposit_distribution, DIGIT_CODES
    )
    return insights.deposit_insights(distribution_df)


def nsf_tail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's count and share of open accounts with no items and with 37 or more."""
    return insights.nsf_tail_shares(_build_nsf_pay_ratio_by_cohort(spark, data_dir))


def nsf_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two NSF bins with the largest share of items among open personal accounts."""
    nsf_volume_df = _table(
        spark, data_dir, reports.known_nsf_volume(DIGIT_CODES.personal)
    )
    return insights.nsf_concentration(nsf_volume_df)


def zero_nsf_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shares of business and personal accounts that have no items."""
    return insights.zero_nsf_gap(_build_nsf_pay_ratio_by_cohort(spark, data_dir))


def pay_ratio_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NSF bin's pay ratio alongside its cohort's overall pay ratio."""
    return insights.pay_ratio_by_bin(_build_nsf_pay_ratio_by_cohort(spark, data_dir))


def pay_ratio_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's business and personal pay ratios."""
    return insights.pay_ratio_gap(
        _build_nsf_pay_ratio_by_cohort(spark, data_dir, skip_empty=False)
    )


def nsf_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deposits and card swipes of personal accounts with no items and with 49 or more."""
    metrics_df = _table(spark, data_dir, reports.nsf_metrics(DIGIT_CODES.personal))
    return insights.nsf_extremes(metrics_df)


def od_limit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series of mean deposit count and total items by overdraft limit."""
    cohort = DIGIT_STATUS_CODES.personal.with_known("od_limit")
    return insights.od_limit_series(
        _table(spark, data_dir, reports.od_limit_detail(cohort))
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the main findings of this module's queries as numbered sentences per client."""
    return commentary.key_findings(read_accounts(spark, data_dir))
