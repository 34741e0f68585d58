"""Per-client stratification tables built from ``deposit_accounts``.

Every table numbers its rows in ``row_no`` and ends with a total row. Each query's code set
defines which statuses and flags count as open, personal and business (see ``cohorts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import products, reports, vintage
from overstrata.analyses.own_codes import CLIENT_CODES, apply_client_profiles
from overstrata.cohorts import (
    ANY_CODES,
    DIGIT_CODES,
    DIGIT_STATUS_CODES,
    LETTER_CODES,
    VINTAGE_CODES,
)
from overstrata.operators.declarations import Stratification
from overstrata.operators.stratify import stratify
from overstrata.sources.tables import read_accounts, read_table


def _table(spark: SparkSession, data_dir: str, report: Stratification) -> DataFrame:
    return stratify(read_accounts(spark, data_dir), report)


def account_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account counts, items and pay ratio for all accounts by status."""
    return _table(spark, data_dir, reports.status_summary(LETTER_CODES.everyone))


def account_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open accounts by type: personal, business and other."""
    return _table(spark, data_dir, reports.type_summary(LETTER_CODES.open))


def personal_deposit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of open personal accounts by monthly deposit count."""
    return _table(spark, data_dir, reports.deposit_distribution(LETTER_CODES.personal))


def business_deposit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of open business accounts by monthly deposit count."""
    return _table(spark, data_dir, reports.deposit_distribution(LETTER_CODES.business))


def personal_nsf_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and item shares for open personal accounts, binned by items presented."""
    return _table(spark, data_dir, reports.nsf_volume(LETTER_CODES.personal))


def business_nsf_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and item shares for open business accounts, binned by items presented."""
    return _table(spark, data_dir, reports.nsf_volume(LETTER_CODES.business))


def personal_nsf_pay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of items paid for open personal accounts, by NSF bin."""
    return _table(spark, data_dir, reports.nsf_pay_rate(LETTER_CODES.personal))


def business_nsf_pay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of items paid for open business accounts, by NSF bin."""
    return _table(spark, data_dir, reports.nsf_pay_rate(LETTER_CODES.business))


def personal_nsf_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposits, limits, card usage and pay rate for personal accounts by NSF bin."""
    return _table(spark, data_dir, reports.nsf_behavior(LETTER_CODES.personal))


def business_nsf_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposits, limits, card usage and pay rate for business accounts by NSF bin."""
    return _table(spark, data_dir, reports.nsf_behavior(LETTER_CODES.business))


def personal_od_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open personal accounts by overdraft program status."""
    return _table(spark, data_dir, reports.od_status(LETTER_CODES.personal))


def business_od_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open business accounts by overdraft program status."""
    return _table(spark, data_dir, reports.od_status(LETTER_CODES.business))


def reg_e_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of open personal accounts by Reg E flag."""
    return _table(spark, data_dir, reports.reg_e_distribution(LETTER_CODES.personal))


def personal_od_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open personal accounts by overdraft limit, treating a null limit as 0."""
    return _table(spark, data_dir, reports.od_limit(LETTER_CODES.personal))


def reg_e_by_year_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opt-in percentage of open personal accounts by year opened."""
    return _table(spark, data_dir, vintage.opt_in_by_year(LETTER_CODES.personal))


def account_type_deposit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open accounts by raw type, with the mean and median of available deposit columns."""
    accounts_df = read_accounts(spark, data_dir, stored_columns=True)
    return stratify(accounts_df, reports.type_deposit_profile(DIGIT_CODES.open))


def personal_deposit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median deposits for open personal accounts with a non-null deposit count."""
    return _table(spark, data_dir, reports.deposit_medians(DIGIT_CODES.personal))


def business_deposit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median deposits for open business accounts with a non-null deposit count."""
    return _table(spark, data_dir, reports.deposit_medians(DIGIT_CODES.business))


def personal_nsf_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay ratio by NSF bin for open personal accounts with a non-null item count."""
    return _table(spark, data_dir, reports.nsf_pay_ratio(DIGIT_CODES.personal))


def business_nsf_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay ratio by NSF bin for open business accounts with a non-null item count."""
    return _table(spark, data_dir, reports.nsf_pay_ratio(DIGIT_CODES.business))


def personal_nsf_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``personal_nsf_pay_ratio`` with means of available deposit, limit and card columns."""
    accounts_df = read_accounts(spark, data_dir, stored_columns=True)
    return stratify(accounts_df, reports.nsf_metrics(DIGIT_CODES.personal))


def personal_stat_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded shares and pay ratio for open personal accounts by overdraft status."""
    return _table(spark, data_dir, reports.stat_code(DIGIT_STATUS_CODES.personal))


def business_stat_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded shares and pay ratio for open business accounts by overdraft status."""
    return _table(spark, data_dir, reports.stat_code(DIGIT_STATUS_CODES.business))


def personal_reg_e_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open personal accounts by program eligibility and Reg E flag."""
    return _table(
        spark, data_dir, reports.reg_e_eligibility(DIGIT_STATUS_CODES.personal)
    )


def business_reg_e_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open business accounts by program eligibility and Reg E flag (unrounded shares)."""
    report = reports.reg_e_eligibility(DIGIT_STATUS_CODES.business, digits=None)
    return _table(spark, data_dir, report)


def personal_od_limit_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open personal accounts by overdraft limit, excluding null limits."""
    cohort = DIGIT_STATUS_CODES.personal.with_known("od_limit")
    return _table(spark, data_dir, reports.od_limit_detail(cohort))


def business_od_limit_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open business accounts by overdraft limit, excluding null limits."""
    cohort = DIGIT_STATUS_CODES.business.with_known("od_limit")
    return _table(spark, data_dir, reports.od_limit_detail(cohort))


def personal_od_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``personal_od_limit_known``, including null-limit accounts in the total row's means."""
    return _table(spark, data_dir, reports.od_limit_detail(DIGIT_STATUS_CODES.personal))


def reg_e_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize personal-account items, pay ratio, deposits, limits and swipes by Reg E flag."""
    return _table(spark, data_dir, reports.reg_e_behavior(DIGIT_STATUS_CODES.personal))


def reg_e_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate open personal accounts by year opened and each observed Reg E flag.

    The result is in long format, with one row per cell.
    """
    return _table(spark, data_dir, vintage.vintage_by_flag(VINTAGE_CODES.personal))


def reg_e_vintage_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ``reg_e_vintage`` to one row per year, with each client's flags as arrays."""
    return vintage.pivot_flags_to_arrays(reg_e_vintage(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open accounts, frequent users, items and pay ratio by deposit product."""
    return products.product_summary(read_accounts(spark, data_dir), ANY_CODES.open)


def custom_band_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify open accounts by average balance, as an example of a user-defined report."""
    report = reports.custom_bands(
        cohort=ANY_CODES.open,
        column="avg_bal",
        edges=(-1000, 0, 100, 1000, 10_000, 100_000),
        labels=("overdrawn", "low", "modest", "solid", "high"),
        measures=[
            reports.ACCOUNTS,
            reports.ITEMS,
            reports.PAID,
            reports.avg_swipes(),
            reports.pct_accounts(),
            reports.pct_items(),
            reports.pay_ratio(),
        ],
    )
    return _table(spark, data_dir, report)


def personal_nsf_behavior_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``personal_nsf_behavior`` using each client's codes and zero-fill setting."""
    bank_profiles_df = read_table(spark, data_dir, "bank_profiles")
    accounts_df = apply_client_profiles(
        read_accounts(spark, data_dir), bank_profiles_df
    )
    return stratify(accounts_df, reports.nsf_behavior(CLIENT_CODES.personal))
