"""Compute account features, KPI tables and risk flag counts from delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses.features import RiskLimits, add_features
from overstrata.analyses.kpis import Portfolio
from overstrata.jobs.intake import load_delivery, write_intake
from overstrata.schema import PER_FILE
from overstrata.session import run_concurrently, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.deliveries import Delivery

FEATURES = "account_features"


def run_risk_kpis(
    spark: SparkSession,
    source: str | Delivery,
    output: str,
    *,
    limits: RiskLimits = RiskLimits(),
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> ReportStore:
    """Write row-level account features and a bundle of seven summaries for each file.

    ``source`` is a path to CSV files or a parsed delivery. Missing columns are filled with nulls.
    Unusable files and lines are written to ``intake`` and ``quarantine``. A rerun overwrites all
    output for these files and preserves the output for other files.
    """
    store = ReportStore(spark, output)
    with temporary_stages(spark):
        delivery = load_delivery(spark, source, multiline)
        file_ids_df = delivery.layouts.select("file_id")
        accounts_df = clean_accounts(delivery.cells(), date_formats=date_formats)
        features_df = add_features(accounts_df, limits)
        run_concurrently(
            spark,
            [
                lambda: store.replace_rows(FEATURES, features_df, file_ids_df),
                lambda: Book.of(_build_summaries(features_df), "file_id").replace(
                    store, file_ids_df
                ),
                lambda: write_intake(
                    store, delivery, {"validation": delivery.validation()}
                ),
            ],
        )
    return store


def _build_summaries(features_df: DataFrame) -> dict[str, DataFrame]:
    portfolio = Portfolio.of(features_df, PER_FILE).condensed()
    return {
        "portfolio_kpis": portfolio.kpis(),
        "segment_kpis": portfolio.kpis(by="segment"),
        "frequency_band_kpis": portfolio.kpis(by="od_frequency_band"),
        "risk_flag_summary": portfolio.risk_flags(),
        "od_frequency_distribution": portfolio.frequency_distribution(),
        "paid_vs_returned": portfolio.paid_vs_returned(),
        "frequent_user_rate": portfolio.frequent_user_rate(),
    }
