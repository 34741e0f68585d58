"""Account features and per-client KPI tables, computed over all rows of ``deposit_accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import display
from overstrata.analyses.features import feature_definitions, add_features
from overstrata.analyses.kpis import Portfolio
from overstrata.sources.tables import read_accounts


def _load_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    return Portfolio.of(add_features(read_accounts(spark, data_dir)))


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive usage metrics, risk flags, frequency band and opt-in status for each account row."""
    features_df = add_features(read_accounts(spark, data_dir))
    return features_df.selectExpr(
        "row_id", "client_id", "acct_no", *feature_definitions()
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten overdraft KPIs for each client's full portfolio."""
    return _load_portfolio(spark, data_dir).kpis()


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdraft KPIs per client and customer segment."""
    return _load_portfolio(spark, data_dir).kpis(by="segment")


def frequency_band_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdraft KPIs per client and overdraft frequency band."""
    return _load_portfolio(spark, data_dir).kpis(by="od_frequency_band")


def risk_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequent-user, high-return and low-balance overdraft flags per client."""
    return _load_portfolio(spark, data_dir).risk_flags()


def od_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's rows in all five overdraft frequency bands, including empty bands."""
    return _load_portfolio(spark, data_dir).frequency_distribution()


def paid_vs_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid and returned items per client."""
    return _load_portfolio(spark, data_dir).paid_vs_returned()


def frequent_user_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of frequent overdraft users per client and customer segment."""
    return _load_portfolio(spark, data_dir).frequent_user_rate()


def display_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each client's headline metrics in the executive, screen, sheet and plain styles."""
    metrics_df = display.headline_metrics(read_accounts(spark, data_dir))
    return display.format_metrics_by_style(
        metrics_df, ["executive", "screen", "sheet", "plain"]
    )
