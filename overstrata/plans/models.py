"""Segmentation and propensity scoring of open ``deposit_accounts``, trained across all clients.

Each query fits its model eagerly and saves it to a new directory under ``spark.checkpoint.dir``.
To retain a model, call the underlying function in ``models`` with your own output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses.features import add_features
from overstrata.analyses.kpis import Portfolio
from overstrata.cohorts import ANY_CODES
from overstrata.models import propensity
from overstrata.models.segments import segment_accounts
from overstrata.schema import PER_CLIENT
from overstrata.session import scratch_folder
from overstrata.sources.tables import read_accounts

_SCORE_COLUMNS = ("row_id", "client_id", "label", "is_holdout", "probability")


def _segment_open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    open_accounts_df = read_accounts(spark, data_dir).where(ANY_CODES.open.condition)
    return segment_accounts(open_accounts_df, scratch_folder(spark, "segments"))


def _scored(
    spark: SparkSession, data_dir: str, target: propensity.ModelTarget
) -> DataFrame:
    output_dir = scratch_folder(spark, "propensity")
    return propensity.train_and_score(
        read_accounts(spark, data_dir), target, output_dir
    )


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster open accounts into six segments by balance, deposits, card usage and item count."""
    return _segment_open_accounts(spark, data_dir).selectExpr(
        "row_id", "client_id", "segment_no"
    )


def behavior_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten overdraft KPIs for open accounts per client and behavioral segment."""
    return Portfolio.of(add_features(_segment_open_accounts(spark, data_dir))).kpis(
        by="segment_no"
    )


def frequent_user_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open account's probability of frequent overdraft use from its other columns."""
    return _scored(spark, data_dir, propensity.FREQUENT_USER).selectExpr(
        *_SCORE_COLUMNS
    )


def opt_in_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open personal account's probability of having opted in under Reg E."""
    return _scored(spark, data_dir, propensity.OPT_IN).selectExpr(*_SCORE_COLUMNS)


def estimated_opt_in_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's opt-in rate, imputing missing or unparseable flags with the model."""
    return propensity.estimate_rates(
        _scored(spark, data_dir, propensity.OPT_IN), PER_CLIENT
    )
