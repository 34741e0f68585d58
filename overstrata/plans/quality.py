"""Profiling and quality checks for ``deposit_accounts`` by client and ``raw_accounts`` by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import quality, vintage
from overstrata.cohorts import VINTAGE_CODES
from overstrata.schema import PER_EXTRACT, STANDARD_ALIASES
from overstrata.sources.tables import read_accounts, read_table


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each client's extract."""
    return quality.preview(read_accounts(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw extract's row count, column positions and inferred column types."""
    raw_df = read_table(spark, data_dir, "raw_accounts")
    return quality.cell_profile(raw_df, list(STANDARD_ALIASES), PER_EXTRACT)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain nulls in each client's extract."""
    return quality.null_profile(read_accounts(spark, data_dir))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load validation metrics: rows with items, total spend and active accounts."""
    return quality.key_metrics(read_accounts(spark, data_dir))


def code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct status, account type and Reg E codes for each client."""
    return quality.code_domains(read_accounts(spark, data_dir))


def cohort_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report code frequencies to diagnose clients whose Reg E vintage cohort is empty."""
    cohort = vintage.vintage_by_flag(VINTAGE_CODES.personal).cohort
    return quality.empty_cohort_diagnostics(read_accounts(spark, data_dir), cohort)


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cleaning would silently coerce to 0 or null, for the bank to correct."""
    return quality.find_cast_failures(
        read_table(spark, data_dir, "raw_accounts"), PER_EXTRACT
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row, non-null and distinct account counts, and total vs. paid + returned items."""
    return quality.count_reconciliation(read_accounts(spark, data_dir))
