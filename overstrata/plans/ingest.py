"""Queries that read, validate and clean extracts stored as tables of raw lines or cells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import cover
from overstrata.operators.aggregation import aggregate
from overstrata.schema import PER_EXTRACT
from overstrata.sources import headers
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.tables import read_aliases, read_stored_delivery, read_table

# Cover date used when a client's profile has no report date.
DEFAULT_REPORT_DATE = date(2026, 4, 20)


def read_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all accepted files as strings, mapping headers to the account columns."""
    return read_stored_delivery(spark, data_dir).cells()


def extract_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's headers to account columns, identifying unknown and colliding headers."""
    files_df = read_table(spark, data_dir, "extract_files")
    return headers.header_mapping(
        headers.resolve_file_layouts(files_df, read_aliases(spark, data_dir))
    )


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's missing and duplicate columns, and its line counts by parse status."""
    return read_stored_delivery(spark, data_dir).validation()


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line with its file and rejection reason, to send back to the bank."""
    return read_stored_delivery(spark, data_dir).quarantine()


def clean_accounts_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw accounts to the account schema, filling missing or unparseable numbers with 0."""
    return clean_accounts(read_table(spark, data_dir, "raw_accounts"), zero_fill=True)


def clean_accounts_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw accounts to the account schema, leaving missing or unparseable numbers null."""
    return clean_accounts(read_table(spark, data_dir, "raw_accounts"))


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw extract's cover record: client, file, row count, report date and period."""
    raw_df = read_table(spark, data_dir, "raw_accounts")
    return cover.report_manifest(
        aggregate(raw_df, PER_EXTRACT, {"row_count": "count(*)"}),
        DEFAULT_REPORT_DATE,
        read_table(spark, data_dir, "bank_profiles"),
    )
