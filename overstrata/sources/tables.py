"""Schemas and readers for the input tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.schema import ACCOUNT_TYPES, STANDARD_ALIASES
from overstrata.sources.deliveries import Delivery
from overstrata.sources.headers import collect_aliases

_ACCOUNT_DDL = ", ".join(
    f"{column} {data_type}" for column, data_type in ACCOUNT_TYPES.items()
)
_RAW_COLUMNS_DDL = ", ".join(f"{header} string" for header in STANDARD_ALIASES)

SCHEMAS = {
    # Each client's initial extract, typed but not cleaned.
    "deposit_accounts": f"row_id bigint, client_id string, {_ACCOUNT_DDL}",
    # Subsequent month-end account snapshots, including corrections and redeliveries.
    "account_refreshes": (
        f"refresh_id bigint, client_id string, as_of date, received_at timestamp, {_ACCOUNT_DDL}"
    ),
    # Extracts with standard headers, as raw strings.
    "raw_accounts": f"row_id bigint, source_file string, {_RAW_COLUMNS_DDL}",
    # Extracts with bank-specific headers, split into header lines and data lines.
    "extract_files": (
        "file_id bigint, source_file string, received_at timestamp, header_line string"
    ),
    "extract_lines": "file_id bigint, line_no bigint, line string",
    # Accepted header spellings.
    "header_aliases": "header_key string, column_name string",
    # Per-client run configuration.
    "bank_profiles": (
        "client_id string, bank_name string, open_codes array<string>,"
        " personal_codes array<string>, business_codes array<string>, zero_fill boolean,"
        " report_date date"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, stored_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, which avoids a Spark job for schema inference.

    With ``stored_columns``, the schema is inferred from the files instead, for analyses that adapt
    to the available columns.
    """
    reader = spark.read if stored_columns else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_accounts(
    spark: SparkSession, data_dir: str, *, stored_columns: bool = False
) -> DataFrame:
    """Read ``deposit_accounts``, the input to most analyses."""
    return read_table(
        spark, data_dir, "deposit_accounts", stored_columns=stored_columns
    )


def read_aliases(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read ``header_aliases`` as a mapping from header key to account column."""
    return collect_aliases(read_table(spark, data_dir, "header_aliases"))


def read_stored_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Parse the delivery stored in the ``extract_files`` and ``extract_lines`` tables."""
    return Delivery.parse(
        read_table(spark, data_dir, "extract_files"),
        read_table(spark, data_dir, "extract_lines"),
        read_aliases(spark, data_dir),
    )
