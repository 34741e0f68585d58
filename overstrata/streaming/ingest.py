"""Streaming ingestion and cleaning of raw extract rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from overstrata.functions.numeric import total
from overstrata.operators.aggregation import aggregate
from overstrata.schema import ACCOUNT_TYPES, PER_EXTRACT, STANDARD_ALIASES
from overstrata.sources.cleaning import clean_accounts
from overstrata.streaming.files import Inbox

_TYPED_COLUMNS_DDL = ", ".join(
    f"{column} {ACCOUNT_TYPES[column]}" for column in STANDARD_ALIASES.values()
)
_SCHEMA = f"row_id bigint, source_file string, {_TYPED_COLUMNS_DDL}, year_opened int"


@dataclass(frozen=True)
class ExtractIngest:
    """A streaming job that cleans raw rows and appends them to the account table under ``root``.

    Each row is written exactly once, even across restarts: the file source logs the files in each
    batch, and the file sink exposes only committed batches to readers. The query is stateless.
    """

    spark: SparkSession
    root: str
    zero_fill: bool = True
    date_formats: Sequence[str] = ()

    def start(self, source: Inbox) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        raw_df = source.read(self.spark, "raw_accounts")
        clean_df = clean_accounts(
            raw_df, zero_fill=self.zero_fill, date_formats=self.date_formats
        )
        writer = clean_df.writeStream.format("parquet").option(
            "path", f"{self.root}/accounts"
        )
        return source.start(writer, self.root)

    def read(self) -> DataFrame:
        """Read the accounts ingested so far."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.root}/accounts")

    def control_totals(self) -> DataFrame:
        """Return per-extract counts and sums to reconcile against the bank's reported totals."""
        return aggregate(
            self.read(),
            PER_EXTRACT,
            {
                "row_count": "count(*)",
                "accounts": "count(acct_no)",
                "dated_rows": "count(open_date)",
                "items": total("total_items"),
                "paid": total("paid_items"),
                "deposits": total("deposit_count"),
            },
        )
