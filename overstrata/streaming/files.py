"""Structured Streaming file source for landing folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from overstrata.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing folder of Parquet files, with its rate limit and trigger settings.

    Attributes:
        path: The folder to read recursively. Files must be placed in it atomically.
        max_files: Maximum files per micro-batch, which limits batch size when there is a backlog.
        interval: The trigger interval, such as ``"5 minutes"``. If None, the query processes all
            available files and stops, which suits scheduled jobs.
    """

    path: str
    max_files: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(
            maxFilesPerTrigger=self.max_files, recursiveFileLookup=True
        )
        return reader.parquet(self.path)

    def start(self, writer: DataStreamWriter, root: str) -> StreamingQuery:
        """Start or resume a query, checkpointing next to its output to keep the two in sync."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )
