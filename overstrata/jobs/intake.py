"""Shared ingestion steps for jobs that read files with bank-specific headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from overstrata.session import run_concurrently
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources.csv_files import read_delivery
from overstrata.sources.deliveries import Delivery
from overstrata.sources.headers import header_mapping, rejected_files

INTAKE = "intake"
QUARANTINE = "quarantine"


def load_delivery(
    spark: SparkSession, files: str | Delivery, multiline: bool = False
) -> Delivery:
    """Return a staged delivery, so lines are parsed only once however many outputs read them."""
    if isinstance(files, str):
        return read_delivery(spark, files, multiline=multiline)
    return files.staged()


def write_intake(
    store: ReportStore, delivery: Delivery, checks: Mapping[str, DataFrame]
) -> None:
    """Write audit logs for the delivery's headers, files and lines, preserving other deliveries'.

    Each file gets an ``intake`` bundle with its ``header_mapping``, its entry in ``rejected_files``
    and the given checks. Its malformed lines are written to ``quarantine``.
    """
    logs = {
        "header_mapping": header_mapping(delivery.layouts),
        "rejected_files": rejected_files(delivery.layouts),
        **checks,
    }
    run_concurrently(
        store.spark,
        [
            lambda: Book.of(logs, "file_id").write(store, INTAKE, keep_others=True),
            lambda: write_quarantine(store, delivery, "file_id"),
        ],
    )


def write_quarantine(
    store: ReportStore, delivery: Delivery, partition_column: str
) -> None:
    """Write each file's malformed lines, replacing those from any previous run on that file."""
    store.replace_rows(
        QUARANTINE, delivery.quarantine(), delivery.layouts.select(partition_column)
    )
