"""Incremental archive that keeps the latest master report for each client and month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from overstrata.analyses import cover
from overstrata.cohorts import DIGIT_CODES, Profile
from overstrata.functions.formats import period_labels
from overstrata.functions.sql import literal
from overstrata.jobs.master_report import build_master_book
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.operators.ranking import latest_per_key
from overstrata.schema import HEADER_ALIASES, PER_FILE
from overstrata.session import stage, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sinks.upserts import UpsertTable
from overstrata.sources.deliveries import Delivery
from overstrata.sources.headers import rejected_files

_LOG_ENTRY_SCHEMA = (
    "file_id long, source_file string, client_id string, received_at timestamp, period string,"
    " row_count long, reason string"
)
# Arrival date in UTC, independent of the session time zone.
_ARRIVAL_DATE = "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"


class ReportArchive:
    """A directory with one bundle per ``report`` (client and period) and a log of processed files.

    Each report is built from the latest file received that month that yields rows, with ties
    broken by the highest ``file_id``. A run overwrites whole bundles before logging its files, so
    an interrupted run's files are reprocessed. Ingestion is idempotent and does not depend on file
    order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        codes: Profile = DIGIT_CODES,
        date_formats: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._store = ReportStore(spark, root)
        self._log = UpsertTable(
            spark,
            f"{root}/log",
            StructType.fromDDL(_LOG_ENTRY_SCHEMA),
            PER_FILE,
            buckets=1,
        )
        self._codes = codes
        self._date_formats = date_formats

    def add(
        self,
        files_df: DataFrame,
        lines_df: DataFrame,
        aliases: Mapping[str, str] = HEADER_ALIASES,
    ) -> None:
        """Ingest the files that are not yet in the log.

        The inputs are the same as for ``Delivery.parse``, but ``files_df`` also needs a
        ``received_at`` column.
        """
        with temporary_stages(self._spark):
            log_df = self._log.read()
            new_files_df = stage(files_df.join(log_df, "file_id", "anti"), "new-files")
            if new_files_df.isEmpty():
                return
            new_lines_df = join_lookup(
                lines_df, new_files_df.select("file_id"), PER_FILE
            )
            delivery = Delivery.parse(new_files_df, new_lines_df, aliases).staged()
            entries_df = stage(
                _build_log_entries(new_files_df, delivery), "log-entries"
            )
            latest_df = _current(log_df.unionByName(entries_df)).join(
                new_files_df, "file_id", "semi"
            )
            self._write_reports(delivery, stage(latest_df, "winners"))
            self._log.upsert(entries_df)
            self._log.compact(beyond=24)

    def books(self) -> Book:
        """Return the current reports. Each ``cover`` records the report's source ``file_id``."""
        return Book.read(self._store)

    def log(self) -> DataFrame:
        """Return every processed file with its ``status``: current, superseded or unusable.

        Unusable files include a ``reason``. Current files include the number of stored
        ``datasets`` and the ``accounts`` and ``items`` totals.
        """
        entries_df = self._log.read()
        current_df = _current(entries_df).selectExpr("file_id", "true AS is_current")
        if current_df.isEmpty():
            null_metrics = [
                "int(NULL) AS datasets",
                "bigint(NULL) AS accounts",
                "bigint(NULL) AS items",
            ]
            current_df = current_df.selectExpr("*", *null_metrics)
        else:
            current_df = current_df.join(
                _aggregate_stored_metrics(self.books()), "file_id", "left"
            )
        status_case = (
            "CASE WHEN row_count = 0 THEN 'unusable' WHEN is_current THEN 'current'"
        )
        return entries_df.join(current_df, "file_id", "left").selectExpr(
            "* EXCEPT (is_current)", f"{status_case} ELSE 'superseded' END AS status"
        )

    def _write_reports(self, delivery: Delivery, latest_df: DataFrame) -> None:
        if latest_df.isEmpty():
            return
        lines_df = join_lookup(delivery.lines, latest_df.select("file_id"), PER_FILE)
        file_stats_df = latest_df.select(
            "file_id", "source_file", "received_at", "row_count"
        )
        manifest_df = cover.report_manifest(file_stats_df, _ARRIVAL_DATE)
        bundle = build_master_book(
            Delivery(delivery.layouts, lines_df),
            manifest_df,
            self._codes,
            self._date_formats,
        )
        report_keys_df = latest_df.selectExpr(
            "file_id", "concat_ws(' ', client_id, period) AS report"
        )
        bundle_df = (
            bundle.pages.join(report_keys_df, "file_id")
            .withColumn(
                cover.COVER, col(cover.COVER).withField("file_id", col("file_id"))
            )
            .select("report", "dataset", *bundle.names)
        )
        Book(bundle_df).write(self._store, keep_others=True)


def _build_log_entries(files_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Build one log row for each newly processed file."""
    return (
        delivery.layouts.select("file_id", "source_file", "client_id")
        .join(files_df.select("file_id", "received_at"), "file_id")
        .join(
            aggregate(delivery.cells(), PER_FILE, {"n": "count(*)"}), "file_id", "left"
        )
        .join(
            rejected_files(delivery.layouts).select("file_id", "reason"),
            "file_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (n, reason)",
            f"{period_labels(_ARRIVAL_DATE)['period']} AS period",
            "coalesce(n, 0) AS row_count",
            "IF(n IS NULL, coalesce(reason, 'no account rows'), NULL) AS reason",
        )
    )


def _current(entries_df: DataFrame) -> DataFrame:
    usable_df = entries_df.where("row_count > 0")
    return latest_per_key(
        usable_df, ["client_id", "period"], ["received_at", "file_id"]
    )


def _aggregate_stored_metrics(bundle: Book) -> DataFrame:
    summary_col = "account_status_summary"
    agg_exprs = {
        "file_id": f"max({cover.COVER}.file_id)",
        "datasets": f"size(collect_set(nullif(dataset, {literal(cover.COVER)})))",
        **{
            name: f"max_by({summary_col}.{name}, {summary_col}.row_no)"
            for name in ("accounts", "items")
        },
    }
    return aggregate(bundle.pages, [bundle.owner], agg_exprs).drop(bundle.owner)
