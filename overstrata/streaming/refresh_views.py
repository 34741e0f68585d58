"""Materialized views maintained incrementally from a stream of monthly refreshes.

Corrections can arrive arbitrarily late and must still replace the original rows, so state cannot
be expired with a watermark. Instead of executor memory, state is kept in a Parquet ledger that
holds the latest row for each account and month. The ledger is partitioned by month and account
bucket, and a micro-batch reads only the partitions it touches, so its cost does not grow with the
months of history. Each micro-batch upserts into the ledger first and then upserts the affected
view rows. Both writes are versioned by batch ID, so replaying a batch after a restart is
idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from overstrata.analyses.features import NET_ITEMS_OR_ZERO, RiskLimits
from overstrata.analyses.refreshes import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    ARRIVAL_ORDER,
    HAS_VALID_KEY,
    NSF_BIN,
)
from overstrata.cohorts import ANY_CODES, Cohort
from overstrata.functions.numeric import DivisionGuard, ratio, total
from overstrata.operators.aggregation import aggregate
from overstrata.session import stage, temporary_stages
from overstrata.sinks.upserts import UpsertTable
from overstrata.sources.tables import SCHEMAS
from overstrata.streaming.files import Inbox


class RefreshView(ABC):
    """A materialized view under ``root`` that is updated after each micro-batch of refreshes."""

    # Compact a ledger or view partition once it has more than this many live folders.
    compact_beyond = 24
    # Whether a running query deletes the folders it wrote once compaction supersedes them.
    retires_folders = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        input_cols: Sequence[str],
        view: UpsertTable,
    ) -> None:
        ledger_cols = {*ACCOUNT_MONTH_KEY, *ARRIVAL_ORDER, *input_cols}
        refresh_schema = StructType.fromDDL(SCHEMAS["account_refreshes"])
        schema = StructType(
            [field for field in refresh_schema if field.name in ledger_cols]
        )
        self._spark = spark
        self._root = root
        self._ledger = UpsertTable(
            spark,
            f"{root}/ledger",
            schema,
            ACCOUNT_MONTH_KEY,
            ARRIVAL_ORDER,
            split_by=["as_of"],
        )
        self._view = view

    def start(self, source: Inbox) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        refreshes_df = source.read(self._spark, "account_refreshes")
        valid_df = refreshes_df.where(HAS_VALID_KEY).selectExpr(
            *self._ledger.schema.names
        )
        return source.start(valid_df.writeStream.foreachBatch(self._apply), self._root)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the view as of the last completed batch."""

    @abstractmethod
    def _affected_rows(self, batch_id: int) -> DataFrame:
        """Return the new state of every view row that the batch may have changed."""

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.upsert(batch_df, batch_id)
        if self._view.version < batch_id:
            with temporary_stages(self._spark):
                self._view.upsert(self._affected_rows(batch_id), batch_id)
        for table in (self._ledger, self._view):
            table.compact(self.compact_beyond)
            if self.retires_folders:
                table.retire()


class MonthlyStratification(RefreshView):
    """A cohort's accounts, items and pay ratio per client, month and item bin."""

    _KEYS = ("client_id", "as_of", "nsf_bin")
    _SCHEMA = "client_id string, as_of date, nsf_bin string, accounts long, items long, paid long"

    def __init__(
        self, spark: SparkSession, root: str, cohort: Cohort = ANY_CODES.personal
    ) -> None:
        input_cols = [*cohort.columns, "total_items", "paid_items"]
        schema = StructType.fromDDL(self._SCHEMA)
        view = UpsertTable(
            spark, f"{root}/view", schema, self._KEYS, split_by=["as_of"], buckets=1
        )
        super().__init__(spark, root, input_cols, view)
        self._cohort = cohort

    def read(self) -> DataFrame:
        pay_ratio = ratio("paid", "items", DivisionGuard.ZERO_UNLESS_POSITIVE)
        return (
            self._view.read()
            .where("accounts > 0")
            .selectExpr("*", f"{pay_ratio} AS pay_ratio")
        )

    def _affected_rows(self, batch_id: int) -> DataFrame:
        """Update the totals by retracting each replaced row and adding each new row."""
        contributions_df = (
            self._ledger.changes(batch_id)
            .where(self._cohort.condition)
            .selectExpr(
                "client_id",
                "as_of",
                f"{NSF_BIN} AS nsf_bin",
                "weight AS accounts",
                "weight * total_items AS items",
                "weight * paid_items AS paid",
            )
            .where("nsf_bin IS NOT NULL")
        )
        sums = {name: total(name) for name in ("accounts", "items", "paid")}
        deltas_df = stage(aggregate(contributions_df, self._KEYS, sums), "differences")
        previous_df = self._view.read(batch_id - 1, matching=deltas_df)
        return aggregate(deltas_df.unionByName(previous_df), self._KEYS, sums)


class Watchlist(RefreshView):
    """The accounts that were frequent overdraft users in at least one month.

    The view stores one row per account, with its latest month and the net items for each flagged
    month. A batch updates that row without reading other months from the ledger.
    """

    _SCHEMA = (
        "client_id string, acct_no string, latest_month date, flagged map<date, long>"
    )

    def __init__(
        self, spark: SparkSession, root: str, limits: RiskLimits = RiskLimits()
    ) -> None:
        view = UpsertTable(
            spark, f"{root}/view", StructType.fromDDL(self._SCHEMA), ACCOUNT_KEY
        )
        super().__init__(spark, root, ["paid_items", "returned_items"], view)
        self._limits = limits

    def read(self) -> DataFrame:
        flagged_df = self._view.read().where("size(flagged) > 0")
        return flagged_df.selectExpr(
            *ACCOUNT_KEY,
            "array_min(map_keys(flagged)) AS first_flagged",
            "array_max(map_keys(flagged)) AS last_flagged",
            "bigint(size(flagged)) AS months_flagged",
            "array_max(map_values(flagged)) AS peak_net_items",
            "map_contains_key(flagged, latest_month) AS still_flagged",
        )

    def _affected_rows(self, batch_id: int) -> DataFrame:
        """Recompute each account's flags for the months in the batch, keeping its other flags.

        If corrections clear all of an account's flagged months, its ``flagged`` map becomes empty
        and it is excluded from the watchlist.
        """
        flag_expr = f"IF({self._limits.frequent_user}, struct(as_of, {NET_ITEMS_OR_ZERO}), NULL)"
        updates_df = aggregate(
            self._ledger.changes(batch_id).where("weight = 1"),
            ACCOUNT_KEY,
            {
                "months": "collect_list(as_of)",
                "now_flagged": f"collect_list({flag_expr})",
            },
        )
        updates_df = stage(updates_df, "restated")
        previous_df = self._view.read(batch_id - 1, matching=updates_df)
        unchanged_flags = "coalesce(map_filter(flagged, (day, net) -> NOT array_contains(months, day)), map())"
        return updates_df.join(previous_df, list(ACCOUNT_KEY), "left").selectExpr(
            *ACCOUNT_KEY,
            "greatest(latest_month, array_max(months)) AS latest_month",
            f"map_concat({unchanged_flags}, map_from_entries(now_flagged)) AS flagged",
        )
