"""Account master table: one current row per account, upserted from monthly refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from overstrata.analyses.refreshes import ACCOUNT_KEY, ARRIVAL_ORDER, HAS_VALID_KEY
from overstrata.schema import ACCOUNT_COLUMNS, require_columns
from overstrata.session import run_concurrently
from overstrata.sinks.upserts import UpsertTable
from overstrata.sources.tables import SCHEMAS


class AccountMaster:
    """Account master table stored under a root directory.

    Deduplication depends only on row values: the latest month takes precedence, then the latest
    arrival. An account with no refresh keeps its last row from the initial extract. Merges are
    therefore idempotent and order-independent, so batches can be split arbitrarily and replayed
    after a failure. Accounts are hash-partitioned by key into ``buckets`` partitions, and a batch
    affects only the partitions that contain its accounts.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        refresh_schema = StructType.fromDDL(SCHEMAS["account_refreshes"])
        master_schema = StructType([*refresh_schema]).add("row_id", "long")
        precedence = ["as_of", *ARRIVAL_ORDER, "row_id"]
        self._spark = spark
        self._accounts = UpsertTable(
            spark,
            f"{root}/accounts",
            master_schema,
            ACCOUNT_KEY,
            precedence,
            buckets=buckets,
        )
        self._set_aside = UpsertTable(
            spark, f"{root}/set_aside", refresh_schema, ["refresh_id"], buckets=1
        )

    def load_extract(self, accounts: DataFrame) -> None:
        """Load an initial extract, skipping rows without an account number."""
        require_columns(accounts, ["row_id", *ACCOUNT_KEY])
        self._accounts.upsert(accounts.where("acct_no IS NOT NULL"), few_repeats=True)

    def merge(self, refreshes: DataFrame) -> None:
        """Upsert a batch of refreshes, quarantining rows without an account number or month."""
        require_columns(refreshes, self._set_aside.schema.names)
        run_concurrently(
            self._spark,
            [
                lambda: self._accounts.upsert(refreshes.where(HAS_VALID_KEY)),
                lambda: self._set_aside.upsert(
                    refreshes.where(f"NOT ({HAS_VALID_KEY})")
                ),
            ],
        )

    def merge_backlog(self, refreshes: DataFrame, batches: int) -> None:
        """Merge refreshes in batches covering equal intervals of arrival time, then compact.

        Each batch is a range filter on ``received_at``, which lets Spark skip most files of a table
        that was appended to in arrival order.
        """
        min_micros, max_micros = refreshes.selectExpr(
            "unix_micros(min(received_at))", "unix_micros(max(received_at))"
        ).first()
        if min_micros is not None:
            interval = (max_micros - min_micros) // batches + 1
            for start in range(min_micros, max_micros + 1, interval):
                bounds = f"timestamp_micros({start}) AND timestamp_micros({start + interval - 1})"
                batch_df = refreshes.where(f"received_at BETWEEN {bounds}")
                self._accounts.upsert(batch_df.where(HAS_VALID_KEY))
            self._set_aside.upsert(refreshes.where(f"NOT ({HAS_VALID_KEY})"))
        self.compact()

    def compact(self, *, retire: bool = False) -> None:
        """Rewrite the buckets modified by merges, so that subsequent reads are plain scans.

        If ``retire`` is set, also delete the obsolete directories written by this instance.
        """
        self._accounts.compact()
        if retire:
            self._accounts.retire()

    def read(self) -> DataFrame:
        """Return all current accounts. ``as_of`` and ``refresh_id`` are null if never refreshed."""
        current_df = self._accounts.read()
        return current_df.selectExpr(
            "client_id", *ACCOUNT_COLUMNS, "as_of", "refresh_id"
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined refreshes, deduplicated by ``refresh_id``."""
        return self._set_aside.read()
