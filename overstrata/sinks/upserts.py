"""A keyed, merge-on-read Parquet table that supports batch upserts.

    <root>/batches/<version>-<attempt>/_part=<partition>     one batch, deduplicated by key
    <root>/snapshots/<version>-<attempt>/_part=<partition>   a full partition as of that version

A key always maps to the same partition. An upsert writes only its own rows, key lookups scan only
the relevant partitions, and compaction rewrites only partitions that have accumulated batches. A
read starts from each partition's latest snapshot and deduplicates only the keys that may appear in
later batches. Writes are atomic: each goes to a new folder that becomes visible only once Spark
writes its success marker, so an interrupted write leaves the table unchanged.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from overstrata.functions.sql import column_list, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.operators.ranking import latest_per_key
from overstrata.operators.sieve import split_possible_duplicates, split_possible_matches
from overstrata.sinks.folders import (
    MARK_SUCCESS_CONF,
    list_completed_folders,
    list_subfolder_entries,
    resolve_hadoop_path,
)

_BATCHES, _SNAPSHOTS = "batches", "snapshots"


class _PartitionVersion(NamedTuple):
    """One partition of one write. A snapshot sorts after the batch of the same version."""

    version: int
    kind: str
    partition: str
    folder: str


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table with one row per key. Key columns must not be null.

    For each key, the row with the highest ``precedence`` values is kept, with ties broken by the
    highest version. If precedence alone determines that row, upserts are idempotent and
    order-independent.

    The table is partitioned by the ``split_by`` key columns, such as a month, and by hashing the
    remaining key columns into ``buckets`` buckets. A new table defaults to one bucket per core;
    an existing table keeps its original bucket count.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    split_by: Sequence[str] = ()
    buckets: int | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        object.__setattr__(self, "schema", self.schema.toNullable())

    @property
    def version(self) -> int:
        """The version of the latest committed batch, or -1 if there is none."""
        return max((version for version, _ in self._writes(_BATCHES)), default=-1)

    def upsert(
        self, df: DataFrame, version: int | None = None, *, few_repeats: bool = False
    ) -> None:
        """Upsert a batch as ``version`` (default: the next), unless the table has reached it.

        Use ``few_repeats`` for a large, materialized batch with few duplicate keys. The batch is
        then scanned three times, but rows with unique keys are shuffled once instead of twice.
        """
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version > current_version:
            batch_df = df.to(self.schema).selectExpr("*", f"{version}L AS _version")
            if few_repeats:
                unique_df, candidates_df = split_possible_duplicates(
                    batch_df, self.keys
                )
                deduped_df = unique_df.unionByName(self._winners(candidates_df))
            else:
                deduped_df = self._winners(batch_df)
            self._write(_BATCHES, version, self._gathered(deduped_df))

    def read(
        self, through: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of version ``through``, optionally only the keys in ``matching``."""
        if matching is None:
            base_df, merged_df = self._resolve(self._live(through).values())
            return (base_df if merged_df is None else base_df.union(merged_df)).to(
                self.schema
            )
        keys_df = aggregate(matching.to(self.schema), self.keys, {})
        partitions = self._placed(keys_df).selectExpr("collect_set(_part)").first()[0]
        return self._winners(self._history(keys_df, partitions, through)).to(
            self.schema
        )

    def changes(self, version: int) -> DataFrame:
        """Return the before (``weight`` -1) and after (``weight`` 1) rows for a batch's keys."""
        batch_parts = [
            p for p in self._pieces() if (p.version, p.kind) == (version, _BATCHES)
        ]
        keys_df = self._scan(p.folder for p in batch_parts).selectExpr(
            *map(quoted, self.keys)
        )
        row_cols = column_list(self.schema.names)
        order_cols = column_list(self._order)
        latest_row = f"max_by(struct({row_cols}), struct({order_cols}))"
        before_after_df = aggregate(
            self._history(keys_df, {p.partition for p in batch_parts}, version),
            self.keys,
            {
                "_before": f"{latest_row} FILTER (WHERE _version < {version})",
                "_after": latest_row,
            },
        )
        return (
            before_after_df.selectExpr(
                "stack(2, -1, _before, 1, _after) AS (weight, _row)"
            )
            .where("_row IS NOT NULL")
            .selectExpr("_row.*", "weight")
        )

    def compact(self, beyond: int = 1) -> None:
        """Write a snapshot of each partition that has more than ``beyond`` live folders."""
        to_compact = [
            folders
            for folders in self._live().values()
            if len(folders) > max(beyond, 1)
        ]
        if to_compact:
            unchanged_df, merged_df = self._resolve(to_compact)
            snapshot_df = self._placed(unchanged_df).union(self._gathered(merged_df))
            self._write(_SNAPSHOTS, self.version, snapshot_df)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed to read the current version."""
        live_folders = {
            folder for folders in self._live().values() for folder in folders
        }
        return [
            part.folder for part in self._pieces() if part.folder not in live_folders
        ]

    def retire(self) -> None:
        """Delete the superseded folders written by this instance, and the old versions in them.

        Folders from earlier runs are left for the table's owner to clean up. Not safe to call
        with concurrent readers.
        """
        for folder in self.superseded():
            if folder.rpartition("/")[0] in self._written:
                fs, path = resolve_hadoop_path(self.spark, folder)
                fs.delete(path, True)

    @property
    def _order(self) -> list[str]:
        return [*self.precedence, "_version"]

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self._order)

    def _resolve(
        self, partitions: Collection[list[str]]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Merge each partition's base folder with its later batches.

        Returns the rows whose key is guaranteed absent from later batches, and the latest row for
        every other key (None if there are no later batches).
        """
        base_only_df = self._scan(base for base, *deltas in partitions if not deltas)
        delta_folders = [folder for _, *deltas in partitions for folder in deltas]
        if not delta_folders:
            return base_only_df, None
        delta_df = self._scan(delta_folders)
        base_df = self._scan(base for base, *deltas in partitions if deltas)
        unmatched_df, candidates_df = split_possible_matches(
            base_df, delta_df, self.keys
        )
        return base_only_df.unionByName(unmatched_df), self._winners(
            delta_df.unionByName(candidates_df)
        )

    def _history(
        self, keys_df: DataFrame, partitions: Iterable[str], through: float
    ) -> DataFrame:
        """Return all live rows for the given keys, which must be distinct and in ``partitions``."""
        live_folders = self._live(through)
        table_df = self._scan(
            folder for p in partitions for folder in live_folders.get(p, [])
        )
        return join_lookup(table_df, keys_df, self.keys)

    def _writes(self, kind: str) -> list[tuple[int, str]]:
        names = list_completed_folders(self.spark, f"{self.root}/{kind}")
        return [(int(name.partition("-")[0]), name) for name in names]

    def _pieces(self) -> list[_PartitionVersion]:
        parts = []
        for kind in (_BATCHES, _SNAPSHOTS):
            versions = {name: version for version, name in self._writes(kind)}
            for write_dir, part_dir in list_subfolder_entries(
                self.spark, f"{self.root}/{kind}", "_part=*"
            ):
                if write_dir in versions:
                    name, folder = (
                        part_dir.removeprefix("_part="),
                        f"{self.root}/{kind}/{write_dir}/{part_dir}",
                    )
                    parts.append(
                        _PartitionVersion(
                            versions[write_dir], kind, unquote(name), folder
                        )
                    )
        return sorted(parts)

    def _live(self, through: float = math.inf) -> dict[str, list[str]]:
        """Return each partition's live folders as of version ``through``, oldest first."""
        live_folders = defaultdict(list)
        for part in self._pieces():
            if part.version <= through:
                if part.kind == _SNAPSHOTS:
                    live_folders[part.partition].clear()
                live_folders[part.partition].append(part.folder)
        return live_folders

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_version", LongType())])
        if paths := list(folders):
            return self.spark.read.schema(schema).parquet(*paths)
        null_exprs = [f"NULL AS {quoted(name)}" for name in schema.names]
        return self.spark.range(0).selectExpr(*null_exprs).to(schema)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the ``_part`` partition column, whose suffix persists the table's bucket count."""
        bucket_counts = (
            int(part.partition.rpartition("of")[2]) for part in self._pieces()
        )
        num_buckets = next(
            bucket_counts, self.buckets or self.spark.sparkContext.defaultParallelism
        )
        hash_cols = column_list(key for key in self.keys if key not in self.split_by)
        exprs = [
            *map(quoted, self.split_by),
            f"pmod(xxhash64({hash_cols}), {num_buckets})",
        ]
        return df.selectExpr(
            "*", f"concat_ws('_', {', '.join(exprs)}) || 'of{num_buckets}' AS _part"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return self._placed(df).hint("rebalance", "_part")

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        folder = f"{self.root}/{kind}/{version}-{uuid.uuid4().hex}"
        df.write.option(MARK_SUCCESS_CONF, True).parquet(folder, partitionBy="_part")
        self._written.add(folder)
