"""Named datasets under one output directory, partitioned by owner.

    <root>/<dataset>/belongs_to=<client, file or extract>/part-...

A write overwrites only the named dataset, using Spark's commit protocol, so an interrupted job can
simply be rerun. The store registers its datasets under ``_datasets`` and refuses to overwrite an
unregistered directory. The owner column is kept in the data files, so every partition is
self-contained.

A write with ``keep_others`` uses dynamic partition overwrite: it fully replaces the partitions of
the owners present in the new rows and no others. Their files are written to a staging directory
and moved into place once all of them are complete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from overstrata.functions.sql import literal, quoted
from overstrata.functions.text import file_name
from overstrata.session import run_concurrently, stage
from overstrata.sinks.folders import MARK_SUCCESS_CONF, exists, make_folder

FORMATS = ("parquet", "csv")

_PARTITION_COLUMN = "belongs_to"
# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task per file), so files are kept small.
_CSV_ROWS_PER_FILE = 1_000_000


class ReportStore:
    """An output directory of datasets, stored as Parquet or as CSV that round-trips losslessly."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {file_format!r}"
            )
        if not root.rstrip("/"):
            raise ValueError("a store needs a folder of its own")
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Validate a dataset name and return its directory path."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"a dataset name has only letters, digits, _ and -: {name!r}"
            )
        return f"{self.root}/{name}"

    def below(self, subdir: str) -> ReportStore:
        """Return a store with the same format, rooted at a subdirectory of this one."""
        return type(self)(self.spark, f"{self.root}/{subdir}", self.file_format)

    def claim(self, name: str) -> str:
        """Register a dataset and return its path for writing.

        Raises a FileExistsError if the path exists but is not registered with this store.
        """
        dataset_path = self.path(name)
        marker_path = f"{self.root}/_datasets/{name}"
        if not exists(self.spark, marker_path):
            if exists(self.spark, dataset_path):
                raise FileExistsError(
                    f"{dataset_path} is not a dataset of this store and is left alone"
                )
            make_folder(self.spark, marker_path)
        return dataset_path

    def write(self, name: str, df: DataFrame) -> None:
        """Write an unpartitioned dataset, such as a run log."""
        self._save(name, df)

    def write_rows(
        self, name: str, df: DataFrame, owner: str, *, keep_others: bool = False
    ) -> None:
        """Write account-level rows, partitioned by the owner column.

        The rebalance hint coalesces small partitions into few tasks and splits skewed ones.
        """
        partitioned_df = _with_partition_column(df, owner).hint(
            "rebalance", _PARTITION_COLUMN
        )
        self._save(name, partitioned_df, [_PARTITION_COLUMN], keep_others)

    def replace_rows(self, name: str, df: DataFrame, owners_df: DataFrame) -> None:
        """Overwrite all rows of the owners in ``owners_df``, which has only the owner column."""
        with self.replacing(name, owners_df):
            self.write_rows(name, df, owners_df.columns[0], keep_others=True)

    @contextmanager
    def replacing(self, name: str, owners_df: DataFrame) -> Iterator[None]:
        """Wrap a ``keep_others`` write, truncating the given owners' partitions that get no rows.

        Dynamic partition overwrite leaves those partitions untouched, so they are detected by the
        files that exist both before and after the write.
        """
        if not exists(self.spark, self.path(name)):
            yield
            return
        partitions_df = _with_partition_column(owners_df, owners_df.columns[0]).select(
            _PARTITION_COLUMN
        )
        previous_files_df = stage(
            self._files(name).join(partitions_df, _PARTITION_COLUMN, "semi"),
            "earlier-files",
        )
        yield
        stale_files_df = previous_files_df.join(self._files(name), "path", "semi")
        empty_df = self.spark.createDataFrame([], self._schemas[name]).limit(0)
        for partition_value in stale_files_df.selectExpr(
            f"collect_set({_PARTITION_COLUMN})"
        ).first()[0]:
            self._writer(empty_df).save(
                f"{self.claim(name)}/{_PARTITION_COLUMN}={partition_value}"
            )

    def write_summary(
        self,
        name: str,
        df: DataFrame,
        owner: str,
        sort_columns: Sequence[str] | None = None,
        *,
        keep_others: bool = False,
        hidden: Sequence[str] = (),
    ) -> None:
        """Write a summary as one file per owner, sorted by ``sort_columns`` (default ``row_no``).

        The ``hidden`` columns can be used for partitioning and sorting, but are not written.
        """
        if sort_columns is None:
            sort_columns = ["row_no"] if "row_no" in df.columns else []
        # Summaries are small, so without an explicit partition count one task would write every file.
        num_partitions = self.spark.sparkContext.defaultParallelism
        partitioned_df = _with_partition_column(df, owner).repartition(
            num_partitions, _PARTITION_COLUMN
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *sort_columns
        ).drop(*hidden)
        self._save(name, sorted_df, [_PARTITION_COLUMN], keep_others)

    def write_summaries(self, summaries: Mapping[str, DataFrame], owner: str) -> None:
        """Write the summaries concurrently, each as a separate dataset."""
        writes = [
            partial(self.write_summary, name, df, owner)
            for name, df in summaries.items()
        ]
        run_concurrently(self.spark, writes)

    def read(
        self,
        name: str,
        owner: str | int | None = None,
        schema: StructType | None = None,
        *,
        file_column: str | None = None,
    ) -> DataFrame:
        """Read a dataset, or a single owner's partition of it.

        A store caches the schemas of the datasets it wrote. For other datasets, unless ``schema`` is
        given, CSV columns are read as strings and an empty dataset cannot be read. ``file_column``
        adds a column with each row's source file name.
        """
        is_csv = self.file_format == "csv"
        reader = (
            csv_reader(self.spark)
            if is_csv
            else self.spark.read.format(self.file_format)
        )
        schema = schema or self._schemas.get(name)
        if schema is None:
            schema = reader.load(self.path(name), recursiveFileLookup=True).schema
        partitioned_schema = StructType(
            [*schema, StructField(_PARTITION_COLUMN, StringType())]
        )
        df = reader.load(
            self.path(name), schema=partitioned_schema, recursiveFileLookup=False
        )
        if owner is not None:
            df = df.where(
                f"{_PARTITION_COLUMN} = {partition_value_sql(literal(owner))}"
            )
        if file_column:
            df = df.selectExpr("*", f"_metadata.file_name AS {quoted(file_column)}")
        return df.drop(_PARTITION_COLUMN)

    def _files(self, name: str) -> DataFrame:
        """List the path and partition value of every file in a dataset, without opening any."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        partition_expr = f"regexp_extract(path, '/{_PARTITION_COLUMN}=([^/]*)/[^/]*$') AS {_PARTITION_COLUMN}"
        return files_df.selectExpr("path", partition_expr)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            df.write.format(self.file_format)
            .mode("overwrite")
            .option(MARK_SUCCESS_CONF, True)
        )
        if self.file_format == "csv":
            writer = writer.options(
                **_CSV_WRITE_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
            )
        return writer

    def _save(
        self,
        name: str,
        df: DataFrame,
        partition_columns: Sequence[str] = (),
        keep_others: bool = False,
    ) -> None:
        writer = self._writer(df).partitionBy(*partition_columns)
        writer.save(
            self.claim(name),
            partitionOverwriteMode="dynamic" if keep_others else "static",
        )
        self._schemas[name] = StructType(
            [f for f in df.schema if f.name not in partition_columns]
        )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader configured for the CSV files that a store writes."""
    # A random nullValue matches no data, so only unquoted empty fields are null; "" stays a string.
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )


def _with_partition_column(df: DataFrame, owner: str) -> DataFrame:
    return df.selectExpr(
        "*", f"{partition_value_sql(quoted(owner))} AS {_PARTITION_COLUMN}"
    )


def partition_value_sql(owner: str) -> str:
    """Build SQL for an owner's partition value.

    Numeric IDs are used as is. Other values become a path-safe stem plus a hash to avoid collisions.
    """
    owner_str = f"string({owner})"
    stem = f"left(regexp_replace({file_name(owner_str)}, '[^A-Za-z0-9]+', '_'), 60)"
    digest = f"left(sha2({owner_str}, 256), 20)"
    return rf"IF({owner_str} RLIKE '^[0-9]{{1,20}}\\z', {owner_str}, concat({stem}, '-', {digest}))"
