"""Spark session setup and staging of intermediate DataFrames in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from overstrata.sinks.folders import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8
_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def build_session(
    app_name: str = "overstrata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={"spark.sql.session.timeZone": "UTC", **(settings or {})})
        .getOrCreate()
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = _local_temp_folder()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str, *, keep: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    The staged copy survives executor loss and still provides column pruning and accurate statistics.
    Inside ``temporary_stages`` it is deleted when the block exits, unless ``keep`` is set.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path)
    if not keep:
        _staged_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``stage`` created within this block."""
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def source_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's sources from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="overstrata-")
