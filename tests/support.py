"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path
from types import ModuleType
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overstrata.sources.tables import SCHEMAS

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}
_DEFAULT_ACCOUNT = {"client_id": "0001", "account_status": "O", "business_flag": "P"}


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"not in the schema: {unknown_columns}"
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_account_rows(*row_overrides: dict) -> list[dict]:
    """Build one numbered row per override dict, defaulting to an open personal account at client 0001."""
    return [
        {"row_id": row_id, "acct_no": f"{row_id:03}", **_DEFAULT_ACCOUNT, **overrides}
        for row_id, overrides in enumerate(row_overrides, 1)
    ]


def accounts(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a ``deposit_accounts`` DataFrame from ``make_account_rows``."""
    return make_dataframe(
        spark, make_account_rows(*row_overrides), SCHEMAS["deposit_accounts"]
    )


def make_refresh(refresh_id: int, month: int = 4, **overrides: object) -> dict:
    """Build a refresh row for open personal account 001 at client 0001. Higher IDs are received later."""
    return {
        "refresh_id": refresh_id,
        "as_of": date(2026, month + 1, 1) - timedelta(days=1),
        "received_at": datetime(2026, 12, 1, tzinfo=UTC) + timedelta(hours=refresh_id),
        "acct_no": "001",
        **_DEFAULT_ACCOUNT,
        **overrides,
    }


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, repr(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(
    df: DataFrame, *columns: str, order: str | None = None
) -> list[tuple]:
    """Collect rows as tuples, sorted by the ``order`` column if given or by a canonical key otherwise."""
    if order:
        df = df.orderBy(order)
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return rows if order else sorted(rows, key=_sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal in any order. Doubles use a tolerance because summation order can vary."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run in DuckDB over ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            path_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')")
        expected = conn.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(map(tuple, result.collect()), expected.fetchall())


def get_queries_with_sql(module: ModuleType) -> dict[str, tuple[Callable, str]]:
    """Pair a module's public queries with the same-named statements in its sibling ``_sql`` module."""
    statements = vars(import_module(f"{module.__name__}_sql"))
    return {
        name: (query, statements[name.upper()])
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and name[0] != "_"
        and name.upper() in statements
    }


@contextmanager
def stage_metrics(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with ``metric`` for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metric_values = []
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session, Spark quickly evicts skipped stages from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    metric_values.extend(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
