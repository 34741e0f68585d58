"""Row numbering, running totals and top-k per window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from overstrata.functions.sql import column_list, alias_exprs, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.session import stage

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


def with_row_number(
    df: DataFrame, scope: Sequence[str], order_by: str, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number per scope, placed right after the scope columns.

    ``order_by`` is a SQL ordering. Each scope is sorted by a single task, so this is intended for
    summary tables. Use ``top_k`` on account-level data.
    """
    other_cols = [quoted(column) for column in df.columns if column not in scope]
    row_number_expr = f"row_number() {window_clause(scope, order_by)} AS {quoted(name)}"
    return df.selectExpr(*map(quoted, scope), row_number_expr, *other_cols)


def with_distributed_row_number(
    df: DataFrame,
    scope: Sequence[str],
    order_cols: Sequence[str],
    max_aggs: Mapping[str, str],
) -> DataFrame:
    """Add a 1-based ``row_no`` per scope, ordered by ``order_cols`` ascending with nulls last.

    ``max_aggs`` are named ``max`` aggregates, computed per scope and added to every row. A large
    scope is range-partitioned and sorted in parallel, then each partition's row numbers are offset
    by the number of rows that precede it.
    """
    sort_cols = [col(quoted(name)).asc_nulls_last() for name in (*scope, *order_cols)]
    partitioned_df = stage(df, "unnumbered").repartitionByRange(*sort_cols)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).selectExpr(
        "*",
        f"struct({column_list(scope)}) AS _scope",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    sorted_df = stage(sorted_df, "sorted")
    range_keys = ["_scope", "_range"]
    stats_df = aggregate(
        sorted_df,
        range_keys,
        {"_first": "min(_serial)", "_size": "count(*)", **max_aggs},
    )
    offsets_df = stats_df.selectExpr(
        *range_keys,
        f"sum(_size) {window_clause(['_scope'], '_range')} - _size - _first + 1 AS _shift",
        *alias_exprs(
            {
                name: f"max({quoted(name)}) {window_clause(['_scope'])}"
                for name in max_aggs
            }
        ),
    )
    return join_lookup(sorted_df, stage(offsets_df, "shifts"), range_keys).selectExpr(
        *map(quoted, [*df.columns, *max_aggs]), "int(_serial + _shift) AS row_no"
    )


def with_preceding_totals(
    df: DataFrame,
    scope: Sequence[str],
    chunk_expr: str,
    order_by: str,
    aggs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each scope, excluding the current row.

    ``aggs`` maps output names to ``("sum" or "max", SQL expression)``. ``chunk_expr`` is SQL that
    must be non-decreasing along ``order_by``. Windows run within each chunk and over one aggregated
    row per chunk, so no task processes a whole scope. Scope and chunk values must not be null.
    """
    chunked_df = df.selectExpr("*", f"{chunk_expr} AS _chunk")
    keys = [*scope, "_chunk"]
    scope_window = window_clause(scope, f"_chunk {_PRECEDING_FRAME}")
    chunk_window = window_clause(keys, f"{order_by} {_PRECEDING_FRAME}")
    chunk_aggs = {}
    offset_exprs = {}
    running_exprs = {}
    for name, (agg_func, expr) in aggs.items():
        chunk_aggs[name] = f"{agg_func}({expr})"
        offset_exprs[f"_{name}"] = f"{agg_func}({quoted(name)}) {scope_window}"
        running_exprs[name] = _MERGE_TEMPLATES[agg_func].format(
            quoted(f"_{name}"), f"{chunk_aggs[name]} {chunk_window}"
        )
    offsets_df = aggregate(chunked_df, keys, chunk_aggs).selectExpr(
        *map(quoted, keys), *alias_exprs(offset_exprs)
    )
    return chunked_df.join(offsets_df, keys).selectExpr(
        *map(quoted, df.columns), *alias_exprs(running_exprs)
    )


def top_k(
    df: DataFrame, scope: Sequence[str], order_by: str, k: int, name: str = "position"
) -> DataFrame:
    """Return the first k rows per scope by a SQL ordering, numbered from 1.

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in every
    task before the shuffle, so a very large scope does not cause skew.
    """
    return with_row_number(df, scope, order_by, name).where(
        f"{quoted(name)} <= {int(k)}"
    )


def parse_numeric_label(column: str) -> str:
    """Return SQL that casts a string label to a double, or null if it is not numeric."""
    return f"try_cast({quoted(column)} AS DOUBLE)"


def numeric_label_order(column: str) -> str:
    """Return a SQL ordering that sorts labels numerically (500 before 1000), non-numeric last."""
    return f"{parse_numeric_label(column)} NULLS LAST, {quoted(column)} NULLS LAST"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_cols`` descending with nulls last.

    As in ``top_k``, a hot key contributes only one row per task to the shuffle.
    """
    order_by = ", ".join(f"{quoted(column)} DESC NULLS LAST" for column in order_cols)
    return top_k(df, keys, order_by, 1, "_rank").selectExpr(*map(quoted, df.columns))
