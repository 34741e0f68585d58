"""Exact medians for arbitrarily large groups.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module instead
narrows the range containing the median, using scans that all aggregate before the shuffle:

1. Build a log-scale histogram per group, and use cumulative counts to find the buckets containing
   the median ranks. A bucket with one distinct value needs no refinement, which is always the case
   for small integers.
2. While such a bucket has too many values to sort in one task, split its min-to-max range into
   equal-width sub-buckets and keep those containing the median ranks.
3. Count each distinct value in the unresolved ranges and find the median from cumulative counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from overstrata.functions.sql import column_list, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.session import stage

# coalesce makes this non-nullable, so Spark does not evaluate it again for a null check.
_BUCKET_EXPR = "coalesce(floor(signum(_value) * log1p(abs(_value)) * 256), 0)"
_SUB_BUCKET_EXPR = "floor((_value - _least) / (_greatest - _least) * 4096)"
_SERIES_KEYS = ["_group", "_column"]
_BUCKET_AGGREGATES = {
    "_count": "count(*)",
    "_least": "min(_value)",
    "_greatest": "max(_value)",
}
# For n values the median ranks are (n + 1) div 2 and n div 2 + 1, which are equal when n is odd.
_CONTAINS_MEDIAN = "_before + _count >= (_size + 1) DIV 2 AND _before <= _size DIV 2"

Cells = tuple[Sequence[str], Callable[[DataFrame], DataFrame]]


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, str],
    cells: Cells | None = None,
    *,
    sorted_at_once: int = 100_000,
) -> DataFrame:
    """Compute the median of each named SQL expression per key, averaging the two middle values.

    Null values are ignored and null keys form groups. Groups with only null values are omitted.
    All scans except the last run eagerly.

    If a row can belong to several groups, ``cells`` provides the columns that determine membership
    and a function that explodes a row into its groups and adds the keys. The first scan then
    pre-aggregates by those columns, so only the aggregated counts are exploded.
    """
    cell_keys, explode_groups = cells or (keys, lambda input_df: input_df)

    def assign_groups(input_df: DataFrame) -> DataFrame:
        return explode_groups(input_df).selectExpr(
            "*", f"struct({column_list(keys)}) AS _group"
        )

    values_df = _unpivot_values(df, cell_keys, value_exprs.values())
    histogram_df = aggregate(
        values_df, [*cell_keys, "_column", "_bucket"], _BUCKET_AGGREGATES
    )
    ranges_df = stage(_find_median_buckets(assign_groups(histogram_df)), "median-spans")
    while True:
        unresolved_df = ranges_df.where("_least < _greatest")
        column_ids, max_count = unresolved_df.selectExpr(
            "collect_set(_column)", "max(_count)"
        ).first()
        if not column_ids:
            break
        unresolved_exprs = (
            v if i in column_ids else "NULL" for i, v in enumerate(value_exprs.values())
        )
        values_df = assign_groups(_unpivot_values(df, cell_keys, unresolved_exprs))
        candidates_df = join_lookup(
            values_df, unresolved_df, [*_SERIES_KEYS, "_bucket"]
        )
        sub_bucket_expr = f"IF(_count > {sorted_at_once}, {_SUB_BUCKET_EXPR}, _value)"
        ranges_df = ranges_df.where("_least = _greatest").unionByName(
            _narrow_median_ranges(candidates_df, sub_bucket_expr)
        )
        if max_count <= sorted_at_once:
            break
        ranges_df = stage(ranges_df, "median-spans")
    medians = {
        name: f"avg(_least) FILTER (WHERE _column = {i})"
        for i, name in enumerate(value_exprs)
    }
    return aggregate(ranges_df, ["_group"], medians).selectExpr(
        "_group.*", "* EXCEPT (_group)"
    )


def _unpivot_values(
    df: DataFrame, cell_keys: Sequence[str], value_exprs: Iterable[str]
) -> DataFrame:
    """Unpivot to one row per non-null value, with its cell keys, column index and bucket."""
    values_sql = ", ".join(f"double({expr})" for expr in value_exprs)
    return (
        df.selectExpr(
            *map(quoted, cell_keys),
            f"posexplode(array({values_sql})) AS (_column, _value)",
        )
        .where("_value IS NOT NULL")
        .selectExpr("*", f"{_BUCKET_EXPR} AS _bucket")
    )


def _find_median_buckets(histogram_df: DataFrame) -> DataFrame:
    """Return the one or two median buckets per series, with the count of values before each."""
    merge_aggs = {
        "_count": "sum(_count)",
        "_least": "min(_least)",
        "_greatest": "max(_greatest)",
    }
    return (
        aggregate(
            histogram_df.repartition(*_SERIES_KEYS),
            [*_SERIES_KEYS, "_bucket"],
            merge_aggs,
        )
        .selectExpr(
            "*",
            f"sum(_count) {window_clause(_SERIES_KEYS, '_bucket')} - _count AS _before",
            f"sum(_count) {window_clause(_SERIES_KEYS)} AS _size",
        )
        .where(_CONTAINS_MEDIAN)
    )


def _narrow_median_ranges(candidates_df: DataFrame, sub_bucket_expr: str) -> DataFrame:
    """Split the unresolved ranges into sub-buckets and keep those containing a median rank."""
    range_keys = [*_SERIES_KEYS, "_bucket", "_size", "_start"]
    in_range_df = candidates_df.where("_value BETWEEN _least AND _greatest").selectExpr(
        *range_keys[:-1], "_before AS _start", f"{sub_bucket_expr} AS _part", "_value"
    )
    preceding_count = (
        f"_start + sum(_count) {window_clause(range_keys, '_part')} - _count AS _before"
    )
    return (
        aggregate(in_range_df, [*range_keys, "_part"], _BUCKET_AGGREGATES)
        .selectExpr("* EXCEPT (_start, _part)", preceding_count)
        .where(_CONTAINS_MEDIAN)
    )
