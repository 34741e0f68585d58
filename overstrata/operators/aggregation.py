"""Aggregation helpers. All of them use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from overstrata.functions.sql import literal, alias_exprs, quoted, stack_rows


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by the key columns and compute the named SQL aggregates."""
    if not measures:
        return df.selectExpr(*map(quoted, keys)).distinct()
    return df.groupBy(*map(quoted, keys)).agg(*map(expr, alias_exprs(measures)))


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str],
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute frequency tables for several columns in one scan, counting null as a value.

    Returns the scope columns, ``column_name``, ``code``, ``row_count`` and any extra measures.
    """
    name_value_pairs = [
        (literal(column), f"string({quoted(column)})") for column in columns
    ]
    return aggregate(
        df.selectExpr("*", stack_rows(name_value_pairs, ["column_name", "code"])),
        [*scope, "column_name", "code"],
        {"row_count": "count(*)", **(measures or {})},
    )
