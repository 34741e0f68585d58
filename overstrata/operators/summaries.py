"""Filtering, total rows and pivoting for aggregated summary tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from overstrata.functions.numeric import total
from overstrata.functions.sql import literal, is_in, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import GRAND_TOTAL


def detail_rows(summary_df: DataFrame) -> DataFrame:
    """Return the non-total rows of a summary that has an ``is_total`` column."""
    return summary_df.where("NOT is_total").drop("is_total")


def total_rows(summary_df: DataFrame) -> DataFrame:
    """Return the total rows of a summary that has an ``is_total`` column."""
    return summary_df.where("is_total").drop("is_total")


def filter_by_labels(
    summary_df: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Return the detail rows whose ``key`` value is in ``labels``."""
    return detail_rows(summary_df).where(is_in(quoted(key), labels))


def append_total(
    summary_df: DataFrame, key: str, sum_cols: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Append a total row for each scope, flagged by an ``is_total`` column.

    The total row sums ``sum_cols`` and leaves the other measures null. The key is cast to string.
    """
    totals_df = aggregate(
        summary_df, scope, {name: total(quoted(name)) for name in sum_cols}
    )
    details_df = summary_df.withColumn(key, summary_df[quoted(key)].cast("string"))
    return details_df.selectExpr("*", "false AS is_total").unionByName(
        totals_df.selectExpr(
            "*", f"{literal(GRAND_TOTAL)} AS {quoted(key)}", "true AS is_total"
        ),
        allowMissingColumns=True,
    )


def crosstab(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    count_col: str,
    pivot_values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Pivot counts into one column per given value of a string column, with 0 where missing.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a
    numeric suffix: ``y (2)``.
    """
    name_counts = Counter(name.lower() for name in group_cols)
    pivot_aggs = {}
    for value in pivot_values:
        name = prefix + value
        while name_counts[name.lower()]:
            name_counts[name.lower()] += 1
            name = f"{name} ({name_counts[name.lower()]})"
        name_counts[name.lower()] += 1
        pivot_aggs[name] = total(
            f"IF({quoted(pivot_col)} = {literal(value)}, {quoted(count_col)}, NULL)"
        )
    return aggregate(df, group_cols, pivot_aggs)
