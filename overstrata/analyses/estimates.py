"""Sketch-based quantiles and distinct counts, computed in one scan without shuffling account rows.

Each task builds partial sketches of its own rows. A large client has sketches from many tasks, so
they are merged in two phases to limit skew: within each salt bucket, then across buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from overstrata.analyses.features import FREQUENCY_BAND
from overstrata.functions.sql import array_literal, literal, quoted, stack_rows
from overstrata.operators.aggregation import aggregate

ROLLUP_LABEL = "ALL"

_NUM_SALT_BUCKETS = 256


def approx_quantiles(
    accounts: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = 10_000,
) -> DataFrame:
    """Estimate each column's percentiles per client and for ``ALL``, with exact value counts.

    Estimates come from a KLL sketch and are always actual input values. They are exact for up to
    ``sketch_size`` values. Beyond that, the default size keeps the normalised rank error within
    0.03% with 99% confidence.
    """
    quoted_cols = list(map(quoted, columns))
    sketches_df = _build_salted_sketches(
        accounts,
        ["client_id"],
        {
            c: f"kll_sketch_agg_double(double({q}), {sketch_size})"
            for c, q in zip(columns, quoted_cols)
        },
    ).selectExpr(
        "client_id",
        stack_rows(zip(map(literal, columns), quoted_cols), ["measure", "sketch"]),
    )
    merged_df = aggregate(
        sketches_df.where("kll_sketch_get_n_double(sketch) > 0"),
        ["client_id", "measure"],
        {"sketch": f"kll_merge_agg_double(sketch, {sketch_size})"},
    )
    quantiles = f"kll_sketch_get_quantile_double(sketch, {array_literal(p / 100 for p in percentiles)})"
    return merged_df.selectExpr(
        "client_id",
        "measure",
        "kll_sketch_get_n_double(sketch) AS value_count",
        f"inline(arrays_zip({array_literal(percentiles)}, {quantiles})) AS (percent, estimate)",
    ).select("client_id", "measure", "percent", "value_count", "estimate")


def approx_distinct_accounts(accounts: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct accounts per client and overdraft frequency band, with ``ALL`` rollups.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect it. It is
    exact for up to ``2 ** log2_entries`` accounts. Beyond that, the default size has a standard
    error of 0.8%.
    """
    keys = ["client_id", "od_frequency_band"]
    sketches_df = _build_salted_sketches(
        accounts.where("acct_no IS NOT NULL").selectExpr(
            "*", f"{FREQUENCY_BAND} AS od_frequency_band"
        ),
        keys,
        {
            "row_count": "count(*)",
            "sketch": f"theta_sketch_agg(xxhash64(client_id, acct_no), {log2_entries})",
        },
    )
    estimate = f"theta_sketch_estimate(theta_union_agg(sketch, {log2_entries}))"
    return aggregate(
        sketches_df, keys, {"row_count": "sum(row_count)", "approx_accounts": estimate}
    )


def _build_salted_sketches(
    df: DataFrame, keys: Sequence[str], sketch_aggs: Mapping[str, str]
) -> DataFrame:
    """Build sketches per key and salt bucket, and replicate each into its ``ALL`` rollup groups."""
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS lane"
    )
    sketches_df = aggregate(salted_df, [*keys, "lane"], sketch_aggs)
    for key in keys:
        rollup_expr = f"explode(array({key}, {literal(ROLLUP_LABEL)})) AS {key}"
        sketches_df = sketches_df.selectExpr(f"* EXCEPT ({key})", rollup_expr)
    return sketches_df
