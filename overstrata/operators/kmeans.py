"""k-means initialised from an existing cluster assignment.

MLlib's estimator does not accept an initial assignment. Using one makes the result reproducible and
guarantees clusters at least as compact as the initial ones, because Lloyd's algorithm never
increases inertia. Each iteration is one aggregation that collects at most k * k rows.

Most iterations run on weighted grid cells, whose count barely grows with the data. The final ones,
usually two, run on the raw points, so the full dataset is never cached.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from overstrata.functions.sql import (
    array_literal,
    column_list,
    literal,
    alias_exprs,
    quoted,
)
from overstrata.operators.aggregation import aggregate
from overstrata.session import stage

Centres = Mapping[int, Sequence[float]]

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the number of points assigned to each."""

    centres: Centres
    sizes: Mapping[int, int]


def assign_nearest_centre(
    df: DataFrame, columns: Sequence[str], centres: Centres, output_col: str
) -> DataFrame:
    """Add the ID of each point's nearest centre as ``output_col``. Ties go to the first centre."""
    if not centres:
        return df.selectExpr("*", f"CAST(NULL AS INT) AS {quoted(output_col)}")
    argmin = "int(array_position(_distances, array_min(_distances)))"
    # coalesce makes this non-nullable, so Spark will not inline the distances into a null check.
    cluster_id = (
        f"coalesce(try_element_at({array_literal(centres)}, {argmin}), {min(centres)})"
    )
    return df.selectExpr(
        "*", f"{_squared_distances_sql(columns, centres)} AS _distances"
    ).selectExpr("* EXCEPT (_distances)", f"{cluster_id} AS {quoted(output_col)}")


def refine_clusters(
    df: DataFrame,
    columns: Sequence[str],
    init_col: str,
    k: int,
    *,
    tolerance: float = 0.02,
    cell_width: float = 0.25,
) -> Clustering:
    """Run k-means to convergence, starting from the cluster IDs (1 to k) in ``init_col``.

    It converges when at most a ``tolerance`` fraction of points are closer to another cluster's
    mean than to their own. Returns k clusters if there are at least k distinct points.
    ``cell_width`` sets the grid for the early iterations; the default suits standardised columns.
    """
    cell_keys = {
        f"_cell{i}": f"floor({quoted(c)} / {literal(cell_width)})"
        for i, c in enumerate(columns)
    }
    cell_aggs = {
        "_weight": "count(*)",
        **{column: f"avg({quoted(column)})" for column in columns},
    }
    cells_df = aggregate(
        df.selectExpr("*", *alias_exprs(cell_keys)), [init_col, *cell_keys], cell_aggs
    )
    cells_df = stage(cells_df, "grid-cells")
    _, means, _ = _compute_cluster_stats(cells_df, columns, init_col, init_col)
    if not means:
        return Clustering({}, {})
    coarse = _run_lloyd_iterations(cells_df, columns, means, k, tolerance)
    return _run_lloyd_iterations(
        df.selectExpr("*", "1L AS _weight"), columns, coarse.centres, k, tolerance
    )


def _run_lloyd_iterations(
    df: DataFrame, columns: Sequence[str], centres: Centres, k: int, tolerance: float
) -> Clustering:
    """Run weighted Lloyd's algorithm. Each iteration checks the previous one for convergence."""
    assigned_df = assign_nearest_centre(df, columns, centres, "_now")
    sizes, means, _ = _compute_cluster_stats(assigned_df, columns, "_now", "_now")
    for _ in range(_MAX_ITERATIONS):
        current = Clustering(centres, sizes)
        centres = _reseed_empty_cluster(df, columns, means, k)
        reseeded = len(centres) > len(means)
        reassigned_df = assign_nearest_centre(assigned_df, columns, centres, "_next")
        sizes, means, n_reassigned = _compute_cluster_stats(
            reassigned_df, columns, "_now", "_next"
        )
        if not reseeded and n_reassigned <= tolerance * sizes.total():
            return current
        assigned_df = assign_nearest_centre(df, columns, centres, "_now")
    raise RuntimeError(f"the clusters were not stable after {_MAX_ITERATIONS} steps")


def _squared_distances_sql(columns: Sequence[str], centres: Centres) -> str:
    """Build a SQL array of a point's squared distance to each centre."""

    def squared_distance(centre: Sequence[float]) -> str:
        deltas = [
            f"({quoted(name)} - {literal(value)})"
            for name, value in zip(columns, centre)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"array({', '.join(map(squared_distance, centres.values()))})"


def _compute_cluster_stats(
    df: DataFrame, columns: Sequence[str], prev_cluster_col: str, cluster_col: str
) -> tuple[Counter, Centres, int]:
    """Return the cluster sizes and means by ``cluster_col``, and the reassigned point count."""
    sums_expr = (
        f"array({', '.join(f'sum(_weight * {quoted(name)})' for name in columns)})"
    )
    transitions_df = aggregate(
        df.selectExpr("*", f"{quoted(prev_cluster_col)} AS _origin"),
        ["_origin", cluster_col],
        {"size": "sum(_weight)", "sums": sums_expr},
    )
    sizes = Counter()
    totals = defaultdict(float)
    n_reassigned = 0
    for prev_cluster, cluster, size, coordinate_sums in sorted(
        transitions_df.collect()
    ):
        sizes[cluster] += size
        totals[cluster] += np.array(coordinate_sums)
        n_reassigned += size if prev_cluster != cluster else 0
    means = {
        cluster: (totals[cluster] / sizes[cluster]).tolist()
        for cluster in sorted(sizes)
    }
    return sizes, means, n_reassigned


def _reseed_empty_cluster(
    df: DataFrame, columns: Sequence[str], means: Centres, k: int
) -> Centres:
    """Reseed one empty cluster, if any, at the farthest point of a cluster that can be split."""
    if len(means) >= k:
        return means
    distances_df = assign_nearest_centre(df, columns, means, "cluster").selectExpr(
        "cluster",
        f"array({column_list(columns)}) AS point",
        f"array_min({_squared_distances_sql(columns, means)}) AS distance",
    )
    candidates_df = aggregate(
        distances_df,
        ["cluster"],
        {
            "farthest": "max(struct(distance, point))",
            "varied": "min(point) != max(point)",
        },
    )
    farthest_point = (
        candidates_df.where("varied").selectExpr("max(farthest).point").first()[0]
    )
    if farthest_point is None:
        return means
    return {**means, min(set(range(1, k + 1)) - set(means)): farthest_point}
