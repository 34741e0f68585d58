"""Connected components by graph contraction.

In each round, every node merges into the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of graph shape, so even long
chains converge in a few rounds. Once the remaining edges fit in a single task, union-find completes
the computation there. Each round is staged to shared storage, and only edge counts are collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from overstrata.operators.lookup import join_salted
from overstrata.session import stage

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorised union-find over the integers in ``range(size)``."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair's sets, so ``roots`` maps each element to its set's smallest member."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def add_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each node's connected component.

    ``nodes`` has a unique long ``node`` column and an ``id`` column. ``edges`` has node columns
    ``a`` and ``b``, and may contain duplicates and self-loops. Null ids are ignored.
    """
    members = _connected_components(edges, links_per_task).join(
        nodes.select("node", "id"), "node"
    )
    members = stage(members.hint("rebalance"), "components")
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    labelled = join_salted(members, min_ids, ["component"], "inner", spread_by="node")
    return nodes.join(
        labelled.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", coalesce("component_id", "id"))


def _connected_components(
    edges: DataFrame, links_per_task: int, round_no: int = 0
) -> DataFrame:
    """Map each non-isolated ``node`` to the representative node of its ``component``."""
    edges = edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    edges = stage(edges.distinct(), "links")
    if edges.count() <= links_per_task:
        return edges.repartition(1).mapInArrow(_union_find, "node long, component long")

    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leader_expr = f"min_by(neighbour, xxhash64(neighbour, {round_no})) AS leader"
    leaders = stage(adjacency.groupBy("node").agg(expr(leader_expr)), "leaders")
    # Each pass replaces one endpoint with its leader, then swaps the endpoints.
    for _ in range(2):
        relabelled = join_salted(
            edges, leaders.toDF("a", "leader"), ["a"], "inner", spread_by="b"
        )
        edges = relabelled.selectExpr("b AS a", "leader AS b")

    leader_components = _connected_components(edges, links_per_task, round_no + 1).toDF(
        "leader", "component"
    )
    joined = join_salted(
        leaders, leader_components, ["leader"], "left", spread_by="node"
    )
    return stage(
        joined.selectExpr("node", "coalesce(component, leader) AS component"), "members"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        forest = UnionFind(len(nodes))
        forest.link(*endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[forest.roots]})
