"""Tests for source mixing against hand-computed targets and sort-based Pareto sampling."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from overstrata.llm.mixing import CorpusMix
from overstrata.llm.sampling import hash_uniform
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import get_physical_plan


@pytest.mark.parametrize("fixed", ["words", "documents"])
def test_sample_is_prefix_of_pareto_rank_order(spark, fixed):
    rng = Random(2)
    texts = ["w " * (1 + int(rng.lognormvariate(3, 1.2))) for _ in range(6000)]
    docs = documents(spark, texts, source=rng.choices("ab", [9, 1], k=len(texts)))
    allocated_df = CorpusMix(
        {"a": 3, "b": 1}, budget=0.6, fixed=fixed, seed=5
    ).allocate(docs.repartition(5))
    assert "Python" not in get_physical_plan(allocated_df)
    allocated_pdf = allocated_df.withColumn(
        "draw", hash_uniform(lit(5), "doc_id")
    ).toPandas()

    for source, group in allocated_pdf.groupby("source"):
        base_copies = {"a": 0, "b": 1}[source]
        remainder = group.target.iloc[0] - base_copies * group["size"].sum()
        assert (group.inclusion * group["size"]).sum() == pytest.approx(remainder)
        assert group.sort_values("size").inclusion.is_monotonic_increasing
        assert group.inclusion.nunique() == group["size"].nunique()

        rank = group.draw / (1 - group.draw) / (group.inclusion / (1 - group.inclusion))
        ranked = group.loc[rank.sort_values().index]
        nearest_cutoff = np.abs(
            np.append(0, ranked["size"].cumsum()) - remainder
        ).argmin()
        n_sampled = nearest_cutoff if fixed == "words" else round(group.inclusion.sum())
        assert list(ranked.copies - base_copies) == [1] * n_sampled + [0] * (
            len(group) - n_sampled
        )


def test_targets_are_capped_and_redistributed_with_edge_case_rows(spark):
    sizes = [
        ("Z", 1),
        ("a", 50_000),
        ("a", 0),
        *[("a", 10)] * 5,
        ("b", 0),
        *[(None, 49)] * 2,
    ]
    texts = ["w " * size or None for _, size in sizes]
    ids = [0, 1, 2, 3, 3, None, None, 4, 5, 6, 7]
    docs = documents(spark, texts, source=[source for source, _ in sizes], doc_id=ids)
    docs = with_conflicting_columns(
        docs, "size", "target", "copies", "rank", "row", "id"
    )
    mix = CorpusMix((3, 1, 2), budget=1.5)

    rows = mix.allocate(docs).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == {"Z": 2, "a": 1.5 * 50_149 - 2 - 196, "b": 0, None: 196}
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in rows)
    assert (
        abs(sum(row.taken for row in rows if row.source == "a") - targets["a"])
        <= 25_000
    )
    assert len({(row.doc_id, row.copies) for row in rows}) == len(set(ids))

    mixed_df = mix.apply(docs.repartition(3))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )


def test_assigns_weights_and_targets_to_many_sources_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(4)
    sources = [*sorted(f"{rng.choice('aZé😀\uffee')}{n}" for n in range(900)), None]
    sizes = np.array([int(rng.lognormvariate(2, 1.5)) for _ in sources])
    docs = documents(spark, ["w " * size for size in sizes], source=sources)
    rows = CorpusMix((3, 1, 2), budget=1.8).allocate(docs.repartition(4)).collect()

    weights = np.resize([3, 1, 2], len(sources))
    low = 0
    high = 2 * sizes.sum()
    for _ in range(100):
        scale = (low + high) / 2
        targets = np.minimum(2 * sizes, weights * scale)
        low, high = (scale, high) if targets.sum() < 1.8 * sizes.sum() else (low, scale)
    assert {row.source: row.target for row in rows} == pytest.approx(
        dict(zip(sources, targets))
    )


def test_budget_exceeding_all_caps_fills_only_weighted_sources(spark):
    docs = documents(spark, ["a b c", "d e", "f"], source=["web", "books", None])
    rows = CorpusMix({"web": 0.1, None: 5}, budget=9).allocate(docs).collect()
    expected = {"web": (6, 6), "books": (0, 0), None: (2, 2)}
    assert {row.source: (row.target, row.taken) for row in rows} == expected


def test_empty_input_returns_no_rows(spark):
    assert CorpusMix((1,)).allocate(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"budget": -1}, {"fixed": "tokens"}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CorpusMix(**{"weights": (1,), **settings})
