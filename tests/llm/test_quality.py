"""Tests for text statistics against brute force, and for learned rules on held-out examples."""

import numpy as np

from overstrata.llm.decision_list import first_match_expr, learn_rules
from overstrata.llm.quality import QualityFilter
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_and_base_rules_handle_edge_cases(spark):
    repeated_passage = random_text(4, 15)
    boundary_texts = [random_text(3, 49), random_text(3, 50)]
    boundary_texts += [
        f"{repeated_passage} {random_text(5, n)} {repeated_passage}" for n in (29, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(random_text(n, 40, "a") for n in range(30)),
        random_text(1, 250_000, "ab"),
    ]
    texts += boundary_texts
    evaluated_df = QualityFilter().judge(
        with_conflicting_columns(documents(spark, texts), "n_words", "kept")
    )
    rows = [
        row.asDict() for row in evaluated_df.drop("text").orderBy("doc_id").collect()
    ]
    for row, text in zip(rows, texts, strict=True):
        assert brute_force.compute_text_statistics(text).items() <= row.items()
    assert [row["kept"] for row in rows[-4:]] == [False, True, False, True]
    assert all(row["base_failed"] and not row["kept"] for row in rows[:-5])


def test_rules_recover_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(3)
    x, y, z = rng.random((3, 6000))
    true_labels = (x > 0.7) & (y <= 0.4) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_rules(
        {"x": x[:4000], "y": y[:4000], "z": z[:4000]}, noisy_labels[:4000]
    )
    assert len(rules) <= 4 and max(len(rule.tests) for rule in rules[:2]) <= 4

    held_out_df = make_dataframe(
        spark, zip(x[4000:], y[4000:], z[4000:]), "x double, y double, z double"
    )
    matches = held_out_df.selectExpr(
        first_match_expr(rules, {name: name for name in "xyz"})
    ).collect()
    assert (
        np.mean([rule is not None for (rule,) in matches] == true_labels[4000:]) > 0.99
    )


def test_constant_feature_produces_no_rules():
    for targets in ([True, False] * 10, [True] * 20, [False] * 20):
        assert learn_rules({"x": np.ones(20)}, np.array(targets)) == []


def test_fitted_filter_drops_only_low_quality_documents_including_unlabelled(spark):
    # Two synthetic types of corruption; str leaves the text unchanged.
    transforms = [str.upper, lambda text: text.replace(" ", " 404 "), str, str, str]
    texts = [transforms[n % 5](random_text(n, 80)) for n in range(400)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "bad", "id", "kept", "row"
    )
    label_rows = [(n, int(n % 5 > 1)) for n in range(200)]
    labels_df = make_dataframe(
        spark,
        [*label_rows * 2, (200, None), (None, 0), (9999, 0), (400, 1)],
        LABELS_SCHEMA,
    )

    fitted_filter = QualityFilter().fit(docs.union(docs), labels_df, max_labelled=120)
    assert (
        len(fitted_filter.rules) == 2
        and sum(rule.n_right for rule in fitted_filter.rules) < 70
    )
    filtered_df = fitted_filter.keep(docs)
    assert (
        get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
        and filtered_df.columns == docs.columns
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400) if n % 5 > 1
    ]


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs = documents(spark, [])
    fitted_filter = QualityFilter().fit(
        docs, make_dataframe(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert fitted_filter.rules == () and fitted_filter.keep(docs).collect() == []
