"""Test segmentation against NumPy and evaluate propensity models on holdout accounts."""

import numpy as np
import pandas as pd
import pytest

from overstrata.cohorts import ANY_CODES
from overstrata.models import propensity, segments
from overstrata.plans import models
from overstrata.sources.tables import read_accounts
from tests.support import accounts, collect_sorted_rows


def within_group_sum_of_squares(features, groups):
    return (
        ((features - features.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
    )


def roc_auc(labels, scores):
    ranks, num_positives = scores.rank(), labels.sum()
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def log_loss(labels, probability):
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_are_converged_compact_and_numbered_by_size(
    spark, request, tmp_path, tables
):
    cohort_df = read_accounts(spark, request.getfixturevalue(tables)).where(
        ANY_CODES.open.condition
    )
    segmented_pdf = segments.segment_accounts(cohort_df, str(tmp_path)).toPandas()
    log_features = np.log1p(
        segmented_pdf[list(segments.INPUT_COLUMNS)].fillna(0).clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    centroids = features.groupby(segmented_pdf.segment_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segmented_pdf.segment_no).mean() >= 0.98
    deposit_bands = np.searchsorted(
        [0, 1, 2, 5, 10], segmented_pdf.deposit_count.fillna(0)
    )
    assert within_group_sum_of_squares(
        features, segmented_pdf.segment_no
    ) <= within_group_sum_of_squares(features, deposit_bands)

    profile_pdf = (
        pd.read_parquet(tmp_path / "segments").set_index("segment_no").sort_index()
    )
    assert (
        list(profile_pdf.index) == [1, 2, 3, 4, 5, 6]
        and profile_pdf.row_count.is_monotonic_decreasing
    )
    assert (
        profile_pdf.row_count.to_dict()
        == segmented_pdf.segment_no.value_counts().to_dict()
    )
    assert profile_pdf.filter(like="_score").to_numpy() == pytest.approx(
        centroids.to_numpy()
    )


@pytest.mark.parametrize("kinds", [1, 3, 6, 7])
def test_one_segment_per_distinct_feature_vector_up_to_six(spark, kinds):
    accounts_df = accounts(
        spark, *({"swipes": 7 * n} for n in range(kinds) for _ in range(n + 3))
    )
    assignments = set(
        collect_sorted_rows(
            segments.Segmentation.fit(accounts_df).assign(accounts_df),
            "swipes",
            "segment_no",
        )
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(1, min(kinds, 6) + 1))


def test_segment_kpis_aggregate_open_accounts_per_client(spark, odd_dir):
    segmented_df = models.behavior_segments(spark, odd_dir).join(
        read_accounts(spark, odd_dir), ["row_id", "client_id"]
    )
    groups = segmented_df.toPandas().groupby(["client_id", "segment_no"])
    kpis_pdf = models.behavior_segment_kpis(spark, odd_dir).toPandas()
    kpis_pdf = kpis_pdf.set_index(["client_id", "segment_no"]).sort_index()
    assert kpis_pdf.accounts.to_dict() == groups.acct_no.nunique().to_dict()
    assert list(kpis_pdf.avg_swipes) == pytest.approx(
        list(groups.swipes.mean()), nan_ok=True
    )


@pytest.mark.parametrize(
    ("target", "rule_of_thumb", "hidden"),
    [
        (
            propensity.FREQUENT_USER,
            "-avg_bal",
            ["total_items", "paid_items", "returned_items"],
        ),
        (propensity.OPT_IN, "swipes", ["reg_e_flag"]),
    ],
)
def test_model_outperforms_base_rate_and_heuristic_on_holdout(
    spark, sample_dir, tmp_path, target, rule_of_thumb, hidden
):
    accounts_df = read_accounts(spark, sample_dir)
    scored_df = propensity.train_and_score(accounts_df, target, str(tmp_path))
    scored_pdf = scored_df.selectExpr(
        "*", f"coalesce({rule_of_thumb}, 0) AS guess"
    ).toPandas()
    assert (
        scored_pdf.probability.between(0, 1).all()
        and not scored_pdf.is_holdout[scored_pdf.label.isna()].any()
    )

    labelled_pdf = scored_pdf.dropna(subset="label").astype({"label": bool})
    holdout_pdf = labelled_pdf[labelled_pdf.is_holdout]
    train_pdf = labelled_pdf[~labelled_pdf.is_holdout]
    assert labelled_pdf.is_holdout.mean() == pytest.approx(0.2, abs=0.01)
    assert (
        labelled_pdf.groupby(["client_id", "acct_no"]).is_holdout.nunique().max() == 1
    )
    loss, auc = (
        metric(holdout_pdf.label, holdout_pdf.probability)
        for metric in (log_loss, roc_auc)
    )
    assert loss < log_loss(holdout_pdf.label, train_pdf.label.mean())
    assert auc > roc_auc(holdout_pdf.label, holdout_pdf.guess)

    saved_metrics = pd.read_parquet(tmp_path / "holdout_quality").iloc[0]
    assert saved_metrics.row_count == len(holdout_pdf)
    assert (saved_metrics.log_loss, saved_metrics.roc_auc) == pytest.approx(
        (loss, auc), abs=1e-12
    )

    unlabelled_df = accounts_df.where(target.cohort.condition).drop("acct_no", *hidden)
    rescored_df = propensity.score(unlabelled_df, str(tmp_path))
    assert collect_sorted_rows(
        rescored_df, "row_id", "probability"
    ) == collect_sorted_rows(scored_df, "row_id", "probability")


@pytest.mark.parametrize(
    ("target", "column", "values", "outcomes"),
    [
        (
            propensity.FREQUENT_USER,
            "avg_bal",
            range(649, 249, -1),
            {"paid_items": (0, 9)},
        ),
        (propensity.OPT_IN, "swipes", range(12, 32), {"reg_e_flag": "NY"}),
    ],
)
def test_model_learns_from_narrow_range_features(
    spark, tmp_path, target, column, values, outcomes
):
    rng = np.random.default_rng(1)
    indices = rng.integers(len(values), size=8000)
    labels = rng.logistic(size=8000) < 12 * (indices / len(values) - 0.5)
    overrides = [
        {
            column: values[index],
            **{name: class_values[label] for name, class_values in outcomes.items()},
        }
        for index, label in zip(indices, labels.astype(int))
    ]
    scored_pdf = propensity.train_and_score(
        accounts(spark, *overrides), target, str(tmp_path)
    ).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]
    y_true = holdout_pdf.label
    baseline_scores = holdout_pdf[column] * values.step
    assert (
        roc_auc(y_true, holdout_pdf.probability)
        > roc_auc(y_true, baseline_scores) - 1e-3
    )
    assert log_loss(y_true, holdout_pdf.probability) < 0.5 * log_loss(
        y_true, labels.mean()
    )


def test_training_raises_if_fit_does_not_converge(
    spark, odd_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(propensity, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        propensity.train_and_score(
            read_accounts(spark, odd_dir), propensity.OPT_IN, str(tmp_path)
        )


def test_holdout_fraction_is_not_skewed_by_placeholder_account_number(spark, tmp_path):
    overrides = [
        {"paid_items": n % 9, "acct_no": str(n) if n % 3 else "X"} for n in range(1500)
    ]
    accounts_df = accounts(spark, *overrides)
    scored_df = propensity.train_and_score(
        accounts_df, propensity.FREQUENT_USER, str(tmp_path)
    )
    assert scored_df.where("is_holdout").count() == pytest.approx(300, abs=15)


@pytest.mark.parametrize(
    ("paid_items", "probability"), [(None, 0.5), (0, 0.125), (9, 0.875)]
)
def test_single_class_or_unlabelled_data_falls_back_to_base_rate(
    spark, tmp_path, paid_items, probability
):
    accounts_df = accounts(spark, *[{"paid_items": paid_items}] * 3)
    scored_df = propensity.train_and_score(
        accounts_df, propensity.FREQUENT_USER, str(tmp_path)
    )
    assert collect_sorted_rows(scored_df, "probability") == [(probability,)] * 3


def test_estimated_opt_in_rates_impute_only_missing_labels(spark, odd_dir):
    scored_pdf = models.opt_in_propensity(spark, odd_dir).toPandas()
    labels = scored_pdf.label.astype(float)
    rates_pdf = (
        models.estimated_opt_in_rates(spark, odd_dir).toPandas().set_index("client_id")
    )
    assert (
        rates_pdf.labelled_rows.to_dict()
        == labels.groupby(scored_pdf.client_id).count().to_dict()
    )
    expected = (
        labels.fillna(scored_pdf.probability).groupby(scored_pdf.client_id).mean()
    )
    assert rates_pdf.estimated_rate.to_dict() == pytest.approx(expected.to_dict())


@pytest.mark.parametrize(
    "query", [models.behavior_segments, models.frequent_user_propensity]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
