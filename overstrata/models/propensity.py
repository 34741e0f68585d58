"""Propensity models: logistic regressions on account columns, evaluated on a holdout set.

MLlib fits the coefficients. The model is saved as a single SQL expression that maps account columns
to a probability, so scoring is a plain projection with no training/serving skew in the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from overstrata.analyses.features import NET_ITEMS, RiskLimits
from overstrata.analyses.reports import ELIGIBLE_STATUSES
from overstrata.cohorts import ANY_CODES, Cohort
from overstrata.functions.numeric import ratio
from overstrata.functions.sql import literal, is_in
from overstrata.functions.text import parse_opt_in
from overstrata.operators.aggregation import aggregate
from overstrata.operators.ranking import with_preceding_totals
from overstrata.session import run_concurrently, stage, temporary_stages
from overstrata.sinks.store import ReportStore

MODEL = "model"
HOLDOUT_QUALITY = "holdout_quality"

_MAX_ITERATIONS = 500
_FOLDS = 1000
# All rows of an account share a fold, so duplicates cannot leak from training into the holdout.
_FOLD = (
    f"pmod(xxhash64(client_id, acct_no, IF(acct_no IS NULL, row_id, NULL)), {_FOLDS})"
)
_ELIGIBLE = is_in("od_status", ELIGIBLE_STATUSES)


@dataclass(frozen=True)
class ModelTarget:
    """The cohort, label and features of a propensity model.

    Attributes:
        cohort: The rows used for training and scoring.
        label: A SQL predicate, null where the outcome is unknown.
        amounts: The numeric input columns.
        traits: SQL predicates used as binary features.
    """

    cohort: Cohort
    label: str
    amounts: Sequence[str]
    traits: Sequence[str]

    def features(self) -> list[str]:
        """Return the SQL expressions for the features, which are never null.

        Amounts are long-tailed, so they get a signed log transform, plus indicators for
        non-positive and missing values.
        """
        log_exprs = [
            f"coalesce(signum({c}) * log1p(abs(double({c}))), 0)" for c in self.amounts
        ]
        flags = [
            f"{column} {check}"
            for column in self.amounts
            for check in ("<= 0", "IS NULL")
        ]
        return log_exprs + [f"IF({flag}, 1D, 0D)" for flag in (*flags, *self.traits)]


FREQUENT_USER = ModelTarget(
    cohort=ANY_CODES.open,
    label=f"{NET_ITEMS} > {RiskLimits().frequent_items}",
    amounts=(
        "avg_bal",
        "deposit_count",
        "deposit_amount",
        "swipes",
        "spend",
        "od_limit",
    ),
    traits=(
        _ELIGIBLE,
        is_in("business_flag", ANY_CODES.business_codes),
        parse_opt_in("reg_e_flag"),
    ),
)

OPT_IN = ModelTarget(
    cohort=ANY_CODES.personal,
    label=parse_opt_in("reg_e_flag"),
    amounts=("swipes", "spend", "avg_bal", "deposit_count", "od_limit", "total_items"),
    # Customers have been asked at account opening since the opt-in rule took effect in July 2010.
    traits=(_ELIGIBLE, "open_date >= DATE '2010-07-01'"),
)


def train_and_score(
    accounts: DataFrame,
    target: ModelTarget,
    output: str,
    holdout_share: float = 0.2,
    max_training_rows: int = 5_000_000,
) -> DataFrame:
    """Train one model across all clients and return the cohort's scored rows.

    Adds ``label``, ``is_holdout`` and ``probability``. Writes the ``model``, which ``score`` loads,
    and its ``holdout_quality`` under ``output``. A training set larger than ``max_training_rows``
    is downsampled to about that size by a hash of ``row_id``. All rows are still scored, and the
    full holdout set is evaluated. Raises an error if the fit does not converge.
    """
    spark = accounts.sparkSession
    df = accounts.where(target.cohort.condition).selectExpr(
        "*", f"{target.label} AS label"
    )
    holdout_folds, n_train, n_positive = _choose_holdout_folds(df, holdout_share)
    df = df.selectExpr(
        "*", f"label IS NOT NULL AND {is_in(_FOLD, holdout_folds)} AS is_holdout"
    )
    base_rate = (n_positive + 0.5) / (n_train + 1)
    # Fall back to the base rate if the training set has fewer than two classes.
    formula = literal(base_rate)
    if 0 < n_positive < n_train:
        sampled = f"pmod(xxhash64(row_id), {n_train}) < {max_training_rows}"
        with temporary_stages(spark):
            formula = _fit(
                df.where(f"label IS NOT NULL AND NOT is_holdout AND {sampled}"), target
            )
    model = SQLTransformer(
        statement=f"SELECT *, {formula} AS probability FROM __THIS__"
    )

    scored_df = model.transform(df)
    store = ReportStore(spark, output)
    run_concurrently(
        spark,
        [
            lambda: model.write().overwrite().save(store.claim(MODEL)),
            lambda: store.write(HOLDOUT_QUALITY, holdout_quality(scored_df, base_rate)),
        ],
    )
    return scored_df


def score(accounts: DataFrame, output: str) -> DataFrame:
    """Add ``probability`` to a new extract using the model saved under ``output``."""
    model = SQLTransformer.load(ReportStore(accounts.sparkSession, output).path(MODEL))
    return model.transform(accounts)


def holdout_quality(scored_df: DataFrame, base_rate: float) -> DataFrame:
    """Return one row of holdout metrics: counts, ROC AUC, and model and base-rate log loss.

    The AUC is exact: only equal probabilities count as ties.
    """
    stats_df = aggregate(
        scored_df.where("is_holdout"),
        ["probability"],
        {
            "positives": "count_if(label)",
            "negatives": "count_if(NOT label)",
            "loss": f"sum({_log_loss('probability')})",
            "base_loss": f"sum({_log_loss(literal(base_rate))})",
        },
    )
    aggs = {"below": ("sum", "negatives")}
    ranked_df = with_preceding_totals(
        stats_df, [], "floor(probability * 1e5)", "probability", aggs
    )
    row_count = "sum(positives + negatives)"
    pair_count = "double(sum(positives)) * sum(negatives)"
    return aggregate(
        ranked_df.selectExpr("*", "below + negatives / 2 AS outranked"),
        [],
        {
            "row_count": f"coalesce({row_count}, 0)",
            "positives": "coalesce(sum(positives), 0)",
            "roc_auc": ratio("sum(positives * outranked)", pair_count),
            "log_loss": ratio("sum(loss)", row_count),
            "base_rate_log_loss": ratio("sum(base_loss)", row_count),
        },
    )


def estimate_rates(scored_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the observed rate and an estimate that imputes null labels with ``probability``."""
    return aggregate(
        scored_df,
        scope,
        {
            "row_count": "count(*)",
            "labelled_rows": "count(label)",
            "observed_rate": "avg(double(label))",
            "estimated_rate": "avg(coalesce(double(label), probability))",
        },
    )


def _log_loss(probability: str) -> str:
    return f"-ln(greatest(IF(label, {probability}, 1 - {probability}), 1e-15))"


def _choose_holdout_folds(
    df: DataFrame, holdout_share: float
) -> tuple[list[int], int, int]:
    """Return the holdout folds, the training row count and the training positive count.

    Folds are selected greedily in order, skipping any that would exceed ``holdout_share``. This
    preserves the share under skew, even if one account number covers a third of the rows.
    """
    folds = aggregate(
        df.where("label IS NOT NULL").selectExpr("label", f"{_FOLD} AS fold"),
        ["fold"],
        {"size": "count(*)", "positives": "count_if(label)"},
    ).collect()
    remaining_capacity = holdout_share * sum(fold.size for fold in folds)
    holdout_folds, n_train, n_positive = [], 0, 0
    for fold in sorted(folds):
        if fold.size <= remaining_capacity:
            holdout_folds.append(fold.fold)
            remaining_capacity -= fold.size
        else:
            n_train += fold.size
            n_positive += fold.positives
    return holdout_folds, n_train, n_positive


def _fit(train_df: DataFrame, target: ModelTarget) -> str:
    """Fit the regression and return its probability as SQL over the same feature expressions."""
    features = target.features()
    examples_df = train_df.selectExpr(
        "double(label) AS label", f"array({', '.join(features)}) AS x"
    )
    # Materialize the input because MLlib evaluates it several times.
    examples_df = stage(examples_df, "examples")
    estimator = LogisticRegression(regParam=1e-4, tol=1e-5, maxIter=_MAX_ITERATIONS)
    model = estimator.fit(examples_df.withColumn("features", array_to_vector("x")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge in {_MAX_ITERATIONS} iterations"
        )
    terms = [
        f"{literal(float(weight))} * {x}"
        for weight, x in zip(model.coefficients, features)
    ]
    return f"1 / (1 + exp(-({' + '.join([literal(model.intercept), *terms])})))"
