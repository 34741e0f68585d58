"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown one condition at a time on two thirds of the examples, then pruned to the prefix
that scores best on the held-out third. The examples it covers are removed, and the next rule is
learned from the rest (Fürnkranz and Widmer, "Incremental reduced error pruning", 1994).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from overstrata.functions.sql import literal

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A condition: ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {self._operator} {self.value:.4g}"

    def holds(self, features: Features, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that satisfy the condition."""
        return (features[self.feature][rows] > self.value) == self.above

    def sql(self, expressions: Mapping[str, str]) -> str:
        """Render the condition as a Spark SQL predicate, given each feature's SQL expression."""
        return f"({expressions[self.feature]}) {self._operator} {literal(self.value)}"

    @property
    def _operator(self) -> str:
        return ">" if self.above else "<="


@dataclass(frozen=True)
class DecisionRule:
    """A conjunction of conditions, with its true and false positive counts.

    The counts exclude examples covered by earlier rules.
    """

    tests: tuple[Threshold, ...]
    n_right: int
    n_wrong: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.tests))


def first_match_expr(
    rules: Sequence[DecisionRule], expressions: Mapping[str, str]
) -> str:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    branches = [
        f"WHEN {' AND '.join(t.sql(expressions) for t in rule.tests)} THEN {literal(str(rule))}"
        for rule in rules
    ]
    return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS string)"


def learn_rules(
    features: Features,
    targets: np.ndarray,
    *,
    min_precision: float = 0.7,
    min_support: int = 2,
    attempts: int = 3,
) -> list[DecisionRule]:
    """Learn rules that match the positive examples, and return them in evaluation order.

    A rule needs at least ``min_support`` true positives, and must reach ``min_precision`` on both
    the remaining examples and the held-out pruning set. Learning stops after ``attempts``
    consecutive random splits fail to produce such a rule.
    """
    rng = np.random.default_rng(0)
    rules = []
    remaining = np.arange(len(targets))
    failures = 0
    while failures < attempts and targets[remaining].sum() >= min_support:
        shuffled = rng.permutation(remaining)
        by_class = shuffled[np.argsort(~targets[shuffled], kind="stable")]
        holdout = by_class[1::3]
        conditions = _grow_rule(features, targets, np.setdiff1d(remaining, holdout))
        conditions = _prune_rule(conditions, features, targets, holdout)

        covered = _matching_rows(conditions, features, remaining)
        covered_holdout = _matching_rows(conditions, features, holdout)
        true_positives = int(targets[covered].sum())
        is_precise = (
            len(covered_holdout)
            and min(targets[covered].mean(), targets[covered_holdout].mean())
            >= min_precision
        )
        if conditions and is_precise and true_positives >= min_support:
            rules.append(
                DecisionRule(
                    tuple(conditions), true_positives, len(covered) - true_positives
                )
            )
            remaining = np.setdiff1d(remaining, covered)
            failures = 0
        else:
            failures += 1
    return rules


def _matching_rows(
    conditions: Sequence[Threshold], features: Features, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(features, rows)]
    return rows


def _grow_rule(
    features: Features, targets: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    conditions = []
    while not targets[rows].all() and (
        condition := _find_best_split(features, targets, rows)
    ):
        conditions.append(condition)
        rows = rows[condition.holds(features, rows)]
    return conditions


def _find_best_split(
    features: Features, targets: np.ndarray, rows: np.ndarray
) -> Threshold | None:
    """Return the condition with the highest information gain, breaking ties by widest margin."""
    n_positives = targets[rows].sum()
    best_split, best_score = None, (1e-9, 0.0)
    for name, values in features.items():
        order = rows[np.argsort(values[rows])]
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values)) + 1
        if not (len(splits) and n_positives):
            continue
        positives_below = np.cumsum(targets[order])[splits - 1]
        sides = [
            (False, positives_below, splits),
            (True, n_positives - positives_below, len(rows) - splits),
        ]
        for above, positives, sizes in sides:
            gains = positives * np.log2(
                np.maximum(positives, 1) * len(rows) / (sizes * n_positives)
            )
            split = splits[gains.argmax()]
            low = sorted_values[split - 1]
            high = sorted_values[split]
            score = (gains.max(), (high - low) / sorted_values.std())
            if score > best_score:
                midpoint = min((low + high) / 2, np.nextafter(high, low))
                best_split = Threshold(name, above, float(midpoint))
                best_score = score
    return best_split


def _prune_rule(
    conditions: list[Threshold],
    features: Features,
    targets: np.ndarray,
    rows: np.ndarray,
) -> list[Threshold]:
    """Return the shortest prefix that maximises true positives minus false positives on ``rows``."""

    def score_prefix(length: int) -> int:
        covered = _matching_rows(conditions[:length], features, rows)
        return 2 * targets[covered].sum() - len(covered)

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
