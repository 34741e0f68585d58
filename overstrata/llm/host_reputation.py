"""Empirical Bayes estimates of each host's bad-page rate, using only built-in Spark functions.

The model is hierarchical: a host's rate has a beta prior centered on the rate of its registered
domain, a domain's on that of its suffix, and a suffix's on the global rate. The strength of each
prior is estimated from the variance between siblings. Counts are aggregated bottom-up and priors
are propagated top-down, so hosts with few labelled pages shrink toward their parent's rate, while
hosts with many are dominated by their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from overstrata.functions.sql import literal, is_in
from overstrata.operators.lookup import join_salted
from overstrata.session import stage

# Second-level labels that form a public suffix with a country-code TLD, as in co.uk.
_CCTLD_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
_HIERARCHY_LEVELS = ("host", "domain", "suffix", "root")
# Prior strength in pages: the default (too few siblings to estimate it), minimum and maximum.
_USUAL_STRENGTH = 10.0
_LEAST_STRENGTH = 1.0
_MOST_STRENGTH = 200.0


def host_reputation(
    outcomes: DataFrame, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Estimate each host's posterior bad-page rate from rows of ``host`` and boolean ``bad``.

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, and the posterior mean ``bad_rate``
    and standard deviation ``bad_rate_sd``. A null ``bad`` is not counted, but its host still gets a
    row. ``public_suffixes`` lists additional multi-label suffixes under which unrelated owners
    register domains. Only one aggregate row per level is collected to the driver.
    """
    counts = outcomes.groupBy("host").agg(
        count("bad").alias("n"), count_if("bad").alias("bad")
    )
    nodes = stage(_add_domain_hierarchy(counts, public_suffixes), "hosts")

    child_levels = []
    for depth, (level, parent) in enumerate(pairwise(_HIERARCHY_LEVELS), 1):
        strength = literal(_estimate_prior_strength(nodes, parent))
        # A child's pages are correlated, so down-weight them to their effective sample size.
        children = nodes.selectExpr(
            "*", f"({strength} + 1) / ({strength} + n) AS weight"
        )
        child_levels.append((children, level, parent, strength))
        weighted_sums = [
            expr(f"sum(weight * {name}) AS {name}") for name in ("n", "bad")
        ]
        nodes = stage(
            children.groupBy(*_HIERARCHY_LEVELS[depth:]).agg(*weighted_sums),
            f"{parent}-evidence",
        )

    posterior = nodes.selectExpr("root", "bad + 1 AS alpha", "n + 2 AS total")
    for children, level, parent, strength in reversed(child_levels):
        parent_posterior = posterior.select(parent, "alpha", "total")
        posterior = (
            join_salted(children, parent_posterior, [parent], "inner", spread_by=level)
            # The prior is the parent's leave-one-out posterior, which also caps its strength.
            .selectExpr("*", "total - weight * n AS rest")
            .selectExpr("*", "(alpha - weight * bad) / rest AS prior_mean")
            .selectExpr("*", f"{strength} * rest / ({strength} + rest + 1) AS prior")
            .withColumn("alpha", expr("bad + prior * prior_mean"))
            .withColumn("total", expr("n + prior"))
        )
    return posterior.selectExpr(
        *_HIERARCHY_LEVELS[:-1],
        "n AS n_labelled",
        "alpha / total AS bad_rate",
        "sqrt(alpha * (total - alpha) / (total + 1)) / total AS bad_rate_sd",
    )


def _add_domain_hierarchy(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``root`` columns derived from ``host``.

    User info, the port and a trailing dot are ignored. An IP address is its own domain.
    """
    hostname = rf"regexp_replace(substring_index(host, '@', -1), {literal(r'\.?(:\d*)?\z')}, '')"
    is_ip_address = f"name RLIKE {literal(r'^(\[.*\]|[\d.]*)\z')}"
    suffixes_by_length: dict[int, list[str]] = {}
    for suffix in public_suffixes:
        suffixes_by_length.setdefault(suffix.count(".") + 1, []).append(suffix)
    branches = [
        f"WHEN {is_in(f"substring_index(name, '.', -{length})", suffixes)} THEN {length}"
        for length, suffixes in sorted(suffixes_by_length.items(), reverse=True)
    ]
    cctld_pattern = literal(
        rf"\.({'|'.join(_CCTLD_SECOND_LEVEL_LABELS)})\.[a-z][a-z]\z"
    )
    n_suffix_labels = (
        f"CASE {' '.join(branches)} WHEN name RLIKE {cctld_pattern} THEN 2 ELSE 1 END"
    )
    return (
        hosts.selectExpr("*", f"{hostname} AS name")
        .selectExpr(
            "*",
            f"if({is_ip_address}, name, substring_index(name, '.', -1 - {n_suffix_labels})) AS domain",
            f"if({is_ip_address}, '', substring_index(name, '.', -{n_suffix_labels})) AS suffix",
            "'' AS root",
        )
        .drop("name")
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta prior's ``alpha + beta`` by the method of moments.

    Sampling noise explains part of the variance between siblings' rates. The excess variance is
    ``1 / (strength + 1)`` of its maximum, reached when each sibling's pages are all good or all bad.
    """
    sibling_stats = (
        nodes.where("n > 0")
        .groupBy(parent)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(bad) / sum(n) AS rate"),
            expr("sum(pow(bad, 2) / n) - pow(sum(bad), 2) / sum(n) AS scatter"),
            expr("sum(n) - sum(pow(n, 2)) / sum(n) AS pages"),
        )
        .where("freedom > 0")
    )
    excess_variance, max_excess = sibling_stats.selectExpr(
        "sum(scatter - rate * (1 - rate) * freedom)",
        "sum(rate * (1 - rate) * (pages - freedom))",
    ).first()
    if max_excess is None or max_excess < 1:
        return _USUAL_STRENGTH
    return min(
        max(max_excess / max(excess_variance, 1e-9) - 1, _LEAST_STRENGTH),
        _MOST_STRENGTH,
    )
