"""URL filtering based on curated allow/block rules and host reputation.

Uses only built-in Spark functions. Page labels are pre-aggregated per host within each task, and
the reputation is joined back with a salted join to avoid skew from large hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from overstrata.llm.columns import column, temp_column_name
from overstrata.llm.host_reputation import host_reputation
from overstrata.operators.lookup import join_salted

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<[^<>]*>"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    z: float = 1.645,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_rate``, ``bad_rate_bound`` and ``verdict`` to pages.

    The longest matching rule takes precedence, with ties resolved in favour of block rules. If no
    rule matches, a page is blocked when the lower bound of its host's bad page rate (the posterior
    rate minus ``z`` standard deviations) exceeds ``max_bad_rate``. ``is_bad`` is each page's label,
    from reviews or a content filter such as ``is_junk_page``, and is null for unlabelled pages.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path, and is classified by the reputation of the empty host.
    Duplicate rows are counted and returned individually. Existing columns with the same names as
    the added ones are replaced.
    """
    url = coalesce(column(url_col).cast("string"), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    labels = pages.select(host.alias("host"), is_bad.alias("bad"))
    reputation = host_reputation(labels, public_suffixes)
    lower_bound = greatest(col("bad_rate") - z * col("bad_rate_sd"), lit(0.0))
    host_rates = reputation.select(
        "host", "bad_rate", lower_bound.alias("bad_rate_bound")
    )

    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    salt_col = temp_column_name()
    parsed = pages.withColumns(
        {"host": host, "path": path, salt_col: _salt_hash(pages, url)}
    )
    joined = join_salted(
        parsed.drop("bad_rate", "bad_rate_bound"),
        host_rates,
        ["host"],
        "inner",
        spread_by=salt_col,
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], reputation_verdict)
    return joined.withColumns({"rule": rule["name"], "verdict": verdict}).drop(salt_col)


def is_junk_page(html: Column, max_symbol_ratio: float = 0.08) -> Column:
    """Return whether punctuation and symbols exceed ``max_symbol_ratio`` of the visible text.

    Returns null for a page with no visible text.
    """
    text = trim(
        regexp_replace(regexp_replace(html, _MARKUP_PATTERN, " "), r"&#?\w+;", "&")
    )
    symbols = regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", "")
    return try_divide(length(symbols), length(text)) > max_symbol_ratio


def _salt_hash(pages: DataFrame, url: Column) -> Column:
    """Hash the URL and integer id columns, to salt rows sharing a URL without reading content."""
    id_cols = [
        column(name) for name, dtype in pages.dtypes if dtype in ("int", "bigint")
    ]
    return F.hash(url, *id_cols)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    ):
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    return matched_rule
