"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from overstrata.llm.host_reputation import host_reputation
from overstrata.llm.queries import URL_RULES
from overstrata.llm.url_filter import UrlRule, classify_urls, is_junk_page
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


def expand_counts_to_outcomes(counts):
    return [
        (key, i < n_bad)
        for key, (n_bad, n_total) in counts.items()
        for i in range(n_total)
    ]


def test_rules_take_precedence_over_host_reputation(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://A.NET": ("a.net", "", None, "allow"),
        "http://É.Net/En/?q=/x": ("É.net", "/En/", "net/", "block"),
        "http://m.example.net/en/1#top": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/?u=y://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://a.net?next=/b": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        f"http://tie.test{long_path}": ("tie.test", long_path, "tie.test/x", "block"),
        "http://junk.org/fr/": ("junk.org", "/fr/", "org/fr/", "allow"),
        "http://junk.org/": ("junk.org", "/", None, "block"),
        "http://fine.org/": ("fine.org", "/", None, "allow"),
        "http://unlucky.org/": ("unlucky.org", "/", None, "allow"),
    }
    counts = {"http://junk.org/": (45, 50), "http://fine.org/": (9, 900)}
    counts["http://unlucky.org/"] = (1, 1)
    rows = [*((url, None) for url in expected), *expand_counts_to_outcomes(counts)]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    pages_df = make_dataframe(spark, indexed_rows, "n long, url string, bad boolean")
    pages_df = with_conflicting_columns(pages_df, "host", "rule", "bad_rate", "domain")
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.test", "/x"),
        UrlRule("block", "tie.test", "/x"),
    ]

    result = classify_urls(pages_df, col("bad"), rules)
    assert "Python" not in get_physical_plan(result) and len(
        set(result.columns)
    ) == len(result.columns)
    actual = collect_sorted_rows(
        result, "host", "path", "rule", "verdict", "domain", order="n"
    )
    assert actual == [(*expected[url], "mine") for url, _ in rows]


def test_hosts_with_few_observations_shrink_toward_domain_prior(spark):
    counts = {f"h{n}.farm.co.uk": (18, 20) for n in range(8)}
    counts |= {
        f"h{n}.site{site}.co.uk": (n % 3, 20) for n in range(8) for site in range(8)
    }
    counts |= {"honest.farm.co.uk": (0, 5000), "once.site0.co.uk": (1, 1)}
    unlabeled_hosts = ["me@new.farm.co.uk.:8080", "new.site0.co.uk"]
    unlabeled_hosts += ["10.0.0.1", "a.b.pages.test", "x.y.test"]
    rows = [
        *expand_counts_to_outcomes(counts),
        *((host, None) for host in unlabeled_hosts),
    ]
    df = make_dataframe(spark, rows, "host string, bad boolean")
    hosts = {row.host: row for row in host_reputation(df, ["pages.test"]).collect()}

    assert [(hosts[host].domain, hosts[host].suffix) for host in unlabeled_hosts] == [
        ("farm.co.uk", "co.uk"),
        ("site0.co.uk", "co.uk"),
        ("10.0.0.1", ""),
        ("b.pages.test", "pages.test"),
        ("y.test", "test"),
    ]
    assert (
        hosts[unlabeled_hosts[0]].bad_rate > 0.6
        and hosts[unlabeled_hosts[1]].bad_rate < 0.2
    )
    assert hosts["honest.farm.co.uk"].bad_rate < 0.02
    assert hosts[unlabeled_hosts[1]].bad_rate < hosts["once.site0.co.uk"].bad_rate < 0.7
    assert hosts["honest.farm.co.uk"].bad_rate_sd < hosts["h0.farm.co.uk"].bad_rate_sd
    assert hosts["h0.farm.co.uk"].bad_rate_sd < hosts[unlabeled_hosts[0]].bad_rate_sd


def test_single_host_posterior_uses_weakened_uniform_prior(spark):
    df = make_dataframe(
        spark, expand_counts_to_outcomes({"a.test": (3, 4)}), "host string, bad boolean"
    )
    prior_strength = 2.0
    for _ in ("suffix", "domain", "host"):
        prior_strength = 10 * prior_strength / (10 + prior_strength + 1)
    assert host_reputation(df).first().bad_rate == pytest.approx(
        (3 + prior_strength / 2) / (4 + prior_strength)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_dataframe(spark, [], "url string"), lit(True)).collect()
        == []
    )


def test_junk_detection_uses_only_visible_text(spark):
    expected = {
        None: None,
        "<script>never closed ###": None,
        "<style>*{}</style><p class='#$%'>Plain words, and many more of them here</p>": False,
        "<p>buy&amp;&amp;&amp; now</p>": True,
    }
    df = make_dataframe(spark, [(html,) for html in expected], "html string")
    assert dict(df.select("html", is_junk_page(col("html"))).collect()) == expected
