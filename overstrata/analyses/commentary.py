"""Render report findings as text, for use as talking points in the meeting with the bank."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame

from overstrata.analyses import insights, reports
from overstrata.cohorts import DIGIT_CODES, CohortCodes
from overstrata.functions.formats import NumberFormat
from overstrata.functions.sql import literal, quoted
from overstrata.operators.ranking import with_row_number
from overstrata.operators.stratify import stratify_all
from overstrata.schema import PER_CLIENT

_COHORT_SORT_ORDER = "IF(cohort = 'personal', 1, 2)"


class _CommentaryTemplate(NamedTuple):
    """A sentence template with ``{SQL:number pattern}`` placeholders and a SQL sort expression."""

    sentence: str
    order: str = "1"


_COMMENTARY_TEMPLATES = {
    "leading_statuses": _CommentaryTemplate(
        "Status {account_status} has {pct_items:0.0}% of all items.", "position"
    ),
    "disproportion": _CommentaryTemplate(
        "Type {business_flag} has {pct_accounts:0.0}% of open accounts"
        " but {pct_items:0.0}% of their items.",
        "position",
    ),
    "deposit_frequency": _CommentaryTemplate(
        "Among {accounts:#,##0} {cohort} accounts, the commonest deposit count is {top_bin}.",
        _COHORT_SORT_ORDER,
    ),
    "tails": _CommentaryTemplate(
        "{coalesce(zero_pct, 0):0.0}% of {cohort} accounts have no items,"
        " and {heavy_pct:0.0}% have 37 or more.",
        _COHORT_SORT_ORDER,
    ),
    "concentration": _CommentaryTemplate(
        "The leading bins ({top_bins}) hold {top_pct:0.0}% of personal items."
    ),
    "no_items_gap": _CommentaryTemplate(
        "Per hundred, {gap:0.0} {verdict} business than personal accounts have no items."
    ),
    "pay_ratios": _CommentaryTemplate(
        "The bank pays {personal_pay_ratio * 100:0.0}% of personal items"
        " and {business_pay_ratio * 100:0.0}% of business items."
    ),
    "extremes": _CommentaryTemplate(
        "Personal accounts average {zero_avg_dep_count:0.0} deposits and {zero_avg_swipes:0} swipes"
        " without items, and {heavy_avg_dep_count:0.0} and {heavy_avg_swipes:0} with 49 or more."
    ),
}


def key_findings(
    accounts: DataFrame,
    codes: CohortCodes = DIGIT_CODES,
    scope: Sequence[str] = PER_CLIENT,
) -> DataFrame:
    """Return ``line_no``, ``topic`` and ``finding`` rows for each scope, using a single scan.

    A finding is omitted if any of its placeholder values is null.
    """
    metrics_by_topic = _figures(accounts, codes, scope)
    topic_dfs = [
        metrics_by_topic[topic].selectExpr(
            *map(quoted, scope),
            f"array({index}, {template.order}) AS place",
            f"{literal(topic)} AS topic",
            f"{_template_to_sql(template.sentence)} AS finding",
        )
        for index, (topic, template) in enumerate(_COMMENTARY_TEMPLATES.items())
    ]
    findings_df = reduce(lambda acc, df: acc.union(df), topic_dfs).where(
        "finding IS NOT NULL"
    )
    return with_row_number(findings_df, scope, "place", name="line_no").drop("place")


def _figures(
    accounts: DataFrame, codes: CohortCodes, scope: Sequence[str]
) -> Mapping[str, DataFrame]:
    """Return the metrics that populate each template, keyed by topic."""
    specs = {
        "status": reports.status_summary(codes.everyone),
        "type": reports.type_volume(codes.open),
        "personal_deposits": reports.deposit_distribution(codes.personal),
        "business_deposits": reports.deposit_distribution(codes.business),
        "personal_items": reports.nsf_metrics(codes.personal),
        "business_items": reports.nsf_metrics(codes.business),
    }
    tables = stratify_all(accounts, specs, scope, mark_totals=True)

    def union_cohorts(name: str) -> DataFrame:
        personal_df = tables[f"personal_{name}"].selectExpr("*", "'personal' AS cohort")
        return personal_df.union(
            tables[f"business_{name}"].selectExpr("*", "'business' AS cohort")
        )

    by_items = union_cohorts("items")
    by_type = insights.item_disproportion(tables["type"], scope)
    return {
        "leading_statuses": insights.top_statuses(tables["status"], scope),
        "disproportion": by_type.where("verdict IS NOT NULL"),
        "deposit_frequency": insights.deposit_insights(
            union_cohorts("deposits"), scope
        ),
        "tails": insights.nsf_tail_shares(by_items, scope),
        "concentration": insights.nsf_concentration(tables["personal_items"], scope),
        "no_items_gap": insights.zero_nsf_gap(by_items, scope),
        "pay_ratios": insights.pay_ratio_gap(by_items.where("items > 0"), scope),
        "extremes": insights.nsf_extremes(tables["personal_items"], scope),
    }


def _template_to_sql(template: str) -> str:
    """Compile a template to a SQL expression that is null if any placeholder value is null."""
    parts = []
    for literal_text, field, pattern, _ in Formatter().parse(template):
        parts.append(literal(literal_text))
        if field:
            parts.append(
                f"nullif({NumberFormat(pattern).text(field)}, '')" if pattern else field
            )
    return f"concat({', '.join(parts)})"
