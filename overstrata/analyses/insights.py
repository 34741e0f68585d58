"""Insights derived from aggregated report tables.

Insights use the tables' rounded values, so they match what the client sees. Each one takes a
table built with ``mark_totals=True``, and none of them scans account rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from overstrata.cohorts import Cohort, Profile
from overstrata.functions.bands import DEPOSIT_BANDS, NSF_BANDS
from overstrata.functions.numeric import (
    DivisionGuard,
    percent,
    ratio,
    round_even,
    total,
)
from overstrata.functions.sql import literal, is_in, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import Stratification
from overstrata.operators.ranking import with_row_number, top_k
from overstrata.operators.stratify import stratify
from overstrata.operators.summaries import detail_rows, filter_by_labels, total_rows
from overstrata.schema import PER_CLIENT

NO_ITEMS = NSF_BANDS.labels[0]
MOST_ITEMS = NSF_BANDS.labels[-1]
HIGH_NSF_BINS = NSF_BANDS.labels[-2:]
NO_DEPOSITS = DEPOSIT_BANDS.labels[0]
MOST_DEPOSITS = DEPOSIT_BANDS.labels[-1]


def stratify_both_cohorts(
    accounts: DataFrame,
    build_spec: Callable[[Cohort], Stratification],
    codes: Profile,
    scope: Sequence[str] = PER_CLIENT,
    *,
    skip_empty: bool = True,
) -> DataFrame:
    """Stratify personal and business accounts into a single table with a ``cohort`` column."""
    is_personal = is_in("business_flag", codes.personal_codes)
    is_business = is_in("business_flag", codes.business_codes)
    combined_cohort = codes.open.where(
        f"IF(cohort = 'personal', {is_personal}, {is_business})", "business_flag"
    )
    return stratify(
        accounts.selectExpr("*", "explode(array('personal', 'business')) AS cohort"),
        build_spec(combined_cohort),
        [*scope, "cohort"],
        mark_totals=True,
        skip_empty=skip_empty,
    )


def compare_cohorts(
    df: DataFrame, measure: str, suffix: str, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Pivot one row per cohort into ``personal_<suffix>`` and ``business_<suffix>`` columns."""
    pivot_aggs = {
        f"{cohort}_{suffix}": _value_for_label("cohort", cohort, quoted(measure))
        for cohort in ("personal", "business")
    }
    return aggregate(df, scope, pivot_aggs)


def item_disposition(
    by_status: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Split each status's items into paid and returned. No items gives 0% paid, 100% returned."""
    pct_paid = round_even(
        percent("paid", "items", DivisionGuard.ZERO_UNLESS_POSITIVE), 1
    )
    return detail_rows(by_status).selectExpr(
        *map(quoted, scope),
        "account_status",
        "items",
        "paid",
        "items - paid AS returned",
        f"{pct_paid} AS pct_paid",
        f"100 - {pct_paid} AS pct_returned",
    )


def top_statuses(
    by_status: DataFrame, scope: Sequence[str] = PER_CLIENT, k: int = 3
) -> DataFrame:
    """Return the top k statuses by share of items, with each share's ratio to the largest."""
    top_df = top_k(detail_rows(by_status), scope, "pct_items DESC, row_no", k)
    return top_df.selectExpr(
        *map(quoted, scope),
        "position",
        "account_status",
        "items",
        "pct_items",
        f"{ratio('pct_items', f'max(pct_items) {window_clause(scope)}')} AS relative_to_max",
    )


def item_disproportion(
    by_type: DataFrame, scope: Sequence[str] = PER_CLIENT, threshold: float = 5.0
) -> DataFrame:
    """Rank account types by size and flag item/account share gaps larger than ``threshold``."""
    verdict = f"CASE WHEN abs(gap) > {literal(threshold)} THEN IF(gap > 0, 'MORE', 'FEWER') END"
    return (
        with_row_number(detail_rows(by_type), scope, "pct_accounts DESC, row_no")
        .selectExpr(
            *map(quoted, scope),
            "position",
            "business_flag",
            "pct_accounts",
            "pct_items",
        )
        .selectExpr("*", "pct_items - pct_accounts AS gap")
        .selectExpr("*", f"{verdict} AS verdict")
    )


def deposit_insights(
    by_deposits: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Return each cohort's modal deposit bin, lowest and highest bin shares, and mean count."""
    aggs = {
        "accounts": "max(IF(is_total, accounts, NULL))",
        "top_bin": "max_by(deposit_bin, (pct_accounts, -row_no)) FILTER (WHERE NOT is_total)",
        "pct_zero": _value_for_label("deposit_bin", NO_DEPOSITS, "pct_accounts"),
        "pct_high": _value_for_label("deposit_bin", MOST_DEPOSITS, "pct_accounts"),
        "avg_dep_count": "max(IF(is_total, avg_dep_count, NULL))",
    }
    return aggregate(by_deposits, [*scope, "cohort"], aggs).where("accounts > 0")


def nsf_tail_shares(
    by_items: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Summarise accounts in the zero-item bin and the two highest bins, per non-empty cohort."""
    is_high_bin = is_in("nsf_bin", HIGH_NSF_BINS)
    tail_aggs = {
        "zero_accounts": _value_for_label("nsf_bin", NO_ITEMS, "accounts"),
        "zero_pct": _value_for_label("nsf_bin", NO_ITEMS, "pct_accounts"),
        "heavy_accounts": total(f"IF({is_high_bin}, accounts, NULL)"),
        "heavy_pct": total(f"IF({is_high_bin}, pct_accounts, NULL)"),
    }
    bins_df = detail_rows(by_items).where("pct_accounts IS NOT NULL")
    return aggregate(bins_df, [*scope, "cohort"], tail_aggs)


def nsf_concentration(
    by_items: DataFrame, scope: Sequence[str] = PER_CLIENT, k: int = 2
) -> DataFrame:
    """Return the top k bins by share of items, largest first, and their combined share."""
    bins_df = detail_rows(by_items).where("pct_items IS NOT NULL")
    top_df = top_k(bins_df, scope, "pct_items DESC, row_no", k)
    sorted_bins = "sort_array(collect_list(struct(position, nsf_bin))).nsf_bin"
    return aggregate(
        top_df,
        scope,
        {"top_bins": f"array_join({sorted_bins}, ', ')", "top_pct": "sum(pct_items)"},
    )


def zero_nsf_gap(by_items: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """Whether more business than personal accounts have no items. A tie reads as ``fewer``."""
    zero_items_df = filter_by_labels(by_items, "nsf_bin", [NO_ITEMS])
    return (
        compare_cohorts(zero_items_df, "pct_accounts", "zero_pct", scope)
        .selectExpr(
            "*",
            "abs(business_zero_pct - personal_zero_pct) AS gap",
            "IF(business_zero_pct > personal_zero_pct, 'more', 'fewer') AS verdict",
        )
        .where("gap IS NOT NULL")
    )


def pay_ratio_by_bin(
    by_items: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Return each bin's pay ratio alongside its cohort's overall pay ratio."""
    overall_ratio = (
        f"max(IF(is_total, pay_ratio, NULL)) {window_clause([*scope, 'cohort'])}"
    )
    columns = [
        *map(quoted, scope),
        "cohort",
        "nsf_bin",
        "accounts",
        "pay_ratio",
        "is_total",
    ]
    return detail_rows(
        by_items.selectExpr(*columns, f"{overall_ratio} AS overall_pay_ratio")
    )


def pay_ratio_gap(by_items: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """Compare the business pay ratio with the personal pay ratio. Ties give ``worse``."""
    return compare_cohorts(
        total_rows(by_items), "pay_ratio", "pay_ratio", scope
    ).selectExpr(
        "*",
        "business_pay_ratio - personal_pay_ratio AS gap",
        "IF(business_pay_ratio > personal_pay_ratio, 'better', 'worse') AS verdict",
    )


def nsf_extremes(metrics: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """Compare mean deposit count and card swipes between the zero-item and highest NSF bins."""
    aggs = {
        f"{prefix}_{metric}": _value_for_label("nsf_bin", label, metric)
        for metric in ("avg_dep_count", "avg_swipes")
        for prefix, label in (("zero", NO_ITEMS), ("heavy", MOST_ITEMS))
    }
    return aggregate(detail_rows(metrics), scope, aggs)


def od_limit_series(
    by_limit: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Return chart data for mean deposit count and items by overdraft limit, in numeric order."""
    return detail_rows(by_limit).selectExpr(
        *map(quoted, scope), "row_no AS position", "od_limit", "avg_dep_count", "items"
    )


def _value_for_label(key: str, label: str, value: str) -> str:
    """Return a SQL aggregate for ``value`` on the one row where ``key`` is ``label``, or null."""
    return f"max(IF({key} = {literal(label)}, {value}, NULL))"
