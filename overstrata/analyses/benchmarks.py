"""Cross-client benchmarks and overdraft concentration metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from overstrata.analyses.features import NET_ITEMS_OR_ZERO, RiskLimits
from overstrata.analyses.own_codes import profile_flags
from overstrata.cohorts import LETTER_CODES, Cohort, Profile
from overstrata.functions.bands import NSF_BANDS
from overstrata.functions.numeric import DivisionGuard, percent, ratio, total
from overstrata.functions.sql import alias_exprs, window_clause, quoted, stack_rows
from overstrata.operators.aggregation import aggregate
from overstrata.schema import PER_CLIENT


def pooled_nsf_stratification(
    accounts: DataFrame, bank_profiles: DataFrame, default: Profile = LETTER_CODES
) -> DataFrame:
    """Stratify the accounts of all clients by item count, applying each client's own profile.

    ``default`` is the fallback for a missing profile or setting. Accounts are pre-aggregated by
    their raw codes, so profiles are joined to the aggregates rather than to account rows.
    """
    pre_aggregated_df = aggregate(
        accounts.selectExpr(
            "*",
            f"{NSF_BANDS.number('total_items')} AS band",
            "total_items IS NULL AS uncounted",
        ),
        ["client_id", "account_status", "business_flag", "band", "uncounted"],
        {
            "row_count": "count(*)",
            "accounts": "count(acct_no)",
            "items": "sum(total_items)",
            "paid": "sum(paid_items)",
            "deposited": total("deposit_amount"),
            "depositors": "count(deposit_amount)",
        },
    )
    band_expr = f"IF(uncounted AND is_zero_filled, {NSF_BANDS.number('0')}, band)"
    cohorts = [("'personal'", "is_personal"), ("'business'", "is_business")]
    cohort_df = (
        pre_aggregated_df.join(bank_profiles, "client_id", "left")
        .selectExpr("*", *alias_exprs(profile_flags(default)))
        .selectExpr(
            "*",
            f"{NSF_BANDS.label_of(band_expr)} AS nsf_bin",
            stack_rows(cohorts, ["cohort", "belongs"]),
        )
        .where("is_open AND belongs AND nsf_bin IS NOT NULL")
    )
    deposit_denominator = "sum(IF(is_zero_filled, row_count, depositors))"
    return aggregate(
        cohort_df,
        ["cohort", "nsf_bin"],
        {
            "client_count": "count(DISTINCT client_id)",
            "accounts": "sum(accounts)",
            "items": total("items"),
            "paid": total("paid"),
            "avg_dep_amount": ratio("sum(deposited)", deposit_denominator),
        },
    ).selectExpr(
        "*",
        f"{percent('accounts', 'sum(accounts) OVER (PARTITION BY cohort)')} AS pct_accounts",
        f"{ratio('paid', 'items')} AS pay_ratio",
    )


def peer_benchmark(
    accounts: DataFrame, cohort: Cohort, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Rank clients on three rates and compare each with the pooled rate of all other clients.

    Peer totals are the overall totals minus the client's own, which avoids a self-join. Each
    window partition has one row per client, and four-digit ids cap that at 10,000 rows.
    """
    client_totals_df = aggregate(
        accounts.where(cohort.condition),
        PER_CLIENT,
        {
            "row_count": "count(*)",
            "overdrawing": f"count_if({NET_ITEMS_OR_ZERO} > 0)",
            "frequent": f"count_if({limits.frequent_user})",
            "paid": total("paid_items"),
            "items": total("total_items"),
        },
    )
    rates = [
        ("'any_od_rate'", "overdrawing", "row_count"),
        ("'frequent_user_rate'", "frequent", "row_count"),
        ("'pay_ratio'", "paid", "items"),
    ]
    measure_window = window_clause(["measure"])
    peer_totals = (
        f"sum(top) {measure_window} - top",
        f"sum(bottom) {measure_window} - bottom",
    )
    return (
        client_totals_df.selectExpr(
            "client_id", stack_rows(rates, ["measure", "top", "bottom"])
        )
        .selectExpr(
            "client_id",
            "measure",
            f"{ratio('top', 'bottom', DivisionGuard.NULL_UNLESS_POSITIVE)} AS value",
            f"{ratio(*peer_totals, DivisionGuard.NULL_UNLESS_POSITIVE)} AS peer_value",
        )
        .selectExpr(
            "*",
            "value - peer_value AS gap",
            f"IF(value IS NULL, NULL, rank() {window_clause(['measure'], 'value DESC')}) AS value_rank",
        )
    )


def item_deciles(accounts: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """Summarise items by decile of accounts with at least one item, highest counts first.

    Uses a histogram to avoid sorting account rows. Accounts with the same item count occupy a
    contiguous rank range, which is split across the deciles it overlaps. Having k distinct counts
    takes at least k(k+1)/2 items, so even a trillion items give the window under 1.5 million rows.
    """
    histogram_df = aggregate(
        accounts.where("total_items > 0"), [*scope, "total_items"], {"n": "count(*)"}
    )
    overlap = """least(last_rank, decile * size DIV 10)
        - greatest(last_rank - n, (decile - 1) * size DIV 10)"""
    allocations_df = (
        histogram_df.selectExpr(
            "*",
            f"sum(n) {window_clause(scope, 'total_items DESC')} AS last_rank",
            f"sum(n) {window_clause(scope)} AS size",
        )
        .selectExpr("*", "explode(sequence(1, 10)) AS decile")
        .selectExpr(
            *map(quoted, scope), "decile", "total_items", f"{overlap} AS row_count"
        )
        .where("row_count > 0")
    )
    all_items = f"sum(items) {window_clause(scope)}"
    cumulative_items = f"sum(items) {window_clause(scope, 'decile')}"
    return aggregate(
        allocations_df,
        [*scope, "decile"],
        {
            "row_count": "sum(row_count)",
            "items": "sum(row_count * total_items)",
            "min_items": "min(total_items)",
            "max_items": "max(total_items)",
        },
    ).selectExpr(
        "*",
        f"{percent('items', all_items)} AS pct_items",
        f"{percent(cumulative_items, all_items)} AS cumulative_pct_items",
    )
