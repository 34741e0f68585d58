"""Analyses of monthly refreshes, deduplicated to resolve corrections and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from overstrata.analyses.features import RiskLimits
from overstrata.cohorts import Cohort
from overstrata.functions.bands import NSF_BANDS
from overstrata.functions.numeric import DivisionGuard, percent, ratio, total
from overstrata.functions.sql import window_clause
from overstrata.operators.aggregation import aggregate
from overstrata.operators.ranking import latest_per_key

ACCOUNT_KEY = ("client_id", "acct_no")
ACCOUNT_MONTH_KEY = ("as_of", *ACCOUNT_KEY)
# Deduplication order: keep the most recently received row for each account and month.
ARRIVAL_ORDER = ("received_at", "refresh_id")
HAS_VALID_KEY = "acct_no IS NOT NULL AND as_of IS NOT NULL"

NSF_BIN = NSF_BANDS.label("coalesce(total_items, 0)")


def get_latest_monthly_records(refreshes: DataFrame) -> DataFrame:
    """Return the latest record for each account and month."""
    return latest_per_key(
        refreshes.where(HAS_VALID_KEY), ACCOUNT_MONTH_KEY, ARRIVAL_ORDER
    )


def monthly_trend(
    refreshes: DataFrame, cohort: Cohort, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Compute monthly items, pay ratio and frequent users per client, with period-over-period changes.

    The cohort filter runs after deduplication, so a correction can move an account out of the cohort.
    """
    items = total("total_items")
    paid = total("paid_items")
    client_window = window_clause(["client_id"], "as_of")
    return aggregate(
        get_latest_monthly_records(refreshes).where(cohort.condition),
        ["client_id", "as_of"],
        {
            "accounts": "count(*)",
            "items": items,
            "paid": paid,
            "frequent_users": f"count_if({limits.frequent_user})",
            "pay_ratio": ratio(paid, items, DivisionGuard.NULL_UNLESS_POSITIVE),
        },
    ).selectExpr(
        "*",
        f"lag(as_of) {client_window} AS previous_as_of",
        f"items - lag(items) {client_window} AS items_change",
        f"pay_ratio - lag(pay_ratio) {client_window} AS pay_ratio_change",
    )


def bin_migration(refreshes: DataFrame) -> DataFrame:
    """Count transitions between NSF item bins across each account's consecutive refreshes.

    The window runs after deduplication, so each account's partition has one row per month.
    """
    nsf_bin = f"coalesce({NSF_BIN}, 'unbinned')"
    transitions = (
        get_latest_monthly_records(refreshes)
        .selectExpr(*ACCOUNT_MONTH_KEY, f"{nsf_bin} AS from_bin")
        .selectExpr(
            "*", f"lead(from_bin) {window_clause(ACCOUNT_KEY, 'as_of')} AS to_bin"
        )
        .where("to_bin IS NOT NULL")
    )
    from_bin_total = f"sum(moves) {window_clause(['client_id', 'from_bin'])}"
    return aggregate(
        transitions, ["client_id", "from_bin", "to_bin"], {"moves": "count(*)"}
    ).selectExpr("*", f"{percent('moves', from_bin_total)} AS pct_of_from")
