"""Overdraft usage measures and risk flags for each account row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from overstrata.functions.bands import FREQUENCY_BANDS
from overstrata.functions.numeric import DivisionGuard, ratio
from overstrata.functions.sql import literal, alias_exprs, quoted
from overstrata.functions.text import parse_opt_in
from overstrata.schema import ACCOUNT_TYPES

RISK_FLAGS = ("frequent_user", "high_return_ratio", "low_bal_od")

# Paid plus returned items. A single null count is treated as 0; the sum is null if both are null.
NET_ITEMS = "coalesce(paid_items + returned_items, paid_items, returned_items)"
NET_ITEMS_OR_ZERO = f"coalesce({NET_ITEMS}, 0)"
FREQUENCY_BAND = FREQUENCY_BANDS.label(NET_ITEMS_OR_ZERO)


@dataclass(frozen=True)
class RiskLimits:
    """Thresholds for the risk flags.

    Attributes:
        frequent_items: Accounts with more net items than this are flagged as frequent users.
        return_ratio: Return ratios above this are flagged as high.
        low_balance: Balances below this are considered low. A null balance is treated as 0.
    """

    frequent_items: int = 6
    return_ratio: float = 0.5
    low_balance: float = 100.0

    @property
    def frequent_user(self) -> str:
        """SQL predicate that is true for frequent overdraft users."""
        return f"{NET_ITEMS_OR_ZERO} > {literal(self.frequent_items)}"


def feature_definitions(limits: RiskLimits = RiskLimits()) -> dict[str, str]:
    """Return each feature's SQL expression over the account columns. Risk flags are never null."""
    return_ratio = ratio(
        "returned_items", NET_ITEMS, DivisionGuard.NULL_UNLESS_POSITIVE
    )
    low_balance = f"coalesce(avg_bal, 0) < {literal(limits.low_balance)}"
    return {
        "net_od_items": NET_ITEMS,
        "od_usage_rate": ratio(NET_ITEMS, "swipes", DivisionGuard.NULL_UNLESS_POSITIVE),
        "return_ratio": return_ratio,
        "low_bal_od": f"{low_balance} AND {NET_ITEMS_OR_ZERO} > 0",
        "frequent_user": limits.frequent_user,
        "high_return_ratio": f"coalesce({return_ratio} > {literal(limits.return_ratio)}, false)",
        "od_frequency_band": FREQUENCY_BAND,
        "reg_e_opt_in": parse_opt_in("reg_e_flag"),
    }


def add_features(accounts: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """Add the feature columns without a shuffle. Missing account columns are added as nulls."""
    features = feature_definitions(limits)
    passthrough_cols = [
        quoted(name) for name in accounts.columns if name not in features
    ]
    missing_cols = {
        column: f"CAST(NULL AS {data_type})"
        for column, data_type in ACCOUNT_TYPES.items()
        if column not in accounts.columns
    }
    return accounts.selectExpr(
        *passthrough_cols, *alias_exprs(missing_cols)
    ).selectExpr("*", *alias_exprs(features))
