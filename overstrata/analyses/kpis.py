"""Portfolio KPIs and risk summaries over all accounts, regardless of status or type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from overstrata.analyses.features import RISK_FLAGS
from overstrata.functions.bands import FREQUENCY_BANDS
from overstrata.functions.numeric import percent, ratio, total
from overstrata.functions.sql import literal, alias_exprs, quoted, stack_rows
from overstrata.operators.aggregation import aggregate
from overstrata.schema import PER_CLIENT
from overstrata.session import stage

# Every KPI except the account count is the mean of a row-level expression, ignoring nulls.
_KPI_VALUES = {
    "opt_in_rate": "reg_e_opt_in",
    "avg_swipes": "swipes",
    "avg_spend": "spend",
    "any_od_rate": "coalesce(net_od_items > 0, false)",
    "avg_net_od_items": "net_od_items",
    "frequent_user_rate": "frequent_user",
    "avg_return_ratio": "return_ratio",
    "avg_bal": "avg_bal",
    "avg_od_limit": "od_limit",
}

_ADDITIVE_MEASURES = {
    "_rows": "1L",
    "_paid": "paid_items",
    "_returned": "returned_items",
    **{f"_{flag}": f"bigint({flag})" for flag in RISK_FLAGS},
    **{f"_{kpi}_sum": f"double({value})" for kpi, value in _KPI_VALUES.items()},
    **{
        f"_{kpi}_n": f"bigint({value} IS NOT NULL)"
        for kpi, value in _KPI_VALUES.items()
    },
}


@dataclass(frozen=True)
class Portfolio:
    """KPI tables for a set of accounts, grouped by the scope columns.

    Every metric except the distinct account count is a sum or a ratio of sums. The tables can
    therefore use the additive measures in ``addends``, either at account grain or pre-aggregated
    by ``condensed``.
    """

    features: DataFrame
    addends: DataFrame
    scope: Sequence[str]

    @classmethod
    def of(cls, features: DataFrame, scope: Sequence[str] = PER_CLIENT) -> Portfolio:
        """Create a portfolio from the output of ``features.add_features``."""
        return cls(
            features, features.selectExpr("*", *alias_exprs(_ADDITIVE_MEASURES)), scope
        )

    def condensed(self, by: Sequence[str] = ("segment",)) -> Portfolio:
        """Pre-aggregate and materialise the additive measures to avoid rescanning the accounts."""
        keys = [*self.scope, "od_frequency_band", *by]
        sums_df = aggregate(
            self.addends, keys, {name: f"sum({name})" for name in _ADDITIVE_MEASURES}
        )
        return replace(self, addends=stage(sums_df, "kpi-sums"))

    def kpis(self, by: str | None = None) -> DataFrame:
        """Compute the ten KPIs, overall or per non-null value of ``by``. Rates are fractions.

        Distinct accounts are counted separately, so the only shuffle that grows with the data
        carries just the account numbers.
        """
        keys = [*self.scope, by] if by else list(self.scope)
        predicate = f"{quoted(by)} IS NOT NULL" if by else "true"
        mean_aggs = {
            kpi: ratio(f"sum(_{kpi}_sum)", f"sum(_{kpi}_n)") for kpi in _KPI_VALUES
        }
        combined_df = aggregate(
            self.features.where(predicate),
            keys,
            {"accounts": "count(DISTINCT acct_no)"},
        ).unionByName(
            aggregate(self.addends.where(predicate), keys, mean_aggs),
            allowMissingColumns=True,
        )
        return aggregate(
            combined_df,
            keys,
            {name: f"max({name})" for name in ["accounts", *mean_aggs]},
        )

    def risk_flags(self) -> DataFrame:
        """Return the count and percentage of flagged rows for each risk flag."""
        aggs = {
            "row_count": "sum(_rows)",
            **{flag: total(f"_{flag}") for flag in RISK_FLAGS},
        }
        unpivot_expr = stack_rows(
            [(literal(flag), flag) for flag in RISK_FLAGS], ["flag", "flagged"]
        )
        return (
            aggregate(self.addends, self.scope, aggs)
            .selectExpr("*", unpivot_expr)
            .selectExpr(
                *map(quoted, self.scope),
                "flag",
                "flagged",
                f"{percent('flagged', 'row_count')} AS flagged_pct",
            )
        )

    def frequency_distribution(self) -> DataFrame:
        """Count rows per overdraft frequency band, in band order and including empty bands."""
        bands = dict(enumerate(map(literal, FREQUENCY_BANDS.labels), 1))
        aggs = {
            f"band_{number}": total(f"IF(od_frequency_band = {label}, _rows, 0)")
            for number, label in bands.items()
        }
        rows = [
            (str(number), label, f"band_{number}") for number, label in bands.items()
        ]
        return aggregate(self.addends, self.scope, aggs).selectExpr(
            *map(quoted, self.scope),
            stack_rows(rows, ["row_no", "od_frequency_band", "row_count"]),
        )

    def paid_vs_returned(self) -> DataFrame:
        """Return total paid and total returned items as two rows per scope."""
        aggs = {"paid": total("_paid"), "returned": total("_returned")}
        rows = [("'Paid'", "paid"), ("'Returned'", "returned")]
        return aggregate(self.addends, self.scope, aggs).selectExpr(
            *map(quoted, self.scope), stack_rows(rows, ["disposition", "items"])
        )

    def frequent_user_rate(self, by: str = "segment") -> DataFrame:
        """Return the fraction of rows flagged as frequent users, per non-null value of ``by``."""
        return aggregate(
            self.addends.where(f"{quoted(by)} IS NOT NULL"),
            [*self.scope, by],
            {
                "row_count": "sum(_rows)",
                "frequent_users": "sum(_frequent_user)",
                "frequent_user_rate": ratio("sum(_frequent_user)", "sum(_rows)"),
            },
        )
