"""Overdraft usage by deposit product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from overstrata.analyses.features import RiskLimits
from overstrata.cohorts import Cohort
from overstrata.functions.numeric import DivisionGuard, ratio, total
from overstrata.functions.sql import quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.ranking import (
    parse_numeric_label,
    with_row_number,
    with_distributed_row_number,
    numeric_label_order,
)
from overstrata.operators.stratify import SMALL_INPUT_BYTES
from overstrata.operators.summaries import append_total
from overstrata.schema import PER_CLIENT
from overstrata.session import source_bytes


def product_summary(
    accounts: DataFrame,
    cohort: Cohort,
    scope: Sequence[str] = PER_CLIENT,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Summarize accounts, frequent users, items and pay ratio by product, with a total row.

    Product codes are strings but mostly numeric, so they sort numerically (9 before 10), followed
    by non-numeric codes. Null codes are excluded, and a scope with no matching accounts has no rows.
    """
    aggs = {
        "accounts": "count(acct_no)",
        "frequent_users": f"count_if({limits.frequent_user})",
        "items": total("total_items"),
        "paid": total("paid_items"),
    }
    cohort_df = accounts.where(cohort.with_known("product_code").condition)
    products = aggregate(cohort_df, [*scope, "product_code"], aggs)
    numbered_df = _add_row_numbers_by_code(
        append_total(products, "product_code", list(aggs), scope), scope
    )
    pay_ratio = ratio("paid", "items", DivisionGuard.NULL_UNLESS_POSITIVE)
    return numbered_df.selectExpr(
        *map(quoted, scope),
        "row_no",
        "product_code",
        *aggs,
        f"{pay_ratio} AS pay_ratio",
    )


def _add_row_numbers_by_code(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Number rows by product code. Codes are free text, so large inputs use a distributed sort."""
    if source_bytes(df) <= SMALL_INPUT_BYTES:
        return with_row_number(
            df, scope, f"is_total, {numeric_label_order('product_code')}", "row_no"
        )
    keyed_df = df.selectExpr(
        "*", "0 AS _table", f"{parse_numeric_label('product_code')} AS _number"
    )
    sort_columns = ["is_total", "_number", "product_code"]
    return with_distributed_row_number(keyed_df, [*scope, "_table"], sort_columns, {})
