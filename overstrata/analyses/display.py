"""Titles, column headings and number formatting for report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StructField

from overstrata.functions.formats import STYLES, NumberKind
from overstrata.functions.numeric import DivisionGuard, percent, ratio
from overstrata.functions.sql import literal, alias_exprs, quoted, stack_rows
from overstrata.operators.aggregation import aggregate
from overstrata.schema import PER_CLIENT


class ColumnDisplay(NamedTuple):
    """Display settings for a column. ``kind`` is None for text columns."""

    heading: str
    kind: NumberKind | None = None


# Default heading and number kind for each report column.
COLUMN_DISPLAYS = {
    "account_status": ColumnDisplay("Account Status"),
    "account_type": ColumnDisplay("Account Type"),
    "business_flag": ColumnDisplay("Account Type"),
    "deposit_bin": ColumnDisplay("Deposits per Month"),
    "nsf_bin": ColumnDisplay("Items per Account"),
    "od_status": ColumnDisplay("OD Status"),
    "od_limit": ColumnDisplay("OD Limit", NumberKind.MONEY),
    "eligibility": ColumnDisplay("Eligibility"),
    "reg_e_flag": ColumnDisplay("Reg E Flag"),
    "year_opened": ColumnDisplay("Year Opened"),
    "opt_in_flag": ColumnDisplay("Opt-In Flag"),
    "accounts": ColumnDisplay("# of Accounts", NumberKind.COUNT),
    "items": ColumnDisplay("# of Items", NumberKind.COUNT),
    "paid": ColumnDisplay("# of Items Paid", NumberKind.COUNT),
    "flag_n": ColumnDisplay("N", NumberKind.COUNT),
    "flag_y": ColumnDisplay("Y", NumberKind.COUNT),
    "flag_other": ColumnDisplay("Other", NumberKind.COUNT),
    "pct_accounts": ColumnDisplay("% of Accounts", NumberKind.PERCENT),
    "pct_items": ColumnDisplay("% of Items", NumberKind.PERCENT),
    "pct_with_items": ColumnDisplay("% with Items", NumberKind.PERCENT),
    "opt_in_pct": ColumnDisplay("Opt In %", NumberKind.PERCENT),
    "pay_rate_pct": ColumnDisplay("% Pay Rate", NumberKind.PERCENT),
    "pay_rate": ColumnDisplay("% Pay Rate", NumberKind.PAY_RATE),
    "pay_ratio": ColumnDisplay("Pay Ratio", NumberKind.RATIO),
    "avg_dep_count": ColumnDisplay("Avg # Deposits", NumberKind.MEAN),
    "med_dep_count": ColumnDisplay("Median # Deposits", NumberKind.MEAN),
    "avg_dep_amount": ColumnDisplay("Avg $ Deposits", NumberKind.MONEY),
    "med_dep_amount": ColumnDisplay("Median $ Deposits", NumberKind.MONEY),
    "avg_od_limit": ColumnDisplay("Avg OD Limit", NumberKind.MONEY),
    "avg_swipes": ColumnDisplay("Avg Swipes", NumberKind.MEAN_SWIPES),
}

# Slide title for each table in the overdraft report.
TABLE_TITLES = {
    "account_status_summary": "All Accounts by Status",
    "account_type_summary": "Open Accounts by Type",
    "personal_deposit_distribution": "Personal Accounts by Monthly Deposits",
    "business_deposit_distribution": "Business Accounts by Monthly Deposits",
    "personal_nsf_volume": "Personal Accounts by Overdraft Items",
    "business_nsf_volume": "Business Accounts by Overdraft Items",
    "personal_nsf_pay_rate": "Pay Rate of Personal Accounts",
    "business_nsf_pay_rate": "Pay Rate of Business Accounts",
    "personal_nsf_behavior": "Deposits, Limits and Card Use of Personal Accounts",
    "business_nsf_behavior": "Deposits, Limits and Card Use of Business Accounts",
    "personal_od_status": "Personal Accounts by Overdraft Status",
    "business_od_status": "Business Accounts by Overdraft Status",
    "reg_e_distribution": "Personal Accounts by Reg E Choice",
    "personal_od_limit": "Personal Accounts by Overdraft Limit",
    "reg_e_by_year_opened": "Reg E Opt-In by Year Opened",
}

# Heading overrides for spreadsheet output, keyed by a substring of the table name. The empty key
# matches every table.
_SHEET_HEADING_OVERRIDES = {
    "": {
        "account_type": "Business Flag",
        "deposit_bin": "Deposit Bin",
        "nsf_bin": "NSF Bin",
        "items": "Total OD/NSF Items",
        "avg_dep_count": "Avg # Dep/Month",
        "avg_dep_amount": "Avg $$ Dep/Month",
        "avg_od_limit": "Average of OD Limit",
        "avg_swipes": "Average of Swipes",
    },
    "account_status_summary": {"items": "# of Items"},
    "account_type_summary": {"items": "# of Items", "paid": "# of Paid Items"},
    "_deposit_distribution": {
        "accounts": "Accounts",
        "avg_dep_count": "Avg # Deposits",
        "avg_dep_amount": "Avg $$ Deposits",
    },
    "_nsf_": {"pct_items": "% of Items Presented"},
    "_od_status": {"pct_items": "% of Items Presented"},
}

_ID_COLUMNS = ("row_no", "row_id", "file_id", "position")


def heading(column: str) -> str:
    """Return a column's display heading, falling back to the column name."""
    return COLUMN_DISPLAYS.get(column, ColumnDisplay(column)).heading


def sheet_headings(table_name: str) -> dict[str, str]:
    """Return the heading overrides that apply when a table is exported as a sheet."""
    overrides = (
        headings
        for substring, headings in _SHEET_HEADING_OVERRIDES.items()
        if substring in table_name
    )
    return {column: text for headings in overrides for column, text in headings.items()}


def display_text(
    column: StructField, value: str, style: str, kind: NumberKind | None = None
) -> str:
    """Return SQL that formats a number as text. An unknown kind is inferred from the data type."""
    inferred_kind = (
        NumberKind.COUNT
        if isinstance(column.dataType, IntegralType)
        else NumberKind.OTHER
    )
    kind = (
        kind
        or COLUMN_DISPLAYS.get(column.name, ColumnDisplay(column.name)).kind
        or inferred_kind
    )
    return STYLES[style][kind].text(value)


def format_columns(
    table: DataFrame, style: str, kinds: Mapping[str, NumberKind] | None = None
) -> DataFrame:
    """Format numeric non-id columns in one of ``STYLES``. ``kinds`` overrides the default kinds."""
    exprs = {name: quoted(name) for name in table.columns}
    for column in table.schema:
        if isinstance(column.dataType, NumericType) and column.name not in _ID_COLUMNS:
            kind = (kinds or {}).get(column.name)
            exprs[column.name] = display_text(column, quoted(column.name), style, kind)
    return table.selectExpr(*alias_exprs(exprs))


def present(
    table: DataFrame,
    style: str | None,
    columns: Sequence[str] | None = None,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``columns`` in order and rename them to their default or overridden headings.

    Numbers are formatted as text if a ``style`` is given, and stay numeric otherwise.
    """
    display_df = format_columns(table, style) if style else table
    display_df = display_df.selectExpr(*map(quoted, columns or table.columns))
    return display_df.toDF(
        *((headings or {}).get(name, heading(name)) for name in display_df.columns)
    )


def headline_metrics(
    accounts: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Compute six summary metrics over all accounts in each scope."""
    return aggregate(
        accounts,
        scope,
        {
            "accounts": "count(acct_no)",
            "pct_with_items": percent("count_if(total_items > 0)", "count(*)"),
            "pay_rate": ratio(
                "sum(paid_items)",
                "sum(total_items)",
                DivisionGuard.NULL_UNLESS_POSITIVE,
            ),
            "avg_dep_amount": "avg(deposit_amount)",
            "avg_dep_count": "avg(deposit_count)",
            "avg_swipes": "avg(swipes)",
        },
    )


def format_metrics_by_style(
    metrics: DataFrame, styles: Sequence[str], scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Unpivot to one row per scope, metric and style, with the formatted value in ``cell``."""
    cells = [
        (
            literal(column.name),
            literal(style),
            display_text(column, quoted(column.name), style),
        )
        for column in metrics.schema
        if column.name not in scope
        for style in styles
    ]
    return metrics.selectExpr(
        *map(quoted, scope), stack_rows(cells, ["measure", "style", "cell"])
    )
