"""Data profiling and data quality checks for report inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from overstrata.cohorts import Cohort
from overstrata.functions.cells import is_integer, is_missing, is_number
from overstrata.functions.numeric import percent, round_even, total
from overstrata.functions.sql import (
    isolate_codegen,
    literal,
    alias_exprs,
    window_clause,
    quoted,
    stack_rows,
)
from overstrata.operators.aggregation import aggregate, value_counts
from overstrata.operators.lookup import join_lookup
from overstrata.operators.ranking import with_row_number, top_k
from overstrata.schema import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TYPES,
    PER_CLIENT,
    build_rename_map,
)
from overstrata.session import stage
from overstrata.sources.cleaning import parse_cell

_CELL_KINDS = ("missing_cells", "integer_cells", "decimal_cells")


def preview(
    accounts: DataFrame, scope: Sequence[str] = PER_CLIENT, num_rows: int = 5
) -> DataFrame:
    """Return the first rows of each scope, ordered by ``row_id`` for a deterministic result."""
    return top_k(accounts, scope, "row_id", num_rows, name="row_no")


def cell_profile(
    raw_df: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return each string column's position, cell counts by kind and inferred type, per scope.

    An integer column with a missing value is inferred as ``double``, as in a spreadsheet or pandas.
    """
    classified_df = raw_df.selectExpr(
        *map(quoted, scope), *alias_exprs(cell_kind_exprs(columns))
    )
    return infer_column_types(
        aggregate(classified_df, scope, cell_count_aggs(columns)), columns, scope
    )


def cell_kind_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return the expressions that classify each cell, the first step of ``cell_profile``."""
    return {
        f"{column}_kind": isolate_codegen(_cell_kind_index(quoted(column)))
        for column in columns
    }


def cell_count_aggs(columns: Sequence[str]) -> dict[str, str]:
    """Return aggregates over ``cell_kind_exprs``, which can share a scan with other aggregates."""
    aggs = {"row_count": "count(*)"}
    for kind_column in cell_kind_exprs(columns):
        kind_counts = (
            f"count_if({quoted(kind_column)} = {kind})"
            for kind in range(len(_CELL_KINDS))
        )
        aggs[kind_column] = f"array({', '.join(kind_counts)})"
    return aggs


def infer_column_types(
    counts: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Unpivot each scope's ``cell_count_aggs`` result to one row per column and infer its type."""
    column_rows = [
        (
            literal(column),
            str(position),
            *(f"{quoted(kind_column)}[{kind}]" for kind in range(3)),
        )
        for position, (column, kind_column) in enumerate(
            zip(columns, cell_kind_exprs(columns)), 1
        )
    ]
    return (
        counts.selectExpr(
            "*", stack_rows(column_rows, ["column_name", "position", *_CELL_KINDS])
        )
        .selectExpr(
            *map(quoted, scope),
            "column_name",
            "position",
            "row_count",
            *_CELL_KINDS,
            f"row_count - {' - '.join(_CELL_KINDS)} AS text_cells",
        )
        .selectExpr(
            "*",
            """CASE WHEN text_cells > 0 THEN 'string' WHEN integer_cells = row_count THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
        )
    )


def _cell_kind_index(cell: str) -> str:
    """Return SQL for the cell's index in ``_CELL_KINDS``, or null for any other text."""
    return (
        f"CASE WHEN {is_missing(cell)} THEN 0 WHEN {is_integer(cell)} THEN 1"
        f" WHEN {is_number(cell)} THEN 2 END"
    )


def null_profile(accounts: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """Return the null count and percentage of each account column that has nulls, per scope."""
    columns = [column for column in ACCOUNT_COLUMNS if column in accounts.columns]
    return null_counts(
        aggregate(accounts, scope, non_null_count_aggs(columns)), columns, scope
    )


def non_null_count_aggs(columns: Sequence[str]) -> dict[str, str]:
    """Return the ``null_profile`` aggregates, which can share a scan with other aggregates."""
    return {
        "row_count": "count(*)",
        **{column: f"count({column})" for column in columns},
    }


def null_counts(
    counts: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Build the ``null_profile`` output from one row of ``non_null_count_aggs`` per scope."""
    column_rows = [(literal(column), f"row_count - {column}") for column in columns]
    unpivot_expr = stack_rows(column_rows, ["column_name", "null_count"])
    return (
        counts.selectExpr(*map(quoted, scope), unpivot_expr, "row_count")
        .where("null_count > 0")
        .selectExpr(
            "*", f"{round_even(percent('null_count', 'row_count'), 1)} AS null_pct"
        )
    )


def key_metrics(
    accounts: DataFrame, scope: Sequence[str] = PER_CLIENT, active_status: str = "Open"
) -> DataFrame:
    """Compute row count, rows with items, total spend and active accounts, where the columns exist."""
    return aggregate(accounts, scope, key_metric_aggs(accounts.columns, active_status))


def key_metric_aggs(
    columns: Sequence[str], active_status: str = "Open"
) -> dict[str, str]:
    """Return the ``key_metrics`` aggregates, which can share a scan with other aggregates."""
    is_active = f"account_status = {literal(active_status)}"
    metrics = [
        ("accounts_with_items", "total_items", "count_if(total_items > 0)"),
        ("total_spend", "spend", total("spend")),
        ("active_accounts", "account_status", f"count_if({is_active})"),
    ]
    available_aggs = {name: sql for name, column, sql in metrics if column in columns}
    return {"row_count": "count(*)", **available_aggs}


def code_domains(accounts: DataFrame, scope: Sequence[str] = PER_CLIENT) -> DataFrame:
    """List the distinct status, account type and Reg E codes, to help choose a client's profile.

    Codes are sorted, with a null status or type last. Null Reg E flags are expected and omitted.
    """
    codes = (
        value_counts(accounts, ["account_status", "business_flag", "reg_e_flag"], scope)
        .where("code IS NOT NULL OR column_name != 'reg_e_flag'")
        .drop("row_count")
    )
    return with_row_number(codes, [*scope, "column_name"], "code NULLS LAST")


def empty_cohort_diagnostics(
    accounts: DataFrame,
    cohort: Cohort,
    scope: Sequence[str] = PER_CLIENT,
    max_statuses: int = 10,
) -> DataFrame:
    """List the most frequent statuses and all account types for scopes where the cohort is empty."""
    counts = value_counts(
        accounts,
        ["account_status", "business_flag"],
        scope,
        {"members": f"count_if({cohort.condition})"},
    )
    empty_scope_counts = (
        counts.selectExpr(
            "* EXCEPT (members)", f"sum(members) {window_clause(scope)} AS members"
        )
        .where("members = 0")
        .drop("members")
    )
    ranked_df = with_row_number(
        empty_scope_counts, [*scope, "column_name"], "row_count DESC, code NULLS LAST"
    )
    return ranked_df.where(
        f"column_name = 'business_flag' OR position <= {int(max_statuses)}"
    )


def find_cast_failures(
    raw_df: DataFrame, scope: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return each distinct unparseable number or date value, with its count and first row ID."""
    failure_exprs = {}
    for header, column in build_rename_map(raw_df.columns).items():
        if ACCOUNT_TYPES[column] != "string":
            cell = quoted(header)
            is_unparseable = (
                f"{parse_cell(column, cell)} IS NULL AND NOT {is_missing(cell)}"
            )
            failure_exprs[header] = isolate_codegen(
                f"IF({is_unparseable}, {cell}, NULL)"
            )
    column_rows = [(literal(header), quoted(header)) for header in failure_exprs]
    failures_df = (
        raw_df.selectExpr(*map(quoted, [*scope, row_id]), *alias_exprs(failure_exprs))
        .selectExpr("*", stack_rows(column_rows, ["column_name", "cell"]))
        .where("cell IS NOT NULL")
    )
    return aggregate(
        failures_df,
        [*scope, "column_name", "cell"],
        {"row_count": "count(*)", f"first_{row_id}": f"min({quoted(row_id)})"},
    )


def count_reconciliation(
    accounts: DataFrame, scope: Sequence[str] = PER_CLIENT
) -> DataFrame:
    """Reconcile the cover (all rows), report (non-null ``acct_no``) and KPI (distinct) counts.

    Also counts rows whose paid and returned items do not sum to the total, or cannot be checked
    because of nulls. Only account numbers are shuffled to find duplicates, and only the rows of
    duplicated accounts are then compared column by column.
    """
    account_key = [*scope, "acct_no"]
    matches_total = "(paid_items + returned_items = total_items)"
    account_counts = aggregate(
        accounts,
        account_key,
        {
            "copies": "count(*)",
            "unchecked": f"count_if({matches_total} IS NULL)",
            "mismatched": f"count_if(NOT {matches_total})",
        },
    )
    account_counts = stage(account_counts, "account-numbers")
    duplicates_df = join_lookup(
        accounts, account_counts.where("copies > 1").select(*account_key), account_key
    )
    version_counts = aggregate(
        duplicates_df.drop("row_id").distinct(), account_key, {"versions": "count(*)"}
    )
    return aggregate(
        account_counts.unionByName(
            version_counts.drop("acct_no"), allowMissingColumns=True
        ),
        scope,
        {
            "row_count": "sum(copies)",
            "numbered_rows": "sum(IF(acct_no IS NULL, 0, copies))",
            "distinct_accounts": "count(acct_no)",
            "repeated_accounts": "count(acct_no) FILTER (WHERE copies > 1)",
            "conflicting_accounts": "count_if(versions > 1)",
            "unchecked_rows": "sum(unchecked)",
            "mismatched_rows": "sum(mismatched)",
        },
    )
