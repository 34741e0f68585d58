"""Reg E opt-in by the year an account was opened.

The opt-in flag is ``Y`` for clients that use that value. For other clients it falls back to the
first flag in code point order. This is a heuristic, so the tables report the chosen value in the
``opt_in_flag`` column. Pass ``opt_in_flag`` to set it explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from overstrata.cohorts import Cohort
from overstrata.functions.bands import Vintages
from overstrata.functions.numeric import DivisionGuard, percent, round_even, total
from overstrata.functions.sql import literal, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import GRAND_TOTAL, GroupKey, Stratification
from overstrata.operators.measures import Count
from overstrata.operators.summaries import crosstab

_YEAR_METRIC_COLUMNS = ["accounts", "opt_in_flag", "opt_in_pct"]


def opt_in_by_year(
    cohort: Cohort, vintages: Vintages = Vintages(), opt_in_flag: str | None = None
) -> Stratification:
    """Define a table with one row per year and account counts for flags N, Y and other."""
    return _stratify_by_year_and_flag(cohort, vintages, opt_in_flag, _aggregate_by_year)


def vintage_by_flag(
    cohort: Cohort, vintages: Vintages = Vintages(), opt_in_flag: str | None = None
) -> Stratification:
    """Define a table with one row per year and client flag, zero-filling missing combinations.

    An empty cohort produces no rows. Use ``pivot_flags_to_arrays`` to get the result in wide format.
    """
    return _stratify_by_year_and_flag(
        cohort, vintages, opt_in_flag, _expand_by_year_and_flag
    )


def pivot_flags_to_arrays(vintage_df: DataFrame) -> DataFrame:
    """Pivot ``vintage_by_flag`` tables to one row per year, for any number of clients.

    ``flags`` lists each client's flags in code point order, and ``flag_accounts`` their counts.
    """
    leading_columns = _leading_columns(vintage_df)
    aggs = {"cells": "sort_array(collect_list(struct(reg_e_flag, flag_accounts)))"}
    return aggregate(
        vintage_df, leading_columns + _YEAR_METRIC_COLUMNS, aggs
    ).selectExpr(
        *map(quoted, leading_columns),
        "cells.reg_e_flag AS flags",
        "cells.flag_accounts",
        *_YEAR_METRIC_COLUMNS,
    )


def pivot_flags_to_columns(
    vintage_df: DataFrame, flags: Sequence[str] | None = None
) -> DataFrame:
    """Pivot a single client's ``vintage_by_flag`` table to one ``flag_...`` column per flag."""
    if flags is None:
        flags = vintage_df.selectExpr("sort_array(collect_set(reg_e_flag))").first()[0]
    leading_columns = _leading_columns(vintage_df)
    group_keys = leading_columns + _YEAR_METRIC_COLUMNS
    wide_df = crosstab(
        vintage_df, group_keys, "reg_e_flag", "flag_accounts", flags, prefix="flag_"
    )
    return wide_df.selectExpr(
        *map(
            quoted,
            leading_columns + wide_df.columns[len(group_keys) :] + _YEAR_METRIC_COLUMNS,
        )
    )


def _leading_columns(vintage_df: DataFrame) -> list[str]:
    excluded_columns = ("reg_e_flag", "flag_accounts", *_YEAR_METRIC_COLUMNS)
    return [name for name in vintage_df.columns if name not in excluded_columns]


def _stratify_by_year_and_flag(
    cohort: Cohort,
    vintages: Vintages,
    opt_in_flag: str | None,
    layout_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> Stratification:
    def reshape(counts: DataFrame, scope: Sequence[str]) -> DataFrame:
        return layout_fn(_add_year_metrics(counts, scope, vintages, opt_in_flag), scope)

    return Stratification(
        cohort.with_known("open_date").with_known("reg_e_flag"),
        [
            GroupKey("year", "open_date", group=vintages.number, total_label=None),
            GroupKey("reg_e_flag", "reg_e_flag", total_label=None),
        ],
        [Count("flag_accounts", "acct_no")],
        reshape,
    )


def _add_year_metrics(
    counts: DataFrame, scope: Sequence[str], vintages: Vintages, opt_in_flag: str | None
) -> DataFrame:
    """Append a total row for each flag, and add the year-level metrics to every row.

    The grand total is kept with a null flag and zero accounts, as a placeholder for an empty cohort.
    """
    exploded_df = counts.selectExpr(
        *map(quoted, scope),
        "explode(array(year, NULL)) AS year",
        "reg_e_flag",
        "IF(is_total, 0, flag_accounts) AS flag_accounts",
    )
    cells = aggregate(
        exploded_df,
        [*scope, "year", "reg_e_flag"],
        {"flag_accounts": "sum(flag_accounts)"},
    )
    client_window = window_clause(scope)
    year_window = window_clause([*scope, "year"])
    inferred_flag = f"IF(bool_or(reg_e_flag = 'Y') {client_window}, 'Y', min(reg_e_flag) {client_window})"
    opt_in_pct = round_even(
        percent("opted_in", "accounts", DivisionGuard.ZERO_UNLESS_POSITIVE), 1
    )
    return (
        cells.selectExpr(
            "*",
            f"dense_rank() {window_clause(scope, 'year NULLS LAST')} AS row_no",
            f"{inferred_flag if opt_in_flag is None else literal(opt_in_flag)} AS opt_in_flag",
        )
        .selectExpr(
            "*",
            "year IS NULL AS is_total",
            f"sum(flag_accounts) {year_window} AS accounts",
            f"sum(IF(reg_e_flag = opt_in_flag, flag_accounts, 0)) {year_window} AS opted_in",
        )
        .selectExpr(
            "*",
            f"IF(is_total, {literal(GRAND_TOTAL)}, {vintages.label_of('year')}) AS year_opened",
            f"{opt_in_pct} AS opt_in_pct",
        )
    )


def _aggregate_by_year(cells: DataFrame, scope: Sequence[str]) -> DataFrame:
    leading_columns = [*scope, "row_no", "year_opened"]
    trailing_columns = ["accounts", "opt_in_flag", "opt_in_pct", "is_total"]
    aggs = {
        "flag_n": total("IF(reg_e_flag = 'N', flag_accounts, 0)"),
        "flag_y": total("IF(reg_e_flag = 'Y', flag_accounts, 0)"),
        "flag_other": total("IF(reg_e_flag NOT IN ('N', 'Y'), flag_accounts, 0)"),
    }
    return aggregate(cells, leading_columns + trailing_columns, aggs).selectExpr(
        *map(quoted, leading_columns), *aggs, *trailing_columns
    )


def _expand_by_year_and_flag(cells: DataFrame, scope: Sequence[str]) -> DataFrame:
    # Both collections hold one entry per year band, so their size is bounded at any data volume.
    year_struct = (
        "struct(row_no, year_opened, accounts, opt_in_flag, opt_in_pct, is_total)"
    )
    flags_df = aggregate(
        cells.where("reg_e_flag IS NOT NULL").selectExpr(
            "*", f"collect_set({year_struct}) {window_clause(scope)} AS years"
        ),
        [*scope, "reg_e_flag"],
        {
            "years": "first(years)",
            "counts": "map_from_entries(collect_list(struct(row_no, flag_accounts)))",
        },
    )
    return flags_df.selectExpr("*", "inline(years)").selectExpr(
        *map(quoted, scope),
        "row_no",
        "year_opened",
        "reg_e_flag",
        "coalesce(try_element_at(counts, row_no), 0) AS flag_accounts",
        "accounts",
        "opt_in_flag",
        "opt_in_pct",
        "is_total",
    )
