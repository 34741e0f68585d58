"""Stratification: filter to a cohort, group it, aggregate each group, add shares and a total row.

1. Account rows are reduced to *cells*: partial aggregates per scope and group. This happens
   map-side, so the shuffle does not grow with the data and a very large client causes no skew.
2. Each cell is exploded to its detail row and to the total row. A *scope marker* cell for every
   scope ensures that an empty cohort still has a total row.
3. The cells of each summary row are merged. A window over each table adds row numbers and the
   totals used to compute shares. Raw codes and limits have unbounded cardinality, so unless the
   input is small, tables grouped by them use a distributed sort and row numbering instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from overstrata.functions.sql import literal, alias_exprs, is_in, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import Stratification
from overstrata.operators.groupings import Groupings
from overstrata.operators.measures import IN_COHORT, IN_ROW, Measure, Median
from overstrata.operators.medians import exact_medians
from overstrata.operators.ranking import with_distributed_row_number
from overstrata.schema import PER_CLIENT, require_columns
from overstrata.session import source_bytes, stage

# Sentinel tag for scope marker cells, which belong to no grouping.
_SCOPE_MARKER_ID = -1
# Inputs up to this size always produce tables small enough to sort quickly in a single task.
SMALL_INPUT_BYTES = 16 * 1024 * 1024


def stratify(
    accounts_df: DataFrame,
    report: Stratification,
    scope: Sequence[str] = PER_CLIENT,
    *,
    mark_totals: bool = False,
    skip_empty: bool = False,
) -> DataFrame:
    """Build one summary table for each distinct scope value in the accounts.

    Returns the scope, ``row_no``, key and measure columns. ``row_no`` starts at 1 within each
    scope, and the total row comes last. A scope with an empty cohort gets only the total row,
    unless ``skip_empty`` is set. ``mark_totals`` adds an ``is_total`` column, because a code in the
    data can collide with the total row's label.
    """
    report = report.fitted_to(accounts_df)
    groupings = Groupings(_apply_null_policy(accounts_df, [report], scope), [report])
    cells_df = _cells(groupings.members([0]), groupings, report.measures, scope)
    if report.cohort.conditions and not skip_empty:
        # Read the scope markers separately so the cohort filter can be pushed down to the scan.
        scope_markers_df = aggregate(
            accounts_df, scope, {"_tag": literal(_SCOPE_MARKER_ID)}
        )
        cells_df = cells_df.unionByName(scope_markers_df, allowMissingColumns=True)
    summary_df = _build_summary_rows(cells_df, groupings, [report], scope)
    return _table(summary_df, groupings, report, scope, mark_totals)


def stratify_all(
    accounts_df: DataFrame,
    reports: Mapping[str, Stratification],
    scope: Sequence[str] = PER_CLIENT,
    *,
    mark_totals: bool = False,
) -> dict[str, DataFrame]:
    """Build multiple tables, each as ``stratify`` would, in one shared pass over the accounts.

    The pass runs eagerly and its small result is staged, so the tables can be used in any order
    and any number of times without rescanning the accounts.
    """
    fitted_reports = [report.fitted_to(accounts_df) for report in reports.values()]
    groupings = Groupings(
        _apply_null_policy(accounts_df, fitted_reports, scope), fitted_reports
    )
    # The first cohort and its complement cover all rows, so they double as the scope markers.
    members_df = groupings.members(groupings.tags, outsiders=_SCOPE_MARKER_ID)
    tags_expr = f"IF(_tag = 0, array(0, {_SCOPE_MARKER_ID}), array(_tag))"
    cells_df = _cells(
        members_df, groupings, _flatten_measures(fitted_reports), scope
    ).selectExpr("* EXCEPT (_tag)", f"explode({tags_expr}) AS _tag")
    summary_df = stage(
        _build_summary_rows(cells_df, groupings, fitted_reports, scope), "table-rows"
    )
    return {
        name: _table(summary_df, groupings, report, scope, mark_totals)
        for name, report in zip(reports, fitted_reports)
    }


def _apply_null_policy(
    accounts_df: DataFrame, reports: Sequence[Stratification], scope: Sequence[str]
) -> DataFrame:
    """Fill numeric nulls outside the scope columns with 0 if the reports use ``zero_fill``."""
    require_columns(accounts_df, scope)
    if len({report.cohort.zero_fill for report in reports}) != 1:
        raise ValueError("reports that share a pass must agree on zero_fill")
    if not reports[0].cohort.zero_fill:
        return accounts_df
    return accounts_df.fillna(
        0, [quoted(name) for name in accounts_df.columns if name not in scope]
    )


def _cells(
    members_df: DataFrame,
    groupings: Groupings,
    measures: Sequence[Measure],
    scope: Sequence[str],
) -> DataFrame:
    partial_aggs = _merge_dicts(measure.partials() for measure in measures)
    return aggregate(members_df, [*scope, "_tag", *groupings.keys], partial_aggs)


def _build_summary_rows(
    cells_df: DataFrame,
    groupings: Groupings,
    reports: Sequence[Stratification],
    scope: Sequence[str],
) -> DataFrame:
    """Merge cells into numbered rows per grouping, with every aggregate its reports need."""
    measures = _flatten_measures(reports)
    table_keys = [*scope, "_grouping"]
    row_keys = [*table_keys, "is_total", *groupings.keys]
    partials_df = _explode_to_summary_rows(cells_df, groupings)
    if any(isinstance(measure, Median) for measure in measures):
        medians_df = _compute_medians(groupings, reports, scope, row_keys)
        partials_df = partials_df.unionByName(medians_df, allowMissingColumns=True)
    merge_aggs = _merge_dicts(measure.merged() for measure in measures)
    total_aggs = _merge_dicts(measure.table_totals() for measure in measures)
    all_keys_bounded = all(key.bounded for report in reports for key in report.keys)
    if not all_keys_bounded and source_bytes(groupings.accounts) > SMALL_INPUT_BYTES:
        merged_df = aggregate(partials_df, row_keys, merge_aggs)
        return with_distributed_row_number(
            merged_df, table_keys, ["is_total", *groupings.keys], total_aggs
        )
    if scope:
        # Repartition once so the merge, the windows and later per-client steps share one shuffle.
        partials_df = partials_df.repartition(quoted(scope[0]))
    order_by = ", ".join(["is_total", *(f"{key} NULLS LAST" for key in groupings.keys)])
    return aggregate(partials_df, row_keys, merge_aggs).selectExpr(
        "*",
        f"row_number() {window_clause(table_keys, order_by)} AS row_no",
        *alias_exprs(
            {
                name: f"{expr} {window_clause(table_keys)}"
                for name, expr in total_aggs.items()
            }
        ),
    )


def _explode_to_summary_rows(tagged: DataFrame, groupings: Groupings) -> DataFrame:
    """Explode each input row to its detail row, if it has one, and to the total row.

    A scope marker cell maps to the total row of every grouping but does not affect any aggregate.
    """

    def target_struct(tag: str | int, is_total: bool) -> str:
        return f"struct({tag} AS _grouping, {literal(is_total)} AS is_total)"

    detail_target = target_struct("_tag", False)
    total_target = target_struct("_tag", True)
    all_total_targets = ", ".join(target_struct(tag, True) for tag in groupings.tags)
    targets_expr = f"""CASE WHEN _tag = {_SCOPE_MARKER_ID} THEN array({all_total_targets})
        WHEN {groupings.has_row()} THEN array({detail_target}, {total_target}) ELSE array({total_target}) END"""
    return tagged.selectExpr("*", f"inline({targets_expr})").selectExpr(
        f"* EXCEPT ({', '.join(['_tag', *groupings.keys])})",
        f"{groupings.has_row()} AS {IN_ROW}",
        f"_tag != {_SCOPE_MARKER_ID} AS {IN_COHORT}",
        *(f"IF(is_total, NULL, {key}) AS {key}" for key in groupings.keys),
    )


def _compute_medians(
    groupings: Groupings,
    reports: Sequence[Stratification],
    scope: Sequence[str],
    row_keys: Sequence[str],
) -> DataFrame:
    """Compute exact medians per summary row, only for the groupings that report them."""
    tags_by_median = defaultdict(set)
    for report in reports:
        for measure in report.measures:
            if isinstance(measure, Median):
                tags_by_median[measure.slot, measure.column].add(
                    groupings.tag_of(report)
                )
    value_exprs = {
        slot: f"IF({is_in('_tag', sorted(tags))}, {quoted(column)}, NULL)"
        for (slot, column), tags in tags_by_median.items()
    }
    members_df = groupings.members(sorted(set().union(*tags_by_median.values())))
    cell_keys = [*scope, "_tag", *groupings.keys]
    return exact_medians(
        members_df,
        row_keys,
        value_exprs,
        (cell_keys, partial(_explode_to_summary_rows, groupings=groupings)),
    )


def _table(
    summary_df: DataFrame,
    groupings: Groupings,
    report: Stratification,
    scope: Sequence[str],
    mark_totals: bool,
) -> DataFrame:
    """Select one report's rows and output columns from the summary rows."""
    tag = groupings.tag_of(report)
    key_columns = zip(report.keys, groupings.keys_of(tag))
    report_df = summary_df.where(f"_grouping = {tag}").selectExpr(
        *map(quoted, scope),
        "row_no",
        *alias_exprs(
            {key.name: key.value(column, scope) for key, column in key_columns}
        ),
        *alias_exprs({measure.name: measure.value() for measure in report.measures}),
        "is_total",
    )
    if report.reshape:
        report_df = report.reshape(report_df, scope)
    return report_df if mark_totals else report_df.drop("is_total")


def _flatten_measures(reports: Sequence[Stratification]) -> list[Measure]:
    return [measure for report in reports for measure in report.measures]


def _merge_dicts(mappings: Iterable[Mapping[str, str]]) -> dict[str, str]:
    return {name: value for mapping in mappings for name, value in mapping.items()}
