"""Overdraft report job: build fifteen tables and a cover for each standard extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import cover, reports
from overstrata.cohorts import LETTER_CODES, Profile
from overstrata.functions.sql import column_list, literal
from overstrata.jobs.intake import QUARANTINE, write_quarantine
from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import Stratification
from overstrata.operators.lookup import join_lookup
from overstrata.operators.measures import Sum
from overstrata.operators.stratify import stratify_all
from overstrata.schema import (
    PER_EXTRACT,
    STANDARD_ALIASES,
    canonicalize,
    require_columns,
)
from overstrata.session import run_concurrently, stage, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.csv_files import read_standard_extracts
from overstrata.sources.headers import rejected_files

TITLE = "Overdraft Report"
RUN_LOG = "run_log"

_CONTROL_TOTALS = "control_totals"
_OVERFLOW_REASON = "item counts too large to add up"


def run_overdraft_report(
    spark: SparkSession,
    extracts: str | DataFrame,
    output: str,
    report_date: date,
    *,
    bank_profiles: DataFrame | None = None,
    codes: Profile = LETTER_CODES,
    multiline: bool = True,
    date_formats: Sequence[str] = (),
) -> ReportStore:
    """Clean the extracts and write one bundle per extract, with a ``cover`` and fifteen datasets.

    Rows are cleaned once for all sixteen outputs. A rerun overwrites the output for these extracts
    and preserves that of other extracts in the same directory.

    A bad file or record does not affect the others. Overlong and badly quoted records are written
    to ``quarantine``. A file is rejected if it has a missing or duplicate header, or if its item
    counts overflow. ``run_log`` has one row per file, with its rejection reason or control totals.
    For DataFrame input, the log contains only the rejected extracts.

    Args:
        extracts: Path to CSV files with the 16 standard headers, or a DataFrame of their raw
            strings with a ``source_file`` column. A DataFrame missing a column raises ColumnError.
        output: Output directory for the report.
        report_date: Date shown on the cover, unless ``bank_profiles`` overrides it for the client.
        codes: Codes for open, personal and business accounts, and the policy for missing numbers.
        multiline: Whether quoted fields may contain line breaks. Disabling this saves a pass.
        date_formats: Additional Spark datetime patterns to accept for the opening date.
    """
    store = ReportStore(spark, output)
    specs = {
        cover.COVER: cover.extract_row_count(codes),
        **reports.overdraft_tables(codes),
    }

    def clean(raw_df: DataFrame) -> DataFrame:
        return clean_accounts(
            raw_df, zero_fill=codes.zero_fill, date_formats=date_formats
        )

    def build_bundle(tables: Mapping[str, DataFrame]) -> Book:
        manifest = cover.report_manifest(
            tables[cover.COVER], report_date, bank_profiles
        )
        datasets = {name: tables[name] for name in specs}
        return Book.of(
            datasets | {cover.COVER: cover.build_cover(manifest, TITLE)}, "source_file"
        )

    def process_dataframe(raw_df: DataFrame) -> None:
        raw_df = canonicalize(raw_df, STANDARD_ALIASES)
        require_columns(raw_df, [*PER_EXTRACT, *STANDARD_ALIASES.values()])
        tables, overflow_df = _build_tables(clean(raw_df), specs)
        build_bundle(tables).write(store, keep_others=True)
        if overflow_df is not None:
            log_df = overflow_df.selectExpr(
                "source_file", "false AS accepted", "reason"
            )
            store.write_summary(RUN_LOG, log_df, "source_file", keep_others=True)

    def process_files(path: str) -> None:
        delivery = read_standard_extracts(spark, path, multiline=multiline)
        has_newline = (
            rf"contains(concat_ws('', {column_list(STANDARD_ALIASES.values())}), '\n')"
        )
        raw_df = delivery.cells().selectExpr(
            "*", f"bigint({has_newline}) AS multiline_rows"
        )
        row_count_spec = specs[cover.COVER]
        control_measures = [
            *row_count_spec.measures,
            *(Sum(name, name) for name in ("multiline_rows", "spend")),
        ]
        all_specs = {
            **specs,
            _CONTROL_TOTALS: replace(row_count_spec, measures=control_measures),
        }
        tables, overflow_df = _build_tables(clean(raw_df), all_specs)

        files_df = delivery.layouts.select("source_file")
        rejected_df = rejected_files(delivery.layouts).select("source_file", "reason")
        rejected_df = (
            rejected_df if overflow_df is None else rejected_df.union(overflow_df)
        )
        run_concurrently(
            spark,
            [
                lambda: build_bundle(tables).replace(store, files_df),
                lambda: write_quarantine(store, delivery, "source_file"),
            ],
        )
        log_df = _build_run_log(
            store,
            files_df.join(rejected_df, "source_file", "left"),
            tables[_CONTROL_TOTALS],
        )
        store.write_summary(RUN_LOG, log_df, "source_file", keep_others=True)

    with temporary_stages(spark):
        if isinstance(extracts, str):
            process_files(extracts)
        else:
            process_dataframe(extracts)
    return store


def _build_tables(
    accounts: DataFrame, specs: Mapping[str, Stratification]
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Return the report tables and the extracts excluded for sum overflow (None if no overflow).

    Those extracts are identified only after an overflow occurs, so a normal run needs one pass.
    """
    try:
        return stratify_all(accounts, specs, PER_EXTRACT), None
    except ArithmeticException:
        magnitude = (
            "greatest(sum(abs(double(total_items))), sum(abs(double(paid_items))))"
        )
        reason = (
            f"IF({magnitude} >= {literal(2.0**62)}, {literal(_OVERFLOW_REASON)}, NULL)"
        )
        reasons_df = aggregate(accounts, PER_EXTRACT, {"reason": reason})
        overflow_df = stage(reasons_df.dropna(), "oversized")
        valid_df = join_lookup(accounts, overflow_df, PER_EXTRACT, "left").where(
            "reason IS NULL"
        )
        return stratify_all(valid_df, specs, PER_EXTRACT), overflow_df


def _build_run_log(
    store: ReportStore, files_df: DataFrame, control_totals: DataFrame
) -> DataFrame:
    """Return each file's status and metrics.

    Account, item and quarantine counts are read back from the stored output.
    """
    total_row_aggs = {name: f"max_by({name}, row_no)" for name in ("accounts", "items")}
    stored_totals_df = aggregate(
        Book.read(store).dataset("account_status_summary"), PER_EXTRACT, total_row_aggs
    )
    quarantine_counts_df = aggregate(
        store.read(QUARANTINE), PER_EXTRACT, {"quarantined": "count(*)"}
    )
    for metrics_df in (control_totals, quarantine_counts_df, stored_totals_df):
        files_df = files_df.join(metrics_df, "source_file", "left")
    metric_columns = (
        "row_count",
        "multiline_rows",
        "quarantined",
        "accounts",
        "items",
        "spend",
    )
    return files_df.selectExpr(
        "source_file",
        "reason IS NULL AS accepted",
        "reason",
        *(
            f"IF(reason IS NULL, coalesce({name}, 0), NULL) AS {name}"
            for name in metric_columns
        ),
    )
