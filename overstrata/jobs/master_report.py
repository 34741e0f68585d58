"""Master report job: build nine tables and a cover for each file with bank-specific headers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import cover, reports
from overstrata.analyses.load_checks import LoadChecks
from overstrata.cohorts import DIGIT_CODES, Profile
from overstrata.functions.sql import array_literal, literal
from overstrata.jobs.intake import load_delivery, write_intake
from overstrata.operators.declarations import Stratification
from overstrata.operators.measures import Average
from overstrata.operators.stratify import stratify_all
from overstrata.schema import PER_FILE, REQUIRED_COLUMNS
from overstrata.session import run_concurrently, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.revisions import OMITTED_COLUMNS_FIELD
from overstrata.sinks.store import ReportStore
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.deliveries import Delivery

TITLE = "Master Report"


def run_master_report(
    spark: SparkSession,
    files: str | Delivery,
    output: str,
    report_date: date,
    *,
    codes: Profile = DIGIT_CODES,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> ReportStore:
    """Read, validate and report on CSV files, given as a path or an already parsed delivery.

    Every non-empty file gets a report bundle (see ``build_master_book``). Every file gets an
    ``intake`` bundle, to which this job adds ``validation``, ``column_types``, ``null_counts`` and
    ``key_metrics``. A rerun overwrites all output for these files and preserves that of others.
    """
    store = ReportStore(spark, output)
    with temporary_stages(spark):
        delivery = load_delivery(spark, files, multiline)
        checks = LoadChecks.of(
            delivery, zero_fill=codes.zero_fill, date_formats=date_formats
        )

        def write_reports() -> None:
            manifest = cover.report_manifest(checks.sizes(), report_date)
            bundle = build_master_book(delivery, manifest, codes, date_formats)
            bundle.replace(store, delivery.layouts.select("file_id"))

        def write_logs() -> None:
            write_intake(
                store,
                delivery,
                {"validation": checks.validation(), **checks.profiles()},
            )

        run_concurrently(spark, [write_reports, write_logs])
    return store


def build_master_book(
    delivery: Delivery,
    manifest: DataFrame,
    codes: Profile = DIGIT_CODES,
    date_formats: Sequence[str] = (),
) -> Book:
    """Build the ``cover`` and nine datasets for each non-empty file.

    A dataset is skipped for any file that lacks one of its required columns. Means and medians of
    missing columns are omitted from that file's remaining datasets.
    """
    raw_df = delivery.cells()
    accounts = clean_accounts(
        raw_df, zero_fill=codes.zero_fill, date_formats=date_formats
    )
    specs = reports.master_tables(codes)
    datasets = {cover.COVER: cover.build_cover(manifest, TITLE)}
    for name, table in stratify_all(accounts, specs, PER_FILE).items():
        datasets[name] = _restrict_to_available_columns(
            table, specs[name], delivery.layouts
        )
    return Book.of(datasets, "file_id")


def _restrict_to_available_columns(
    table: DataFrame, spec: Stratification, layouts: DataFrame
) -> DataFrame:
    """Filter to files that have the required columns, and list each file's omitted measures."""
    extra_columns = sorted(spec.required_columns - set(REQUIRED_COLUMNS))
    if extra_columns:
        eligible_files_df = layouts.where(
            f"size(array_except({array_literal(extra_columns)}, columns)) = 0"
        )
        table = table.join(eligible_files_df, "file_id", "semi")
    missing_measure_exprs = [
        f"IF(array_position(columns, {literal(measure.column)}) = 0, {literal(measure.name)}, NULL)"
        for measure in spec.measures
        if isinstance(measure, Average) and measure.optional
    ]
    if missing_measure_exprs:
        omitted_expr = f"array_compact(array({', '.join(missing_measure_exprs)})) AS {OMITTED_COLUMNS_FIELD}"
        table = table.join(layouts.selectExpr("file_id", omitted_expr), "file_id")
    return table
