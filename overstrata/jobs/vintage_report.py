"""Build the year-opened report from extracts that use different date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses.vintage import opt_in_by_year
from overstrata.cohorts import LETTER_CODES, Profile
from overstrata.operators.stratify import stratify
from overstrata.schema import PER_EXTRACT
from overstrata.session import stage, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources.csv_files import read_standard_extracts
from overstrata.sources.date_formats import (
    DATE_FORMATS,
    clean_with_detected_formats,
    detect_date_formats,
)
from overstrata.sources.headers import rejected_files

BY_YEAR_OPENED = "reg_e_by_year_opened"
DATE_READING = "date_reading"
WARNINGS = "warnings"

_UNPARSED_DATES_WARNING = """format_string('%d of %d opening dates could not be read %s', unread_dates,
    dated_rows + unread_dates, coalesce('as ' || date_format, 'in any format')) AS warning"""


def run_vintage_report(
    spark: SparkSession,
    extracts: str | DataFrame,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    *,
    codes: Profile = LETTER_CODES,
) -> ReportStore:
    """Detect each extract's date format from ``date_formats`` and write one bundle per extract.

    A bundle contains ``reg_e_by_year_opened``, the detection results in ``date_reading``, and
    ``warnings`` if any dates failed to parse. ``extracts`` is either a path to standard CSV files
    or a DataFrame of their raw string values with a ``source_file`` column. Given a path, the
    bundles also report rejected files and malformed records.
    """
    store = ReportStore(spark, output)
    with temporary_stages(spark):
        raw_df, intake_datasets = extracts, {}
        if isinstance(extracts, str):
            delivery = read_standard_extracts(spark, extracts)
            raw_df = delivery.cells()
            source_files_df = delivery.layouts.select("file_id", "source_file")
            intake_datasets["rejected_files"] = rejected_files(delivery.layouts)
            intake_datasets["validation"] = delivery.validation().join(
                source_files_df, "file_id"
            )
        detected_df = stage(detect_date_formats(raw_df, date_formats), "date-formats")
        accounts_df = clean_with_detected_formats(
            raw_df, detected_df, date_formats, zero_fill=codes.zero_fill
        )
        datasets = {
            BY_YEAR_OPENED: stratify(
                accounts_df, opt_in_by_year(codes.personal), PER_EXTRACT
            ),
            DATE_READING: detected_df,
            WARNINGS: detected_df.where("unread_dates > 0").selectExpr(
                "source_file", _UNPARSED_DATES_WARNING
            ),
        }
        Book.of(datasets | intake_datasets, "source_file").write(
            store, keep_others=True
        )
    return store
