"""Cover page metadata for each extract's report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from overstrata import __version__
from overstrata.cohorts import Profile
from overstrata.functions.formats import WHOLE_NUMBER, period_labels
from overstrata.functions.sql import literal, alias_exprs, quoted
from overstrata.functions.text import extract_client_id, file_name
from overstrata.operators.declarations import Stratification
from overstrata.operators.measures import Count

COVER = "cover"


def extract_row_count(codes: Profile) -> Stratification:
    """Define ``row_count`` per extract as a stratification, so it shares the other tables' scan."""
    return Stratification(
        codes.everyone,
        keys=[],
        measures=[Count("row_count", "source_file")],
        reshape=lambda table, scope: table.where("is_total").drop("row_no"),
    )


def report_manifest(
    row_counts: DataFrame,
    report_date: date | str,
    bank_profiles: DataFrame | None = None,
) -> DataFrame:
    """Build a manifest row for each extract from its ``source_file`` and ``row_count``.

    A client's date in ``bank_profiles`` takes precedence over ``report_date``, which is either a
    date or a SQL expression over ``row_counts``. The system clock is never used, so reruns produce
    the same cover.
    """
    passthrough_cols = [
        quoted(name) for name in row_counts.columns if name != "row_count"
    ]
    extracts_df = row_counts.selectExpr(
        "*", f"{extract_client_id('source_file')} AS client_id"
    )
    date_expr = report_date if isinstance(report_date, str) else literal(report_date)
    if bank_profiles is not None:
        client_dates_df = bank_profiles.selectExpr(
            "client_id", "report_date AS client_date"
        )
        extracts_df = extracts_df.join(client_dates_df, "client_id", "left")
        date_expr = f"coalesce(client_date, {date_expr})"
    return extracts_df.selectExpr(
        *passthrough_cols,
        f"{file_name('source_file')} AS file_name",
        "client_id",
        "row_count",
        f"{WHOLE_NUMBER.text('row_count')} AS total_accounts",
        *alias_exprs(period_labels(date_expr)),
    )


def build_cover(manifest: DataFrame, title: str) -> DataFrame:
    """Add the ``title``, ``report_name`` and ``generated_by`` columns to a manifest."""
    return manifest.selectExpr(
        "*",
        f"{literal(title)} AS title",
        f"concat_ws(' ', client_id, {literal(title)}, period_code) AS report_name",
        f"{literal(f'overstrata {__version__}')} AS generated_by",
    )
