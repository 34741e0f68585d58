"""Infer each extract's date format from its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from overstrata.functions.cells import is_missing, parse_date_as
from overstrata.functions.sql import array_literal, literal, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.schema import PER_EXTRACT, HEADER_VARIANTS, ColumnError, find_column
from overstrata.sources.cleaning import clean_accounts

# Default candidate Spark datetime patterns, in order of preference.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "dd-MMM-yyyy", "MMMM d, yyyy")


def detect_date_formats(
    raw_df: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    group_by: Sequence[str] = PER_EXTRACT,
) -> DataFrame:
    """Return the ``date_format`` that parses the most opening dates in each group.

    Ties go to the earlier format, and the format is null if no value parses. ``dated_rows`` counts
    the rows that parse, and ``unread_dates`` counts those that do not, excluding missing values.
    """
    if not formats:
        raise ValueError("at least one date format is needed")
    date_col = _find_date_column(raw_df)
    parse_counts = ", ".join(
        f"count({parse_date_as(date_col, pattern)})" for pattern in formats
    )
    aggs = {
        "readings": f"array({parse_counts})",
        "written": f"count_if(NOT {is_missing(date_col)})",
    }
    best_format = f"{array_literal(formats)}[int(array_position(readings, array_max(readings))) - 1]"
    return aggregate(raw_df, group_by, aggs).selectExpr(
        *map(quoted, group_by),
        f"IF(array_max(readings) > 0, {best_format}, NULL) AS date_format",
        "array_max(readings) AS dated_rows",
        "written - array_max(readings) AS unread_dates",
    )


def clean_with_detected_formats(
    raw_df: DataFrame,
    detected_df: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    group_by: Sequence[str] = PER_EXTRACT,
    *,
    zero_fill: bool = False,
) -> DataFrame:
    """Apply ``clean_accounts``, accepting only the date format detected for each group."""
    date_col = _find_date_column(raw_df)
    cases = " ".join(
        f"WHEN {literal(f)} THEN {parse_date_as(date_col, f)}" for f in formats
    )
    normalized_df = join_lookup(
        raw_df, detected_df.select(*group_by, "date_format"), group_by
    ).selectExpr(
        f"* EXCEPT ({date_col}, date_format)",
        f"string(CASE date_format {cases} END) AS {date_col}",
    )
    return clean_accounts(normalized_df, zero_fill=zero_fill)


def _find_date_column(raw_df: DataFrame) -> str:
    header = find_column(raw_df, HEADER_VARIANTS["open_date"])
    if header is None:
        raise ColumnError("missing required columns: open_date")
    return quoted(header)
