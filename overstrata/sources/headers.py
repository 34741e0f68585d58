"""Map each delivered file's headers to account columns.

The mapping is a DataFrame with one row per file, so a single query plan handles any number of
files and layouts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from overstrata.functions.csv_fields import split_fields, unescape, strip_bom
from overstrata.functions.sql import array_literal, literal, look_up
from overstrata.functions.text import extract_client_id, normalize_text
from overstrata.schema import ACCOUNT_COLUMNS, HEADER_ALIASES, REQUIRED_COLUMNS

MAX_ALIASES = 10_000


def collect_aliases(aliases_df: DataFrame) -> dict[str, str]:
    """Collect an alias table into a mapping from ``header_key`` to ``column_name``."""
    rows = aliases_df.select("header_key", "column_name").take(MAX_ALIASES + 1)
    if len(rows) > MAX_ALIASES:
        raise ValueError(f"an alias table may have at most {MAX_ALIASES} rows")
    return dict(rows)


def resolve_file_layouts(
    files_df: DataFrame,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Resolve each file's layout from its ``file_id``, ``source_file`` and ``header_line``.

    Each output row has ``file_id``, ``source_file``, ``client_id`` and:

    - ``headers``: the header names. Empty if the header line is null, empty or badly quoted.
    - ``columns``: the account column for each header, or null if the header is unknown.
    - ``positions``: the 1-based position of each account column, or 0 if it is absent.
    - ``missing_columns`` and ``doubled_columns``: the missing required columns and the duplicate
      columns, as sorted, comma-separated strings.
    - ``accepted``: true if there are no missing or duplicate columns.
    """
    fields = split_fields("header_line")
    mapped_column = look_up(f"translate({normalize_text('header')}, ' _', '')", aliases)
    positions = ", ".join(
        f"int(array_position(columns, {literal(c)}))" for c in ACCOUNT_COLUMNS
    )
    missing = f"array_except({array_literal(sorted(required))}, columns)"
    duplicates = (
        "filter(columns, (name, index) -> array_position(columns, name) <= index)"
    )
    return (
        files_df.selectExpr(
            "file_id",
            "source_file",
            f"nullif({strip_bom('header_line')}, '') AS header_line",
        )
        .selectExpr(
            "file_id",
            "source_file",
            f"{extract_client_id('source_file')} AS client_id",
            f"coalesce(transform({fields}, field -> {unescape('field')}), array()) AS headers",
        )
        .selectExpr(
            "*", f"transform(headers, header -> string({mapped_column})) AS columns"
        )
        .selectExpr(
            "*",
            f"array({positions}) AS positions",
            f"array_join({missing}, ', ') AS missing_columns",
            f"array_join(sort_array(array_distinct({duplicates})), ', ') AS doubled_columns",
        )
        .selectExpr("*", "missing_columns = '' AND doubled_columns = '' AS accepted")
    )


def column_field_sql(column: str, fields: str) -> str:
    """Return SQL that selects an account column from ``fields`` using the row's ``positions``."""
    return f"get({fields}, positions[{ACCOUNT_COLUMNS.index(column)}] - 1)"


def header_mapping(layouts_df: DataFrame) -> DataFrame:
    """Return one row per file and header, with its target column and a name collision flag."""
    return layouts_df.selectExpr(
        "*", "posexplode(headers) AS (index, header)"
    ).selectExpr(
        "file_id",
        "index + 1 AS position",
        "header",
        "columns[index] AS column_name",
        "coalesce(columns[index], header) AS output_name",
        "coalesce(columns[index] != header, false) AS renamed",
        "size(filter(columns, other -> other = columns[index])) > 1 AS collides",
    )


def rejected_files(layouts_df: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with all errors listed in ``reason``."""
    reason = """IF(size(headers) = 0, 'no readable header line', concat_ws('; ',
        'missing columns: ' || nullif(missing_columns, ''),
        'doubled columns: ' || nullif(doubled_columns, '')))"""
    return layouts_df.where("NOT accepted").selectExpr(
        "file_id", "source_file", "client_id", f"{reason} AS reason"
    )
