"""Parse the raw string values of an extract into typed account columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from overstrata.functions.cells import (
    first_token,
    parse_date,
    parse_double,
    parse_long,
    parse_text,
)
from overstrata.functions.sql import isolate_codegen, alias_exprs, quoted
from overstrata.schema import (
    ACCOUNT_TYPES,
    HEADER_ALIASES,
    NUMERIC_COLUMNS,
    build_rename_map,
)

_PARSERS = {"string": parse_text, "double": parse_double, "bigint": parse_long}


def parse_cell(column: str, cell: str, date_formats: Sequence[str] = ()) -> str:
    """Return SQL that parses ``cell`` as the account column's type (null if missing or invalid)."""
    if ACCOUNT_TYPES[column] == "date":
        return parse_date(cell, date_formats)
    if column == "deposit_count":
        # Some core banking systems append extra tab-separated values to this field.
        cell = first_token(cell)
    return _PARSERS[ACCOUNT_TYPES[column]](cell)


def clean_accounts(
    raw_df: DataFrame,
    *,
    zero_fill: bool = False,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rename known headers to account columns, parse their values and add ``year_opened``.

    Missing or unparseable numbers become null, or 0 with ``zero_fill``. ``date_formats`` lists
    additional Spark datetime patterns to accept. No rows are dropped and unknown columns pass
    through. This is a single projection, so it also works on streaming DataFrames.
    """
    rename_map = build_rename_map(raw_df.columns, aliases)
    exprs = {}
    for header in raw_df.columns:
        column = rename_map.get(header)
        if column is None:
            exprs[header] = quoted(header)
            continue
        expr = isolate_codegen(
            parse_cell(column, f"string({quoted(header)})", date_formats)
        )
        fill_nulls = zero_fill and column in NUMERIC_COLUMNS
        exprs[column] = f"coalesce({expr}, 0)" if fill_nulls else expr
    accounts_df = raw_df.selectExpr(*alias_exprs(exprs))
    if "open_date" not in exprs:
        return accounts_df
    return accounts_df.drop("year_opened").selectExpr(
        "*", "year(open_date) AS year_opened"
    )
