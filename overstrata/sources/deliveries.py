"""Parse and validate the lines of delivered CSV files using each file's own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from overstrata.functions.csv_fields import split_fields, unescape
from overstrata.functions.sql import isolate_codegen, alias_exprs
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.schema import (
    ACCOUNT_COLUMNS,
    HEADER_ALIASES,
    PER_FILE,
    REQUIRED_COLUMNS,
)
from overstrata.session import stage
from overstrata.sources.headers import column_field_sql, resolve_file_layouts

_LINE_KINDS = ("empty", "badly_quoted", "long", "short", "complete")
_LINE_KIND = """CASE WHEN width IS NULL THEN 'unlisted_file' WHEN line = '' THEN 'empty'
    WHEN fields IS NULL THEN 'badly_quoted' WHEN size(fields) > width THEN 'long'
    WHEN size(fields) < width THEN 'short' ELSE 'complete' END"""
_IS_MALFORMED = "kind IN ('unlisted_file', 'badly_quoted', 'long')"

# SQL over parsed lines: a predicate for valid account rows, and a count aggregate per line kind.
IS_VALID_ROW = "accepted AND kind IN ('short', 'complete')"
LINE_COUNTS = {f"{kind}_lines": f"count_if(kind = '{kind}')" for kind in _LINE_KINDS}


@dataclass(frozen=True)
class Delivery:
    """A parsed set of delivered CSV files.

    Attributes:
        layouts: One row per file, as returned by ``headers.resolve_file_layouts``.
        lines: One row per data line, with its ``kind`` and its values mapped to account columns.
    """

    layouts: DataFrame
    lines: DataFrame

    @classmethod
    def parse(
        cls,
        files_df: DataFrame,
        lines_df: DataFrame,
        aliases: Mapping[str, str] = HEADER_ALIASES,
        required: Sequence[str] = REQUIRED_COLUMNS,
    ) -> Delivery:
        """Parse each line using the layout of its file.

        ``files_df`` has ``file_id``, ``source_file`` and ``header_line``; ``lines_df`` has
        ``file_id``, ``line_no`` and ``line``. Layouts are joined onto the lines as a lookup, so
        lines are parsed in their existing partitions and large files do not cause skew.
        """
        layouts_df = resolve_file_layouts(files_df, aliases, required)
        unknown_header_fn = (
            "(header, index) -> IF(columns[index] IS NULL, struct(header, index), NULL)"
        )
        lookup_df = layouts_df.selectExpr(
            "file_id",
            "source_file",
            "client_id",
            "accepted",
            "positions",
            "size(headers) AS width",
            f"array_compact(transform(headers, {unknown_header_fn})) AS unknown_headers",
        )
        fields_df = lines_df.selectExpr(
            "file_id", "line_no", "line", f"{split_fields('line')} AS fields"
        )
        exprs = {
            column: _cell(column_field_sql(column, "fields"))
            for column in ACCOUNT_COLUMNS
        }
        unknown_cell = (
            f"named_struct('header', u.header, 'cell', {_cell('get(fields, u.index)')})"
        )
        parsed_df = (
            join_lookup(fields_df, lookup_df, ["file_id"], "left")
            .selectExpr("*", f"{_LINE_KIND} AS kind")
            .selectExpr(
                "file_id",
                "line_no",
                "source_file",
                "client_id",
                *alias_exprs(exprs),
                f"transform(unknown_headers, u -> {unknown_cell}) AS unknown_cells",
                "accepted",
                "kind",
                f"IF({_IS_MALFORMED}, line, NULL) AS malformed_line",
            )
        )
        return cls(layouts_df, parsed_df)

    def staged(self) -> Delivery:
        """Materialize the delivery so that multiple consumers do not each parse it again."""
        return Delivery(
            stage(self.layouts, "layouts"), stage(self.lines, "parsed-lines")
        )

    def cells(self, *, keep_unknown: bool = False) -> DataFrame:
        """Return the valid rows of accepted files, with the account columns as raw strings.

        With ``keep_unknown``, ``unknown_cells`` lists the header and value of each unmapped column.
        """
        extra_cols = ["unknown_cells"] if keep_unknown else []
        return self.lines.where(IS_VALID_ROW).selectExpr(
            "file_id",
            "line_no",
            "source_file",
            "client_id",
            *ACCOUNT_COLUMNS,
            *extra_cols,
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines verbatim, with their source file and rejection reason."""
        return self.lines.where(_IS_MALFORMED).selectExpr(
            "file_id",
            "line_no",
            "source_file",
            "kind AS reason",
            "malformed_line AS line",
        )

    def validation(self, counts_df: DataFrame | None = None) -> DataFrame:
        """Return each file's acceptance status, header errors and line counts by kind.

        Pass ``counts_df`` to reuse precomputed per-file ``LINE_COUNTS``.
        """
        if counts_df is None:
            counts_df = aggregate(self.lines, PER_FILE, LINE_COUNTS)
        status_df = self.layouts.select(
            "file_id", "accepted", "missing_columns", "doubled_columns"
        )
        return status_df.join(counts_df, "file_id", "left").fillna(0, list(LINE_COUNTS))


def _cell(field: str) -> str:
    return isolate_codegen(f"IF({field} = '', NULL, {unescape(field)})")
