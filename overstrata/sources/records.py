"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task, and an unclosed quote consumes the
rest of the file. This module keeps files split across tasks. Only a line with an odd number of
quotes can open or close a multiline field, so the quote state is derived from running aggregates
over those lines. An improperly closed quote invalidates only its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from overstrata.functions.csv_fields import (
    closes_quote,
    has_odd_quotes,
    opens_quote,
    split_fields,
)
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.operators.ranking import with_preceding_totals
from overstrata.schema import PER_FILE
from overstrata.session import stage

# A quote that is still open after this many lines is treated as unclosed.
MAX_RECORD_LINES = 100_000
_CHUNK = "line_no DIV 1000000"


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Merge materialized lines (``file_id``, ``line_no``, ``line``) into one row per CSV record.

    Input lines may end in a carriage return, which is stripped only at the end of a record. Each
    record keeps the ``line_no`` of its first line.
    """
    odd_quotes_df = lines_df.where(has_odd_quotes("line")).selectExpr(
        "file_id",
        "line_no",
        f"{opens_quote('line')} AS opens",
        f"{closes_quote('line')} AS closes",
    )
    odd_quotes_df = stage(odd_quotes_df, "odd-lines")
    if odd_quotes_df.selectExpr("bool_or(opens) AND bool_or(closes)").first()[0]:
        lines_df = _merge_spanned_lines(
            lines_df, stage(_find_multiline_spans(odd_quotes_df), "spanned-lines")
        )
    return lines_df.selectExpr(
        "file_id", "line_no", f"{_strip_trailing_cr('line')} AS line"
    )


def _find_multiline_spans(odd_quotes_df: DataFrame) -> DataFrame:
    """Return each line from an opening quote to its closing quote, with the span's ``first_line``.

    Most lines with an odd quote count determine on their own whether a field is open after them.
    An ambiguous line, such as when a field ends with a line break, could either open or close a
    field and so toggles the state. The state before a line is therefore derived from the last
    unambiguous line and the number of toggles since.
    """
    rank_aggs = {"rank": ("sum", "1"), "first_line": ("max", "line_no")}
    ranked_df = with_preceding_totals(
        odd_quotes_df, PER_FILE, _CHUNK, "line_no", rank_aggs
    ).selectExpr(
        "* EXCEPT (closes)",
        f"coalesce(closes AND line_no - first_line < {MAX_RECORD_LINES}, false) AS closes",
    )
    state_aggs = {
        "settled": ("max", "IF(opens AND closes, NULL, 2 * rank + int(opens))")
    }
    return (
        with_preceding_totals(
            stage(ranked_df, "ranked-lines"), PER_FILE, _CHUNK, "line_no", state_aggs
        )
        .where("closes AND (settled % 2 + rank - 1 - settled DIV 2) % 2 = 1")
        .selectExpr(
            "file_id", "first_line", "explode(sequence(first_line, line_no)) AS line_no"
        )
    )


def _merge_spanned_lines(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Merge each span into one record, keeping its lines separate if the result is badly quoted."""
    tagged_df = join_lookup(lines_df, spans_df, ["file_id", "line_no"], "left")
    merged_df = aggregate(
        tagged_df.where("first_line IS NOT NULL"),
        ["file_id", "first_line"],
        {"parts": "sort_array(collect_list(struct(line_no, line)))"},
    ).selectExpr("*", r"array_join(parts.line, '\n') AS line")
    merged_record = "array(struct(first_line AS line_no, line))"
    records_expr = f"inline(IF({split_fields(_strip_trailing_cr('line'))} IS NULL, parts, {merged_record}))"
    single_line_df = tagged_df.where("first_line IS NULL").drop("first_line")
    return single_line_df.unionByName(merged_df.selectExpr("file_id", records_expr))


def _strip_trailing_cr(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
