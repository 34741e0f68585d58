"""Export the fifteen overdraft tables as formatted text for a slide tool to render."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from overstrata.analyses import display, reports
from overstrata.cohorts import LETTER_CODES, CohortCodes
from overstrata.functions.sql import look_up
from overstrata.operators.stratify import stratify_all
from overstrata.session import temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore

DECK = "deck"


def write_deck_tables(
    accounts: DataFrame,
    output: str,
    *,
    codes: CohortCodes = LETTER_CODES,
    style: str = "deck",
) -> ReportStore:
    """Write ``deck`` as one file per client, with table cells sorted by slide, row and column."""
    store = ReportStore(accounts.sparkSession, output)
    sort_columns = ["slide_no", "row_no", "column_no"]
    with temporary_stages(store.spark):
        bundle = Book.of(
            stratify_all(accounts, reports.overdraft_tables(codes)), "client_id"
        )
        store.write_summary(
            DECK,
            build_slide_cells(bundle, style),
            bundle.owner,
            sort_columns,
            keep_others=True,
        )
    return store


def build_slide_cells(bundle: Book, style: str = "deck") -> DataFrame:
    """Return one row per table cell with its position and headings, using one slide per dataset."""
    slide_numbers = {name: number for number, name in enumerate(bundle.names, 1)}
    titles = {name: display.TABLE_TITLES.get(name, name) for name in bundle.names}
    label_headings = {
        name: display.heading(bundle.label_column(name) or "") for name in bundle.names
    }
    headings = {
        c: display.heading(c)
        for name in bundle.names
        for c in bundle.columns(name).names
    }
    return bundle.cells(render=partial(display.display_text, style=style)).selectExpr(
        bundle.owner,
        f"{look_up('dataset', slide_numbers)} AS slide_no",
        f"{look_up('dataset', titles)} AS title",
        "row_no",
        f"{look_up('dataset', label_headings)} AS label_heading",
        "label",
        "column_no",
        "measure",
        f"{look_up('measure', headings)} AS heading",
        "value AS cell",
    )
