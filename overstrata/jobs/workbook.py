"""Export a stored report for the banks as named CSV sheets with human-readable headers.

<output>/00_cover/belongs_to=<owner>/part-....csv
<output>/01_account_status_summary/belongs_to=<owner>/part-....csv
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from overstrata.analyses import display
from overstrata.analyses.cover import COVER
from overstrata.functions.sql import literal, window_clause, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.session import run_concurrently, stage
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore, csv_reader, partition_value_sql

# Columns meant for downstream programs, which are omitted from the exported sheets.
_HIDDEN_COLUMNS = ("row_no", "opt_in_flag")


@dataclass(frozen=True)
class Workbook:
    """The CSV sheets exported from a dataset bundle to one output directory."""

    book: Book
    store: ReportStore

    @property
    def sheets(self) -> Mapping[str, str]:
        """Map each dataset to its sheet name. The cover is sheet 0 and tables start at 1."""
        table_names = [name for name in self.book.names if name != COVER]
        sheet_numbers = {COVER: 0} | {
            name: number for number, name in enumerate(table_names, 1)
        }
        return {name: f"{sheet_numbers[name]:02}_{name}" for name in self.book.names}

    def deliver(self, name: str, style: str | None = None) -> None:
        """Write a dataset as one sheet per owner, overwriting only those owners' partitions."""
        hidden_cols = [self.book.owner, *_HIDDEN_COLUMNS]
        for variant_df in self.book.variants(name):
            headers = display.sheet_headings(name) | {
                column: column for column in hidden_cols
            }
            sheet_df = display.present(variant_df, style, headings=headers)
            self.store.write_summary(
                self.sheets[name],
                sheet_df,
                self.book.owner,
                keep_others=True,
                hidden=hidden_cols,
            )

    def cells(self) -> DataFrame:
        """Read the exported tables back as one row per cell, with its ``heading`` and ``text``.

        Each row also has the owner, ``sheet_no``, and 1-based ``row_no`` and ``column_no``.
        """
        max_columns = max(len(self.book.columns(name)) for name in self.book.names)
        cell_cols = [f"cell_{i}" for i in range(max_columns)]
        path_pattern = literal(r"/(\d+)_[^/]+/[^/=]+=([^/]+)/[^/]+\z")
        records_df = csv_reader(self.store.spark).load(
            [
                self.store.path(sheet)
                for name, sheet in self.sheets.items()
                if name != COVER
            ],
            schema=", ".join(f"{col_name} string" for col_name in cell_cols),
            header=False,
            recursiveFileLookup=True,
        )
        records_df = records_df.selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS serial",
            f"array({', '.join(cell_cols)}) AS cells",
        )
        # Each file is read by a single task, so once materialized its serials are consecutive.
        records_df = stage(records_df, "sheet-records")
        agg_exprs = {"first": "min(serial)", "size": "count(*) - 1"}
        files_df = (
            aggregate(
                records_df, ["file"], agg_exprs | {"headings": "min_by(cells, serial)"}
            )
            .selectExpr(
                "*",
                f"int(regexp_extract(file, {path_pattern}, 1)) AS sheet_no",
                f"regexp_extract(file, {path_pattern}, 2) AS folder",
            )
            .selectExpr(
                "*",
                f"sum(size) {window_clause(['sheet_no', 'folder'], 'file')} - size AS before",
            )
        )
        owner_col = quoted(self.book.owner)
        owners_df = self.book.pages.selectExpr(
            owner_col, f"{partition_value_sql(owner_col)} AS folder"
        ).distinct()
        return (
            records_df.join(files_df.join(owners_df, "folder"), "file")
            .where("serial > first")
            .selectExpr("*", "posexplode(array_compact(headings)) AS (index, heading)")
            .selectExpr(
                owner_col,
                "sheet_no",
                "int(before + serial - first) AS row_no",
                "index + 1 AS column_no",
                "heading",
                "cells[index] AS text",
            )
        )


def deliver_workbook(
    report_store: ReportStore,
    output: str,
    *,
    only: Collection[str] = (),
    style: str | None = None,
) -> Workbook:
    """Export the cover and tables of every stored bundle, or just the datasets listed in ``only``.

    Order is preserved, and values are unchanged unless ``style`` specifies a number format.
    """
    workbook = Workbook(
        Book.read(report_store), ReportStore(report_store.spark, output, "csv")
    )
    if unknown_names := set(only) - set(workbook.sheets):
        raise ValueError(
            f"the report has no dataset named {', '.join(sorted(unknown_names))}"
        )
    dataset_names = only or workbook.sheets
    run_concurrently(
        report_store.spark,
        [partial(workbook.deliver, name, style) for name in dataset_names],
    )
    return workbook
