"""Per-client exports of account rows, optionally with eleven summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from overstrata.analyses import reports
from overstrata.cohorts import CohortCodes
from overstrata.functions.numeric import total
from overstrata.functions.sql import array_literal, literal
from overstrata.operators.aggregation import aggregate
from overstrata.operators.stratify import stratify_all
from overstrata.session import run_concurrently, temporary_stages
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore

RAW_DATA = "raw_data"
INDEX = "index"


def export_accounts(
    accounts: DataFrame, output: str, file_format: str = "csv"
) -> ReportStore:
    """Write all rows to ``raw_data``, partitioned by client, overwriting any previous export."""
    store = ReportStore(accounts.sparkSession, output, file_format)
    store.write_rows(RAW_DATA, accounts, "client_id")
    return store


def export_data_books(
    accounts: DataFrame, output: str, *, codes: CohortCodes | None = None
) -> ReportStore:
    """Write each client's ``raw_data`` and summary bundle, overwriting its previous output.

    The ``index`` is written last and computed from the stored files, so it reflects what each
    client in the output directory actually receives.
    """
    spark = accounts.sparkSession
    store = ReportStore(spark, output)

    def write_summaries() -> None:
        summaries = stratify_all(accounts, reports.data_book_tables(codes))
        Book.of(summaries, "client_id").write(store, keep_others=True)

    def write_raw_data() -> None:
        store.write_rows(RAW_DATA, accounts, "client_id", keep_others=True)

    with temporary_stages(spark):
        run_concurrently(spark, [write_summaries, write_raw_data])
    store.write(INDEX, _build_index(store.read(RAW_DATA), Book.read(store)))
    return store


def _build_index(raw_data: DataFrame, bundle: Book) -> DataFrame:
    """Return the stored row count and the account and item totals per client and dataset."""
    index_keys = ["client_id", "dataset"]
    raw_totals_df = aggregate(
        raw_data,
        ["client_id"],
        {
            "raw_rows": "count(*)",
            "raw_accounts": "count(acct_no)",
            "raw_items": total("total_items"),
        },
    )
    row_no = bundle.field("row_no")
    total_row_aggs = {
        name: f"max_by({bundle.field(name)}, {row_no})"
        for name in ("accounts", "items")
    }
    summary_totals_df = aggregate(
        bundle.pages, index_keys, {"row_count": "count(*)", **total_row_aggs}
    )
    is_raw = f"dataset = {literal(RAW_DATA)}"
    return (
        raw_totals_df.selectExpr(
            "*", f"explode({array_literal([RAW_DATA, *bundle.names])}) AS dataset"
        )
        .join(summary_totals_df, index_keys, "left")
        .selectExpr(
            *index_keys,
            f"IF({is_raw}, raw_rows, coalesce(row_count, 0)) AS row_count",
            f"IF({is_raw}, raw_accounts, accounts) AS accounts",
            f"IF({is_raw}, raw_items, items) AS items",
        )
    )
