"""End-to-end job runs over the stored tables.

Each query runs its job into a new directory under ``spark.checkpoint.dir``, then reads the output
back and returns it. To keep the output, call the function in ``jobs`` with your own output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses.cover import COVER
from overstrata.functions.sql import is_in
from overstrata.jobs import data_book, deck, master_report
from overstrata.jobs.account_master import AccountMaster
from overstrata.jobs.overdraft_report import run_overdraft_report
from overstrata.jobs.report_revision import REVISED_DATASETS, revise_overdraft_reports
from overstrata.jobs.risk_kpis import run_risk_kpis
from overstrata.jobs.workbook import deliver_workbook
from overstrata.plans.ingest import DEFAULT_REPORT_DATE
from overstrata.session import scratch_folder
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.tables import read_accounts, read_stored_delivery, read_table


def _write_overdraft_reports(spark: SparkSession, data_dir: str) -> ReportStore:
    return run_overdraft_report(
        spark,
        read_table(spark, data_dir, "raw_accounts"),
        scratch_folder(spark, "overdraft-report"),
        DEFAULT_REPORT_DATE,
        bank_profiles=read_table(spark, data_dir, "bank_profiles"),
    )


def _figures(store: ReportStore) -> DataFrame:
    bundle = Book.read(store)
    return bundle.cells([name for name in bundle.names if name != COVER]).drop(
        "column_no"
    )


def overdraft_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fifteen overdraft tables for each raw extract and return all their values."""
    return _figures(_write_overdraft_reports(spark, data_dir))


def report_revision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all overdraft report values after replacing one table and adding another in place."""
    store = _write_overdraft_reports(spark, data_dir)
    accounts_df = clean_accounts(
        read_table(spark, data_dir, "raw_accounts"), zero_fill=True
    )
    revise_overdraft_reports(store, accounts_df)
    return _figures(store).selectExpr(
        "*", f"{is_in('dataset', REVISED_DATASETS)} AS revised"
    )


def workbook_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the overdraft reports as CSV sheets and read back every cell with its header."""
    store = _write_overdraft_reports(spark, data_dir)
    workbook = deliver_workbook(store, scratch_folder(spark, "sheets"))
    return workbook.cells().selectExpr(
        "* EXCEPT (text)",
        "IF(column_no = 1, text, NULL) AS label",
        "IF(column_no = 1, NULL, double(text)) AS value",
    )


def aliased_master_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine master tables for each delivered file and return all their values."""
    store = master_report.run_master_report(
        spark,
        read_stored_delivery(spark, data_dir),
        scratch_folder(spark, "master-report"),
        DEFAULT_REPORT_DATE,
    )
    return _figures(store)


def risk_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values of the three KPI tables and the risk flag summary per delivered file."""
    output_dir = scratch_folder(spark, "risk-kpis")
    store = run_risk_kpis(spark, read_stored_delivery(spark, data_dir), output_dir)
    dataset_names = [
        "portfolio_kpis",
        "segment_kpis",
        "frequency_band_kpis",
        "risk_flag_summary",
    ]
    return Book.read(store).cells(dataset_names).drop("row_no", "column_no")


def data_book_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each client's data book (account rows and eleven summaries) and return its index."""
    output_dir = scratch_folder(spark, "data-book")
    return data_book.export_data_books(read_accounts(spark, data_dir), output_dir).read(
        data_book.INDEX
    )


def account_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all account rows as CSV, partitioned by client, and read them back."""
    output_dir = scratch_folder(spark, "account-export")
    store = data_book.export_accounts(read_accounts(spark, data_dir), output_dir)
    return store.read(data_book.RAW_DATA)


def deck_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's fifteen overdraft tables formatted as slide text."""
    store = deck.write_deck_tables(
        read_accounts(spark, data_dir), scratch_folder(spark, "deck")
    )
    cells_df = store.read(deck.DECK)
    return cells_df.selectExpr(
        "client_id", "slide_no", "row_no", "label", "measure", "cell"
    )


def account_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all refreshes into the initial extract and return the current row per account."""
    master = AccountMaster(spark, scratch_folder(spark, "account-master"))
    master.load_extract(read_accounts(spark, data_dir))
    master.merge_backlog(read_table(spark, data_dir, "account_refreshes"), batches=3)
    return master.read()
