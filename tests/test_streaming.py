"""Tests for streaming queries, with one file per micro-batch and restarts between runs."""

from collections import defaultdict
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from overstrata import cli
from overstrata.analyses import refreshes
from overstrata.sinks.upserts import UpsertTable
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.tables import SCHEMAS, read_table
from overstrata.streaming.files import Inbox
from overstrata.streaming.ingest import ExtractIngest
from overstrata.streaming.refresh_views import MonthlyStratification, Watchlist
from tests.support import make_arrow_table, make_refresh, collect_sorted_rows

APRIL, MAY = date(2026, 4, 30), date(2026, 5, 31)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), max_files=1)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stream")


def write_to_inbox(inbox, table):
    pq.write_table(table, f"{inbox.path}/{uuid4().hex}.parquet")


def deliver(view, inbox, *rows):
    """Write one refresh file to the inbox and run the stream until all input is processed."""
    write_to_inbox(inbox, make_arrow_table(rows, SCHEMAS["account_refreshes"]))
    view.start(inbox).awaitTermination()


def test_ingest_writes_rows_exactly_once_across_restarts(spark, odd_dir, inbox, root):
    raw_table = pq.read_table(f"{odd_dir}/raw_accounts.parquet")
    for batches in ([raw_table[400:], raw_table[100:400]], [], [raw_table[:100]]):
        for batch in batches:
            write_to_inbox(inbox, batch)
        cli.main(["stream", inbox.path, root, "--table", "ingest"])
    expected_df = clean_accounts(
        read_table(spark, odd_dir, "raw_accounts"), zero_fill=True
    )
    assert collect_sorted_rows(
        ExtractIngest(spark, root).read()
    ) == collect_sorted_rows(expected_df)


def test_correction_retracts_previous_row_from_aggregates(spark, inbox, root):
    view = MonthlyStratification(spark, root)

    def collect_bins():
        return collect_sorted_rows(
            view.read(), "as_of", "nsf_bin", "accounts", "items", "pay_ratio"
        )

    original_row = make_refresh(2, total_items=4, paid_items=1)
    deliver(view, inbox, original_row, original_row, make_refresh(3, acct_no="002"))
    assert collect_bins() == [(APRIL, "0", 1, 0, 0.0), (APRIL, "1–6", 1, 4, 0.25)]
    deliver(
        view,
        inbox,
        make_refresh(4, total_items=8),
        make_refresh(5, acct_no="002", account_status="C"),
    )
    assert collect_bins() == [(APRIL, "7–12", 1, 8, 0.0)]
    deliver(view, inbox, make_refresh(6, acct_no=None), make_refresh(7, as_of=None))
    deliver(view, inbox, original_row, make_refresh(1, total_items=99))
    assert collect_bins() == [(APRIL, "7–12", 1, 8, 0.0)]


def test_watchlist_handles_late_data_and_corrections(spark, inbox, root):
    view = Watchlist(spark, root)
    deliver(view, inbox, make_refresh(1, month=5, paid_items=4, returned_items=3))
    assert collect_sorted_rows(view.read()) == [("0001", "001", MAY, MAY, 1, 7, True)]
    deliver(
        view,
        inbox,
        make_refresh(2, month=4, returned_items=9),
        make_refresh(3, month=6, paid_items=6),
    )
    assert collect_sorted_rows(view.read()) == [
        ("0001", "001", APRIL, MAY, 2, 9, False)
    ]
    deliver(view, inbox, make_refresh(4, month=4), make_refresh(5, month=5))
    assert collect_sorted_rows(view.read()) == []


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, inbox, root, monkeypatch, writes_before_the_stop
):
    deliver(MonthlyStratification(spark, root), inbox, make_refresh(1, total_items=4))
    original_upsert, writes = UpsertTable.upsert, []

    def upsert_then_fail(*args):
        writes.append(original_upsert(*args))
        if len(writes) == writes_before_the_stop:
            raise RuntimeError("stopped for the test")

    refresh_rows = [
        make_refresh(2, total_items=5),
        make_refresh(3, acct_no="002", total_items=1),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        deliver(MonthlyStratification(spark, root), inbox, *refresh_rows)

    restarted_view = MonthlyStratification(spark, root)
    restarted_view.start(inbox).awaitTermination()
    assert collect_sorted_rows(
        restarted_view.read(), "nsf_bin", "accounts", "items"
    ) == [("1–6", 2, 6)]


def test_streaming_with_compaction_matches_batch_result(spark, odd_dir, inbox, root):
    refresh_table = pq.read_table(f"{odd_dir}/account_refreshes.parquet")
    for start in reversed(range(0, len(refresh_table), 170)):
        write_to_inbox(inbox, refresh_table[start : start + 170])
    view = Watchlist(spark, root)
    view.compact_beyond, view.retires_folders = 2, True
    view.start(inbox).awaitTermination()

    net_items_by_account = defaultdict(dict)
    for row in refreshes.get_latest_monthly_records(
        read_table(spark, odd_dir, "account_refreshes")
    ).collect():
        net_items = (row.paid_items or 0) + (row.returned_items or 0)
        net_items_by_account[row.client_id, row.acct_no][row.as_of] = net_items
    assert sorted(collect_sorted_rows(view.read())) == sorted(
        (
            *account_key,
            min(months),
            max(months),
            len(months),
            max(monthly_items.values()),
            max(monthly_items) in months,
        )
        for account_key, monthly_items in net_items_by_account.items()
        if (
            months := [
                month for month, net_items in monthly_items.items() if net_items > 6
            ]
        )
    )
