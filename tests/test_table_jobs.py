"""Tests for jobs that read stored tables, covering output, idempotency and failure recovery."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from overstrata import cli
from overstrata.analyses import display, reports
from overstrata.jobs.account_master import AccountMaster
from overstrata.jobs.data_book import export_data_books
from overstrata.jobs.report_archive import ReportArchive
from overstrata.jobs.report_refresh import publish_reports, refresh_dataset
from overstrata.plans import jobs_sql, quality_sql
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sinks.upserts import UpsertTable
from overstrata.sources.tables import SCHEMAS, read_accounts, read_table
from tests.odd_tables import write_tables
from tests.support import (
    make_account_rows,
    accounts,
    assert_matches_sql,
    make_dataframe,
    get_physical_plan,
    make_refresh,
    collect_sorted_rows,
    stage_metrics,
)

STATUS = "account_status_summary"
REG_E = "reg_e_distribution"


def test_data_book_export_partitions_by_client_and_overwrites_only_exported_clients(
    spark, tmp_path
):
    dated_row = {
        "account_status": "0",
        "open_date": date(2020, 1, 1),
        "reg_e_flag": "Y",
    }
    export_data_books(
        accounts(spark, dated_row, dated_row, {"client_id": "0002"}), str(tmp_path)
    )
    store = export_data_books(accounts(spark, {}), str(tmp_path))

    files = list(tmp_path.glob("*/belongs_to=*/*.parquet"))
    assert len(files) == 4
    for file in files:
        client_ids = set(pq.ParquetFile(file).read()["client_id"].to_pylist())
        assert client_ids == {file.parent.name.removeprefix("belongs_to=")}
    row_counts = dict(
        collect_sorted_rows(
            store.read("index").where("client_id = '0001'"), "dataset", "row_count"
        )
    )
    assert (len(row_counts), row_counts["raw_data"], row_counts["reg_e_vintage"]) == (
        12,
        1,
        0,
    )

    closed_df = make_dataframe(
        spark, [make_refresh(1, account_status="C")], SCHEMAS["account_refreshes"]
    )
    refresh_dataset(store, STATUS, reports.data_book_tables()[STATUS], closed_df)
    status_df = Book.read(store).dataset(STATUS).where("row_no = 1")
    assert collect_sorted_rows(status_df, "client_id", "account_status") == [
        ("0001", "C"),
        ("0002", "O"),
    ]
    assert all(file.exists() for file in files)


def test_deck_is_written_in_slide_order_with_titles_and_headings(
    spark, odd_dir, tmp_path
):
    cli.main(["deck", f"{odd_dir}/deposit_accounts.parquet", str(tmp_path)])
    (file,) = tmp_path.glob("deck/belongs_to=0001/*.parquet")
    cells = pq.ParquetFile(file).read().to_pylist()
    positions = [
        (cell["slide_no"], cell["row_no"], cell["column_no"]) for cell in cells
    ]
    assert positions == sorted(set(positions))
    assert list(dict.fromkeys(cell["title"] for cell in cells)) == list(
        display.TABLE_TITLES.values()
    )
    headings = {cell[name] for cell in cells for name in ("heading", "label_heading")}
    assert headings <= {column.heading for column in display.COLUMN_DISPLAYS.values()}


def test_deck_uses_status_codes_from_bank_profiles(spark, tmp_path):
    digit_code_row = {"account_status": "0", "total_items": 3}
    tables = {
        "deposit_accounts": make_account_rows(
            digit_code_row, digit_code_row | {"client_id": "0002"}
        ),
        "bank_profiles": [{"client_id": "0002", "open_codes": ["0"]}],
    }
    write_tables(tmp_path, tables)
    accounts_path, profiles_path = (
        str(tmp_path / f"{name}.parquet") for name in tables
    )
    cli.main(["deck", accounts_path, str(tmp_path), "--bank-profiles", profiles_path])
    cells_df = ReportStore(spark, str(tmp_path)).read("deck")
    items_df = cells_df.where(
        "slide_no = 5 AND label = 'Grand Total' AND measure = 'items'"
    )
    assert collect_sorted_rows(items_df, "client_id", "cell") == [
        ("0001", "0"),
        ("0002", "3"),
    ]


def test_refresh_atomically_replaces_one_dataset_for_refreshed_clients(spark, tmp_path):
    report_specs = {name: reports.overdraft_tables()[name] for name in (STATUS, REG_E)}
    store = ReportStore(spark, str(tmp_path))
    publish_reports(
        store,
        accounts(spark, {}, {"account_status": "D"}, {"client_id": "0002"}),
        report_specs,
    )
    published_rows = collect_sorted_rows(Book.read(store).dataset(STATUS))
    bundle_files = list(tmp_path.glob("book/*/*"))

    latest_row = make_refresh(2, month=6, account_status="C")
    refresh_rows = [
        make_refresh(1, month=5),
        latest_row,
        latest_row,
        make_refresh(3, month=6, account_status="C"),
    ]
    refresh_rows += [
        make_refresh(4, client_id="0002", as_of=None),
        make_refresh(5, month=4, client_id="0003"),
    ]
    refreshes_df = make_dataframe(spark, refresh_rows, SCHEMAS["account_refreshes"])

    def fail_on_last_client(df, scope):
        return df.where(
            "assert_true(client_id != '0003' OR row_no = 1, 'stopped') IS NULL"
        )

    failing_report = replace(report_specs[STATUS], reshape=fail_on_last_client)
    with pytest.raises(PySparkException, match="stopped"):
        refresh_dataset(store, STATUS, failing_report, refreshes_df)
    assert collect_sorted_rows(Book.read(store).dataset(STATUS)) == published_rows

    # Simulate a partial commit: one client's file exists, but the _SUCCESS marker does not.
    refresh_dataset(store, STATUS, report_specs[STATUS], refreshes_df)
    for file in [
        *tmp_path.glob("revisions*/*/_SUCCESS"),
        *tmp_path.glob("revisions*/*/*=0003/*"),
    ]:
        file.unlink()
    assert collect_sorted_rows(Book.read(store).dataset(STATUS)) == published_rows

    for _ in range(2):
        refresh_dataset(store, STATUS, report_specs[STATUS], refreshes_df)
    detail_df = (
        Book.read(store).dataset(STATUS).where("account_status != 'Grand Total'")
    )
    assert collect_sorted_rows(
        detail_df, "client_id", "account_status", "accounts", "as_of"
    ) == [
        ("0001", "C", 2, latest_row["as_of"]),
        ("0002", "O", 1, None),
        ("0003", "O", 1, refresh_rows[-1]["as_of"]),
    ]
    assert all(file.exists() for file in bundle_files)


def test_resent_extract_fully_replaces_monthly_report_after_failed_run(
    spark, monkeypatch, tmp_path
):
    base_header = "acctno,opstatus,business,items,paid"
    file_rows = [
        (
            1,
            "0001_a.csv",
            datetime(2026, 4, 2, tzinfo=UTC),
            f"{base_header},deps,depsamt",
        ),
        (2, "0001_b.csv", datetime(2026, 5, 1, tzinfo=UTC), base_header),
        (3, "0001_c.csv", datetime(2026, 4, 2, tzinfo=UTC), base_header),
        (4, "0001_d.csv", datetime(2026, 4, 30, 23, tzinfo=UTC), "acctno"),
    ]
    files_df = make_dataframe(spark, file_rows, SCHEMAS["extract_files"])
    lines_df = make_dataframe(
        spark, [(n, 2, f"7,0,P,{n},1") for n in range(1, 5)], SCHEMAS["extract_lines"]
    )
    ReportArchive(spark, str(tmp_path)).add(files_df.where("file_id <= 2"), lines_df)
    (may_file,) = tmp_path.glob("book/*MAY*/*.parquet")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "upsert", lambda *args: 1 / 0)
        ReportArchive(spark, str(tmp_path)).add(files_df, lines_df)
    archive = ReportArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add(files_df, lines_df)

    assert collect_sorted_rows(
        archive.log(), "status", "period", "datasets", "items", order="file_id"
    ) == [
        ("superseded", "APR 2026", None, None),
        ("current", "MAY 2026", 7, 2),
        ("current", "APR 2026", 7, 3),
        ("unusable", "APR 2026", None, None),
    ]
    assert may_file.exists() and len(list(tmp_path.glob("log/batches/*"))) == 2


def test_account_master_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    refreshes_df = read_table(spark, odd_dir, "account_refreshes")
    early_df = refreshes_df.where("refresh_id < 350")
    late_df = refreshes_df.where("refresh_id >= 250")
    master = AccountMaster(spark, str(tmp_path))
    master.merge(late_df)
    master.load_extract(read_accounts(spark, odd_dir))
    master.compact()
    restarted_master = AccountMaster(spark, str(tmp_path))
    restarted_master.merge(early_df)
    restarted_master.merge(early_df)

    assert_matches_sql(restarted_master.read(), jobs_sql.ACCOUNT_MASTER_UPSERT, odd_dir)
    invalid_df = refreshes_df.where("acct_no IS NULL OR as_of IS NULL").distinct()
    assert collect_sorted_rows(restarted_master.set_aside()) == collect_sorted_rows(
        invalid_df
    )


def test_initial_load_shuffles_only_once(spark, tmp_path):
    # Synthetic segment names that are long and incompressible.
    extract_df = spark.range(5000).selectExpr(
        "id AS row_id",
        "'0001' AS client_id",
        "string(id % 4900) AS acct_no",
        "sha2(string(id), 512) || sha2(string(-id), 512) AS segment",
    )
    master = AccountMaster(spark, str(tmp_path))
    with stage_metrics(spark, "shuffleWriteBytes") as shuffle_bytes:
        master.load_extract(extract_df)

    assert sum(shuffle_bytes) < 1.6 * 5000 * 256
    latest_rows = collect_sorted_rows(
        extract_df.where("row_id >= 100"), "acct_no", "segment"
    )
    assert collect_sorted_rows(master.read(), "acct_no", "segment") == latest_rows


def test_cli_runs_named_query(spark, odd_dir, tmp_path):
    cli.main(["query", odd_dir, str(tmp_path), "--name", "key_metrics"])
    output_df = spark.read.parquet(str(tmp_path / "key_metrics"))
    assert_matches_sql(output_df, quality_sql.KEY_METRICS, odd_dir)


def test_cli_updates_account_master(spark, odd_dir, tmp_path):
    options_by_table = {
        "deposit_accounts": "--first-extract",
        "account_refreshes": "--compact",
    }
    for table, option in options_by_table.items():
        cli.main(["update-master", f"{odd_dir}/{table}.parquet", str(tmp_path), option])
    master_df = AccountMaster(spark, str(tmp_path)).read()
    assert "Exchange" not in get_physical_plan(master_df)
    assert_matches_sql(master_df, jobs_sql.ACCOUNT_MASTER_UPSERT, odd_dir)


@pytest.mark.parametrize("command", ["data-book", "export-accounts --format parquet"])
def test_cli_exports_account_rows(spark, odd_dir, tmp_path, command):
    cli.main([*command.split(), f"{odd_dir}/deposit_accounts.parquet", str(tmp_path)])
    exported_df = ReportStore(spark, str(tmp_path)).read("raw_data")
    assert_matches_sql(exported_df, jobs_sql.ACCOUNT_ROWS_EXPORT, odd_dir)
