"""End-to-end tests for jobs that read CSV files. All extracts, including malformed ones, are synthetic."""

import csv
import gzip
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest

from overstrata import cli
from overstrata.analyses import reports
from overstrata.jobs.master_report import run_master_report
from overstrata.jobs.overdraft_report import run_overdraft_report
from overstrata.schema import ColumnError
from overstrata.session import scratch_folder
from overstrata.sinks.books import Book
from overstrata.sinks.store import ReportStore
from overstrata.sources import csv_files, records
from overstrata.sources.csv_files import read_delivery, read_standard_extracts
from tests.support import make_dataframe, collect_sorted_rows, stage_metrics

REPORT_DATE = date(2026, 5, 4)

HEADER = (
    "AcctNo,AccountStatus,BusinessFlag,ProdCode,ODStatus,ODLimit,RegEValue,OpenDate,AvgColBal,"
    "TOTALITEMS,PaidItems,ReturnedItems,DepositCount,DepositAmount,swipes,spend"
)
EDGE_CASE_EXTRACT = f"""{HEADER}
001,O,P,10,ODP Account,500,Y,2009-12-31,50,0,0,,0,0,0,0
002,O,P,10,ODP Account,500,Y,2010-01-01,99.5,6,5,1,2\t7,800,10,250
003,O,P,10,ODP Account,1000,N,2025-12-31,100,7,3,4,5,1500,20,400
004,O,P,11,Excluded,0,N,2026-01-01,-25,48,48,0,10,3000,40,900
005,O,P,11,Excluded,,N,junk,1200,49,20,29,11,4200,,
006,O,P,10,,500,Y,2010-06-30,300,-1,0,0,3,700,6,80
,O,P,10,ODP Account,500,Y,2010-07-01,10,2,2,0,1,100,4,30
008,O,P,10,ODP Account,500,N,2018-03-04,700,abc,,,,"1,200",8,60
009,O,B,20,Excluded,0,N,2015-05-05,9000,13,13,0,25,50000,3,700
010,C,P,10,Excluded,0,N,2001-01-01,0,8,1,7,0,0,0,0
011,0,P,10,ODP Account,500,Y,2020-02-02,20,1,1,0,1,50,1,5
"""


def write_files(base_dir, files, encoding="utf-8"):
    for name, content in files.items():
        path = base_dir / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        data = content.encode(encoding)
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(base_dir / "in")


def reversed_fields(line):
    return ",".join(reversed(line.split(",")))


@pytest.fixture(scope="module")
def overdraft_report(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("overdraft")
    write_files(base_dir, {"1234_extract.csv": EDGE_CASE_EXTRACT}, "utf-8-sig")
    reordered_csv = "\r\n".join(
        map(reversed_fields, EDGE_CASE_EXTRACT.splitlines()[:3])
    )
    input_dir = write_files(base_dir, {"late/5678 list+50% (2).CSV": reordered_csv})
    for _ in range(2):
        store = run_overdraft_report(
            spark, input_dir, str(base_dir / "out"), REPORT_DATE
        )
    return store


def test_overdraft_report_matches_hand_calculated_values(overdraft_report):
    bundle = Book.read(overdraft_report)
    assert bundle.names == ["cover", *reports.overdraft_tables()]
    file_filter = "source_file LIKE '%/1234_extract.csv'"
    behavior_rows = collect_sorted_rows(
        bundle.dataset("personal_nsf_behavior").where(file_filter), order="row_no"
    )
    assert [row[2:] for row in behavior_rows] == [
        ("0", 2, 0, 0, 0.0, 0.0, 500.0, 4.0, 33.33, 0.0, 0.0),
        ("1–6", 1, 8, 7, 1.5, 450.0, 500.0, 7.0, 16.67, 7.14, 87.5),
        ("7–12", 1, 7, 3, 5.0, 1500.0, 1000.0, 20.0, 16.67, 6.25, 42.9),
        ("37–48", 1, 48, 48, 10.0, 3000.0, 0.0, 40.0, 16.67, 42.86, 100.0),
        ("49+", 1, 49, 20, 11.0, 4200.0, 0.0, 0.0, 16.67, 43.75, 40.8),
        ("Grand Total", 6, 112, 78, 4.0, 1287.5, 437.5, 11.0, 100.0, 100.0, 69.6),
    ]
    closed_df = bundle.dataset("account_status_summary").where(
        f"{file_filter} AND account_status = 'C'"
    )
    assert closed_df.first().pay_ratio == 0.12


def test_each_extract_has_its_own_cover_and_column_order(overdraft_report):
    bundle = Book.read(overdraft_report)
    cover_df = bundle.dataset("cover")
    assert collect_sorted_rows(
        cover_df, "file_name", "total_accounts", "report_date", "report_name"
    ) == [
        ("1234_extract.csv", "11", "May 04, 2026", "1234 Overdraft Report MAY26"),
        ("5678 list+50% (2).CSV", "2", "May 04, 2026", "5678 Overdraft Report MAY26"),
    ]
    volume_df = bundle.dataset("personal_nsf_volume").where(
        "source_file LIKE '%/late/%'"
    )
    assert collect_sorted_rows(volume_df, "nsf_bin", "items") == [
        ("0", 0),
        ("1–6", 6),
        ("Grand Total", 6),
    ]


def test_export_tables_writes_one_csv_directory_per_dataset(overdraft_report, tmp_path):
    cli.main(["export-tables", overdraft_report.root, str(tmp_path)])
    assert {path.name for path in tmp_path.glob("[!_]*")} == {
        "cover",
        *reports.overdraft_tables(),
    }
    (file,) = tmp_path.glob("reg_e_distribution/belongs_to=1234_extract_csv-*/*.csv")
    lines = [line.partition(",")[2] for line in file.read_text().splitlines()]
    assert lines == [
        "row_no,reg_e_flag,accounts,pct_accounts",
        "1,N,4,57.14",
        "2,Y,3,42.86",
        "3,Grand Total,7,100.0",
    ]


def test_deliver_writes_display_headers_and_overwrites_only_selected_sheets(
    overdraft_report, tmp_path
):
    deliver_args = [
        "deliver",
        overdraft_report.root,
        str(tmp_path),
        "--only",
        "reg_e_distribution",
    ]
    cli.main([*deliver_args, "--only", "cover"])
    cover_files = list(tmp_path.glob("00_cover/*/*.csv"))
    cli.main([*deliver_args, "--style", "deck"])
    (file,) = tmp_path.glob("13_reg_e_distribution/belongs_to=1234_extract_csv-*/*.csv")
    assert file.read_text().splitlines() == [
        "Reg E Flag,# of Accounts,% of Accounts",
        "N,4,57.1%",
        "Y,3,42.9%",
        "Grand Total,7,100.0%",
    ]
    assert len(cover_files) == 2 and all(path.exists() for path in cover_files)


def test_invalid_files_and_records_are_reported_without_failing_the_job(
    spark, tmp_path
):
    extra_field_line = "1,O,P,10,ODP Account,500,Y,2019-03-07,1,024,3,2,1,4,900,7,"
    unclosed_quote_line = '2,O,P,10,"ODP Account,500,Y,2019-03-07,1,3,2,1,4,900,7,8'
    multiline_record = '3,O,P,10,"see\nmore",500,Y,07-Mar-2019,1,3,2,1,4,900,7,8.5'
    files = {
        "good.csv": "\n".join(
            [HEADER, extra_field_line, unclosed_quote_line, multiline_record]
        ),
        "huge.csv": HEADER + "\n1,O,P,10,,,,,,9e18" * 2,
        "none.csv": "",
        **{f"short{n}.csv": HEADER.removesuffix(",swipes,spend") for n in range(25)},
    }
    scratch_dir = Path(scratch_folder(spark, "probe")).parent
    staged_before = set(scratch_dir.iterdir())
    options = ["--report-date", "2026-05-04", "--date-format", "dd-MMM-yyyy"]
    cli.main(
        [
            "overdraft-report",
            write_files(tmp_path, files),
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert set(scratch_dir.iterdir()) == staged_before

    store = ReportStore(spark, str(tmp_path / "out"))
    run_log = {
        file.rpartition("/")[2]: rest for file, *rest in store.read("run_log").collect()
    }
    assert run_log.pop("good.csv") == [True, None, 1, 1, 2, 1, 3, 8.5]
    assert run_log.pop("huge.csv")[:3] == [
        False,
        "item counts too large to add up",
        None,
    ]
    assert run_log.pop("none.csv")[1] == "no readable header line"
    assert [entry[1] for entry in run_log.values()] == [
        "missing columns: spend, swipes"
    ] * 25
    quarantined_rows = collect_sorted_rows(
        store.read("quarantine"), "line_no", "reason", "line"
    )
    assert quarantined_rows == [
        (2, "long", extra_field_line),
        (3, "badly_quoted", unclosed_quote_line),
    ]
    by_year_df = Book.read(store).dataset("reg_e_by_year_opened")
    assert collect_sorted_rows(by_year_df, "year_opened", "accounts") == [
        ("2019", 1),
        ("Grand Total", 1),
    ]


def test_dataframe_input_requires_all_standard_columns(spark, tmp_path):
    raw_df = make_dataframe(spark, [], "source_file string, acctno string")
    with pytest.raises(ColumnError, match="spend, swipes"):
        run_overdraft_report(spark, raw_df, str(tmp_path / "out"), REPORT_DATE)
    assert not (tmp_path / "out").exists()


def test_multiline_quoted_fields_are_parsed_across_file_splits(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    monkeypatch.setattr(records, "_CHUNK", "line_no DIV 7")
    rng = Random(8)
    field_values = ["plain", "a\nb", "\n", "ends\n", "\n,starts", 'say\n\n""\n"so"']
    field_values += ["a\r\nb\r", "," * 20 + "\n"]
    rows = [
        (str(n), *rng.choices(field_values, [9] + [1] * 7, k=3)) for n in range(300)
    ]

    def to_csv(data_rows, line_terminator):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [HEADER.split(","), *data_rows]
        )
        return buffer.getvalue()

    rows_without_cr = [row for row in rows if "\r" not in "".join(row)]
    malformed_span = ['a,"open', 'b,"x","y"', 'c,closed"']
    files = {
        "lf.csv": to_csv(rows, "\n") + "\n".join(malformed_span),
        "cr.csv": to_csv(rows_without_cr, "\r"),
    }
    input_dir = write_files(
        tmp_path, files | {"crlf.csv": to_csv(rows, "\r\n")}, "utf-8-sig"
    )
    delivery = read_standard_extracts(spark, input_dir)
    actual = collect_sorted_rows(
        delivery.cells(), "acct_no", "account_status", "business_flag", "product_code"
    )
    assert sorted(actual) == sorted(
        [*rows, *rows, *rows_without_cr, ("b", "x", "y", None)]
    )
    assert collect_sorted_rows(delivery.quarantine(), "line") == [
        (malformed_span[0],),
        (malformed_span[2],),
    ]


def test_header_detection_avoids_full_scan_unless_file_requires_spark_reader(
    spark, monkeypatch, tmp_path
):
    input_dir = write_files(
        tmp_path, {"a.csv": "first\n" + "more\n" * 50_000, "b.csv.gz": "only"}
    )
    for hadoop_suffixes, expect_scan in [((), False), ((".csv",), True)]:
        monkeypatch.setattr(csv_files, "_HADOOP_SUFFIXES", hadoop_suffixes)
        with stage_metrics(spark, "inputRecords") as record_counts:
            headers = collect_sorted_rows(
                csv_files._files(spark.read.text(input_dir)), "header_line"
            )
        assert (
            headers == [("first",), ("only",)]
            and (max(record_counts) > 2) == expect_scan
        )


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    body = "".join(f"{line_no},0,P,1,1\n" for line_no in range(2, 1500))
    content = "acctno,opstatus,business,items,paid\n" + body
    input_dir = write_files(tmp_path, {"a.csv": content, "b.csv.gz": content})
    raw_df = read_delivery(spark, input_dir).cells()
    assert sorted(collect_sorted_rows(raw_df, "line_no", "acct_no")) == [
        (line_no, str(line_no)) for line_no in range(2, 1500) for _ in "ab"
    ]


DELIVERY_FILES = {
    "0001 terse.csv": (
        'items,paid,Branch,acctno,opstatus,business,deps,"Town, Región"\n'
        '8,6,North,001,0,P,3,"Ély, ""Old"""\n0,0,,002,0,P\n\n1,1,"cut of\n1,1,,3,0,P,1,x,extra\n'
    ),
    "0002 relevé #2.csv": (
        "\N{BYTE ORDER MARK}AcctNo,Acct Stat,Business?,Total Items,Paid Items,Deps,Deps Amt\n"
        "7,0,B,2,1,4,100.5\n"
    ),
    "0003.csv": "AcctNo,Account No,Items\n1,1,1\n",
    "0004.csv": "",
}


def test_keep_unknown_preserves_unmapped_columns(spark, tmp_path):
    raw_df = read_delivery(spark, write_files(tmp_path, DELIVERY_FILES)).cells(
        keep_unknown=True
    )
    unknown_cells = raw_df.where("acct_no = '001'").first().unknown_cells
    assert dict(unknown_cells) == {"Branch": "North", "Town, Región": 'Ély, "Old"'}


def test_master_report_accounts_for_every_file_and_line(spark, tmp_path):
    input_dir = write_files(tmp_path, DELIVERY_FILES)
    output_dir = str(tmp_path / "out")
    store = run_master_report(spark, input_dir, output_dir, REPORT_DATE)
    intake_bundle = Book.read(store, kind="intake")
    missing_reason = "missing columns: account_status, business_flag, paid_items"
    assert collect_sorted_rows(
        intake_bundle.dataset("rejected_files"), "client_id", "reason"
    ) == [
        ("0003", f"{missing_reason}; doubled columns: acct_no"),
        ("0004", "no readable header line"),
    ]
    assert collect_sorted_rows(
        store.read("quarantine"), "line_no", "reason", "line"
    ) == [
        (5, "badly_quoted", '1,1,"cut of'),
        (6, "long", "1,1,,3,0,P,1,x,extra"),
    ]
    cover_df = Book.read(store).dataset("cover")
    assert collect_sorted_rows(cover_df, "client_id", "row_count") == [
        ("0001", 2),
        ("0002", 1),
    ]
    metrics_df = intake_bundle.dataset("key_metrics")
    metric_rows = collect_sorted_rows(
        metrics_df, "row_count", "accounts_with_items", "active_accounts", "total_spend"
    )
    assert metric_rows == [(1, 1, 0, None), (2, 1, 0, None)]
    null_counts_df = intake_bundle.dataset("null_counts")
    assert collect_sorted_rows(null_counts_df, "column_name", "null_pct") == [
        ("deposit_count", 50.0)
    ]
    types_df = intake_bundle.dataset("column_types").where(
        "column_name LIKE 'deposit%'"
    )
    assert collect_sorted_rows(
        types_df, "column_name", "position", "inferred_type"
    ) == [
        ("deposit_amount", 7, "double"),
        ("deposit_count", 6, "bigint"),
        ("deposit_count", 7, "double"),
    ]

    client_bundle = Book.read(
        store, cover_df.where("client_id = '0001'").first().file_id
    )
    metric_rows = set(
        collect_sorted_rows(
            client_bundle.cells(client_bundle.names[1:]), "dataset", "measure"
        )
    )
    assert len({dataset for dataset, _ in metric_rows}) == 7
    average_measures = {
        measure for _, measure in metric_rows if measure.startswith(("avg", "med"))
    }
    assert average_measures == {"avg_dep_count", "med_dep_count"}
    dataset_name = "account_type_deposit_profile"
    assert client_bundle.dataset(dataset_name).columns[-1] == "med_dep_count"
    cli.main(["export-tables", output_dir, str(tmp_path / "csv")])
    headers = [
        file.read_text().splitlines()[0]
        for file in tmp_path.glob(f"csv/{dataset_name}/*/*.csv")
    ]
    assert sorted(line.split(",")[-1] for line in headers) == [
        "med_dep_amount",
        "med_dep_count",
    ]

    write_files(tmp_path, {"0001 terse.csv": DELIVERY_FILES["0002 relevé #2.csv"]})
    cli.main(
        [
            "master-report",
            f"{input_dir}/0001*",
            output_dir,
            "--report-date",
            "2026-06-01",
        ]
    )
    assert collect_sorted_rows(store.read("quarantine")) == []
    cover_df = Book.read(store).dataset("cover")
    assert collect_sorted_rows(cover_df, "row_count", "period") == [
        (1, "JUN 2026"),
        (1, "MAY 2026"),
    ]
    assert Book.read(store, kind="intake").dataset("rejected_files").count() == 2


def test_incremental_risk_runs_preserve_all_features_and_summaries(spark, tmp_path):
    input_dir = write_files(tmp_path, DELIVERY_FILES)
    for pattern in ("0001*", "000[2-4]*"):
        cli.main(["risk-kpis", f"{input_dir}/{pattern}", str(tmp_path / "out")])
    store = ReportStore(spark, str(tmp_path / "out"))
    features_df = store.read("account_features")
    assert collect_sorted_rows(
        features_df, "acct_no", "net_od_items", "low_bal_od", "od_frequency_band"
    ) == [
        ("001", 6, True, "4–6"),
        ("002", 0, False, "0"),
        ("7", 1, True, "1–3"),
    ]
    row_counts = {name: df.count() for name, df in Book.read(store).datasets().items()}
    assert row_counts == {
        "portfolio_kpis": 2,
        "segment_kpis": 0,
        "frequency_band_kpis": 3,
        "risk_flag_summary": 6,
        "od_frequency_distribution": 10,
        "paid_vs_returned": 4,
        "frequent_user_rate": 0,
    }


def test_infers_best_matching_date_format_per_extract(spark, tmp_path):
    dates_by_file = {
        "tie.csv": ["3/7/2019", "NA"],
        "day_first.csv": [
            "3/7/2019",
            "13/07/2020",
            "2021-01-01",
            "31/2/2020",
            "3/7/19",
        ],
        "months.csv": [" 07-MAR-2019 ", "07-mar-2019"],
        "serials.csv": ["43831"],
    }
    files = {
        name: "\n".join(
            [HEADER, *(f"1,O,P,,,,Y,{open_date}" for open_date in open_dates)]
        )
        for name, open_dates in dates_by_file.items()
    }
    cli.main(["vintage-report", write_files(tmp_path, files), str(tmp_path / "out")])
    bundle = Book.read(ReportStore(spark, str(tmp_path / "out")))
    assert collect_sorted_rows(
        bundle.dataset("date_reading"), "date_format", "dated_rows"
    ) == [
        ("M/d/yyyy", 1),
        ("d/M/yyyy", 2),
        ("dd-MMM-yyyy", 2),
        (None, 0),
    ]
    assert collect_sorted_rows(bundle.dataset("warnings"), "warning") == [
        ("1 of 1 opening dates could not be read in any format",),
        ("3 of 5 opening dates could not be read as d/M/yyyy",),
    ]
    by_year_df = bundle.dataset("reg_e_by_year_opened").where(
        "source_file LIKE '%day_first.csv'"
    )
    accounts_by_year = dict(collect_sorted_rows(by_year_df, "year_opened", "accounts"))
    assert accounts_by_year == {"2019": 1, "2020": 1, "Grand Total": 2}
