"""Tests for the report store, dataset bundles and upsert tables."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from overstrata.operators.lookup import BROADCAST_BYTES
from overstrata.schema import ColumnError
from overstrata.sinks.books import Book, revise
from overstrata.sinks.store import FORMATS, ReportStore
from overstrata.sinks.upserts import UpsertTable
from tests.support import (
    accounts,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    stage_metrics,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_read_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic edge-case strings that CSV writers and readers tend to alter.
    texts = [
        None,
        "",
        " ",
        " a ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "NULL",
        "\\N",
    ]
    texts += ["a,b", "\t", "\0", "é😀", "\N{BYTE ORDER MARK}", "007", "x" * 50_000]
    numeric_row = {"spend": 0.1 + 0.2, "avg_bal": 5e-324, "swipes": -(2**63)}
    min_date_row = {"open_date": date(1, 1, 1)}
    df = accounts(
        spark, *({"acct_no": t, "segment": t} for t in texts), numeric_row, min_date_row
    )
    store = ReportStore(spark, str(tmp_path), file_format)
    for _ in range(2):
        store.write_rows("accounts", df, "client_id")
    assert store.read("accounts").dtypes == df.dtypes
    assert collect_sorted_rows(store.read("accounts")) == collect_sorted_rows(df)


def test_client_csv_has_all_columns_and_sorted_rows(spark, tmp_path):
    rows = [(client, n, f'say "{n}"') for n in (3, 1, 2) for client in ("0001", "0002")]
    summary_df = make_dataframe(
        spark, rows, "client_id string, row_no int, label string"
    )
    ReportStore(spark, str(tmp_path), "csv").write_summary(
        "table", summary_df, "client_id"
    )
    (file,) = (tmp_path / "table" / "belongs_to=0002").glob("*.csv")
    header, *records = csv.reader(file.read_text().splitlines())
    assert header == summary_df.columns
    assert records == [["0002", str(n), f'say "{n}"'] for n in (1, 2, 3)]


def test_arbitrary_strings_are_valid_partition_values(spark, tmp_path):
    values = ["a/1.csv", "b/1.csv", "A/1.csv", "", "..", "é" * 400, "007", "7"]
    df = make_dataframe(spark, [(value,) for value in values], "source_file string")
    ReportStore(spark, str(tmp_path)).write_summary("table", df, "source_file")
    reopened = ReportStore(spark, str(tmp_path))
    assert len(list((tmp_path / "table").glob("belongs_to=*"))) == len(values)
    assert [collect_sorted_rows(reopened.read("table", value)) for value in values] == [
        [(v,)] for v in values
    ]


@pytest.mark.parametrize(
    ("keep_others", "others"), [(True, [("0002", 1)]), (False, [])]
)
def test_write_overwrites_only_the_named_dataset(spark, tmp_path, keep_others, others):
    store = ReportStore(spark, str(tmp_path))
    old_df = make_dataframe(
        spark, [("0001", 1), ("0001", 2), ("0002", 1)], "client_id string, n int"
    )
    store.write_summaries({"first": old_df, "second": old_df}, "client_id")
    new_df = make_dataframe(spark, [("0001", 9)], "client_id string, n int")
    store.write_summary("first", new_df, "client_id", keep_others=keep_others)
    assert collect_sorted_rows(store.read("first")) == [("0001", 9), *others]
    assert collect_sorted_rows(store.read("second")) == collect_sorted_rows(old_df)


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden", "*"])
def test_write_rejects_unsafe_dataset_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        ReportStore(spark, str(tmp_path)).write(name, spark.range(1))


def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "raw_data").mkdir()
    (tmp_path / "raw_data" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        ReportStore(spark, str(tmp_path)).write("raw_data", spark.range(1))
    assert (tmp_path / "raw_data" / "notes.txt").read_text() == "keep"


def test_bundle_preserves_dataset_schemas_and_row_order(spark, tmp_path):
    datasets = {
        "limits": make_dataframe(
            spark,
            [("0001", 2, "b", None), ("0001", 1, "a", 5), ("0002", 1, "c", 6)],
            "client_id string, row_no int, od_limit string, n long",
        ),
        "rates": make_dataframe(
            spark, [("0001", 0.5)], "client_id string, od_limit double"
        ),
    }
    Book.of(datasets, "client_id").write(ReportStore(spark, str(tmp_path)))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2

    bundle = Book.read(ReportStore(spark, str(tmp_path)), owner="0001")
    assert {name: df.dtypes for name, df in bundle.datasets().items()} == {
        name: df.dtypes for name, df in datasets.items()
    }
    assert [row.row_no for row in bundle.dataset("limits").collect()] == [1, 2]
    assert collect_sorted_rows(
        bundle.cells(), "dataset", "row_no", "label", "measure", "value"
    ) == [
        ("limits", 1, "a", "n", 5.0),
        ("limits", 2, "b", "n", None),
        ("rates", None, "All", "od_limit", 0.5),
    ]


def test_revision_overrides_one_dataset_until_bundle_is_rewritten(spark, tmp_path):
    old_df = make_dataframe(
        spark, [("1", 1, 5), ("1", 2, 6), ("2", 1, 7)], "bank string, row_no int, n int"
    )
    store = ReportStore(spark, str(tmp_path))
    Book.of({"first": old_df, "second": old_df}, "bank").write(store)
    bundle_files = set(tmp_path.glob("book/*/*"))
    new_df = make_dataframe(
        spark, [("1", 1, 0.5), ("3", 1, 0.25)], "bank string, row_no int, rate double"
    )
    for name, df in [
        ("first", old_df),
        ("first", new_df),
        ("third", new_df),
        ("second", new_df.limit(0)),
    ]:
        revise(store, name, df)
    with pytest.raises(ColumnError, match="other types for: n"):
        revise(store, "second", new_df.withColumnRenamed("rate", "n"))

    bundle = Book.read(ReportStore(spark, str(tmp_path)))
    assert set(tmp_path.glob("book/*/*")) == bundle_files
    assert collect_sorted_rows(bundle.cells(["first"]), "bank", "measure", "value") == [
        ("1", "rate", 0.5),
        ("2", "n", 7.0),
        ("3", "rate", 0.25),
    ]
    assert [collect_sorted_rows(bundle.dataset(name)) for name in bundle.names[1:]] == [
        collect_sorted_rows(old_df),
        collect_sorted_rows(new_df),
    ]

    Book.of({"first": old_df, "second": old_df}, "bank").write(store, keep_others=True)
    assert collect_sorted_rows(
        Book.read(store, "1").dataset("first")
    ) == collect_sorted_rows(old_df.where("bank = '1'"))


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    df = spark.range(4000).selectExpr(
        "id % 2 AS month", "id DIV 2 AS key", "0 AS value"
    )
    table_args = (spark, str(tmp_path), df.schema, ["month", "key"])
    UpsertTable(*table_args, split_by=["month"], buckets=4).upsert(df)
    table = UpsertTable(*table_args, split_by=["month"], buckets=99)
    batch_df = df.where("month = 1 AND key = 7").selectExpr(
        "month", "key", "1 AS value"
    )
    table.upsert(batch_df)

    for pruned_df in (table.changes(1), table.read(matching=batch_df)):
        assert len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1
    with stage_metrics(spark, "shuffleWriteRecords") as shuffle_records:
        assert table.read().selectExpr("count(*)", "sum(value)").first()[:] == (4000, 1)
    assert sum(shuffle_records) < 40

    table.compact()
    assert len(list(tmp_path.glob("snapshots/*/_part=*"))) == 1
    assert "Exchange" not in get_physical_plan(table.read())
    table.retire()
    assert [Path(directory).parent.name[:2] for directory in table.superseded()] == [
        "0-"
    ]
    assert table.read().selectExpr("count(*)", "sum(value)").first()[:] == (4000, 1)


def test_compaction_avoids_full_shuffle_when_keys_exceed_broadcast_limit(
    spark, tmp_path
):
    # Synthetic keys, padded so that the first 700 together exceed the broadcast limit.
    padding = f"repeat('x', IF(id < 700, {BROADCAST_BYTES // 700}, 0))"
    df = spark.range(30_000).selectExpr(f"id || {padding} AS key", "id AS value")
    table = UpsertTable(spark, str(tmp_path), df.schema, ["key"], buckets=4)
    table.upsert(df)
    table.upsert(df.where("value < 700").selectExpr("key", "-1 - value AS value"))

    with stage_metrics(spark, "shuffleWriteRecords") as shuffle_records:
        table.compact()
    assert sum(shuffle_records) < 5 * 700
    expected = [(value,) for value in (*range(-700, 0), *range(700, 30_000))]
    assert collect_sorted_rows(table.read(), "value", order="value") == expected


@pytest.mark.parametrize("words", [1, 16])
def test_bloom_filter_collisions_do_not_drop_rows(spark, tmp_path, monkeypatch, words):
    monkeypatch.setattr("overstrata.operators.sieve._WORDS", words)
    keys_by_month = [range(1000), range(300), range(700, 1100)]
    first, second, third = (
        [(key, month) for key in keys] for month, keys in enumerate(keys_by_month)
    )
    schema = "key int, month int"
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], ["month"]
    )
    table.upsert(
        make_dataframe(spark, first + second + second, schema), few_repeats=True
    )
    assert collect_sorted_rows(table.read(), order="key") == second + first[300:]

    table.upsert(make_dataframe(spark, third, schema))
    assert (
        collect_sorted_rows(table.read(), order="key")
        == second + first[300:700] + third
    )
    table.compact()
    assert (
        collect_sorted_rows(table.read(), order="key")
        == second + first[300:700] + third
    )


class TestUpsertTable:
    SCHEMA = "key string, month int, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = StructType.fromDDL(self.SCHEMA)
        table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["month"], buckets=1)
        assert collect_sorted_rows(table.read()) == []
        table.upsert(
            make_dataframe(spark, [("a", 2, 1), ("a", 1, 0), ("b", 1, 2)], self.SCHEMA)
        )
        table.upsert(
            make_dataframe(
                spark, [("a", 1, 3), ("b", 1, None), ("c", 1, 5)], self.SCHEMA
            )
        )
        return table

    def test_resolves_conflicts_by_precedence_then_version(self, table):
        assert collect_sorted_rows(table.read()) == [
            ("a", 2, 1),
            ("b", 1, None),
            ("c", 1, 5),
        ]
        assert collect_sorted_rows(table.read(through=0)) == [("a", 2, 1), ("b", 1, 2)]

    def test_changes_retract_previous_rows(self, table):
        retractions = {("a", 2, 1, -1), ("b", 1, 2, -1)}
        additions = {("a", 2, 1, 1), ("b", 1, None, 1), ("c", 1, 5, 1)}
        assert set(collect_sorted_rows(table.changes(1))) == retractions | additions

    def test_upsert_skips_committed_version(self, spark, table):
        before = collect_sorted_rows(table.read())
        table.upsert(make_dataframe(spark, [("z", 9, 9)], self.SCHEMA), version=1)
        assert collect_sorted_rows(table.read()) == before

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        before = collect_sorted_rows(table.read())
        failing_df = spark.range(1).selectExpr(
            "'a' AS key", "9 AS month", "int(1 DIV id) AS value"
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df)
        uncommitted_dir = Path(table.root, "batches", "2-stopped", "_part=0of1")
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text(
            "made up: a file that was cut short"
        )
        assert collect_sorted_rows(table.read()) == before
        table.upsert(make_dataframe(spark, [("d", 1, 1)], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [*before, ("d", 1, 1)]

    def test_compaction_supersedes_batches_without_changing_data(self, spark, table):
        before = collect_sorted_rows(table.read())
        table.compact(beyond=2)
        assert table.superseded() == []
        table.compact()
        assert [
            Path(directory).parent.name[:2] for directory in table.superseded()
        ] == ["0-", "1-"]
        assert collect_sorted_rows(table.read()) == before
        table.upsert(make_dataframe(spark, [("c", 1, 6)], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [*before[:2], ("c", 1, 6)]
