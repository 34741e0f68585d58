"""Test the generic DataFrame operators against brute-force reference results."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest

from overstrata.analyses import display, quality
from overstrata.functions.formats import NumberKind
from overstrata.operators import summaries
from overstrata.operators.lookup import join_lookup
from overstrata.operators.medians import exact_medians
from overstrata.operators.ranking import (
    latest_per_key,
    with_row_number,
    numeric_label_order,
    with_preceding_totals,
)
from tests.support import (
    accounts,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    stage_metrics,
)


@pytest.mark.parametrize("sorted_at_once", [1, 1000])
def test_exact_medians_match_python_median(spark, sorted_at_once):
    rng = Random(3)
    groups = {
        None: [None, 1.0, 2.0],
        "one": [7.5],
        "far apart": [-1e150, 1e-300, 5.0, 1e150],
        "either side of zero": [-0.001, -0.0, 0.0, 0.001],
        "one bucket": [1000 + rng.random() / 1000 for _ in range(500)],
        "one value on most rows": [0.0] * 700
        + [rng.lognormvariate(5, 2) for _ in range(699)],
        "long tail": [round(rng.lognormvariate(6, 2) - 300, 2) for _ in range(3000)],
        **{
            f"size {n}": [float(rng.randrange(4)) for _ in range(n)]
            for n in range(2, 30)
        },
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("none", None)
    ]
    df = make_dataframe(spark, rows, "key string, x double").repartition(5)
    value_exprs = {"middle": "x", "of_positive": "IF(x > 0, x, NULL)"}
    medians_df = exact_medians(df, ["key"], value_exprs, sorted_at_once=sorted_at_once)
    expected = {}
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        positive = [value for value in non_null if value > 0]
        expected[key] = (median(non_null), median(positive) if positive else None)
    assert {row.key: row[1:] for row in medians_df.collect()} == expected


def test_exact_medians_avoid_full_sort_of_skewed_bucket(spark):
    df = spark.range(1_000_000).selectExpr("'all' AS key", "1000 + id / 1048576 AS x")
    with stage_metrics(spark, "shuffleWriteRecords") as shuffle_record_counts:
        (result,) = exact_medians(df, ["key"], {"middle": "x"}).collect()
    assert (
        result.middle == 1000 + 499_999.5 / 1048576
        and max(shuffle_record_counts) < 10_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_returns_same_rows_with_and_without_broadcast(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 11, 5)) AS key"
    )
    lookup_df = make_dataframe(
        spark, [(0, "hot"), (1, "a"), (1, "b"), (99, "unused")], "key long, name string"
    )
    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    salted_df = join_lookup(df, lookup_df, ["key"], how, broadcast_bytes=10)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(salted_df)
        == collect_sorted_rows(df.join(lookup_df, "key", how))
    )


def test_salting_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).selectExpr("id", "id DIV 6000 AS key")
    joined_df = join_lookup(
        skewed_df,
        make_dataframe(spark, [(0,), (1,)], "key int"),
        ["key"],
        broadcast_bytes=0,
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    partition_sizes = [row["count"] for row in partition_counts]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


def test_latest_per_key(spark):
    rng = Random(5)
    rows = [
        (n, rng.choice([None, "a", "b"]), rng.choice([None, 1, 2])) for n in range(60)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[1]].append(row)
    expected = {
        max(group, key=lambda row: (row[2] or 0, row[0]))
        for group in rows_by_key.values()
    }
    df = make_dataframe(spark, rows * 2, "id int, key string, month int")
    assert sorted(
        collect_sorted_rows(latest_per_key(df, ["key"], ["month", "id"]))
    ) == sorted(expected)


def test_labels_sort_numerically(spark):
    labels_df = make_dataframe(
        spark, [("n/a",), ("1000",), (None,), ("500",), ("-5",)], "label string"
    )
    sorted_rows = collect_sorted_rows(
        with_row_number(labels_df, [], numeric_label_order("label")), order="position"
    )
    assert [label for _, label in sorted_rows] == ["-5", "500", "1000", "n/a", None]


def test_append_total_sums_only_additive_columns(spark):
    rows = [("a", 5, 2, 0.5), ("a", 9, 3, 0.7)]
    summary_df = make_dataframe(spark, rows, "bank string, k int, n long, r double")
    assert collect_sorted_rows(
        summaries.append_total(summary_df, "k", ["n"], ["bank"]), order="k"
    ) == [
        ("a", "5", 2, 0.5, False),
        ("a", "9", 3, 0.7, False),
        ("a", "Grand Total", 5, None, True),
    ]


def test_crosstab_zero_fills_and_disambiguates_column_names(spark):
    rows = [(1, "y", 2), (1, "Y", 3), (2, "ROW", 4), (2, None, 5)]
    long_df = make_dataframe(spark, rows, "row int, flag string, n long")
    wide_df = summaries.crosstab(long_df, ["row"], "flag", "n", ["ROW", "Y", "y"])
    assert wide_df.columns == ["row", "ROW (2)", "Y", "y (2)"]
    assert collect_sorted_rows(wide_df) == [(1, 0, 3, 2), (2, 4, 0, 0)]


def test_preceding_totals_accumulate_across_chunks(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS side", "id * 7 % 11 AS x")
    aggregations = {"total": ("sum", "x"), "peak": ("max", "x")}
    totals_df = with_preceding_totals(df, ["side"], "id DIV 6", "id", aggregations)
    preceding_values = [[m * 7 % 11 for m in range(n % 2, n, 2)] for n in range(40)]
    expected = [(sum(values), max(values, default=None)) for values in preceding_values]
    assert collect_sorted_rows(totals_df, "total", "peak", order="id") == expected


def test_key_metrics_skip_missing_columns(spark):
    accounts_df = accounts(spark, {"total_items": 2}, {}).drop(
        "spend", "account_status"
    )
    metrics = quality.key_metrics(accounts_df).first().asDict()
    assert metrics == {"client_id": "0001", "row_count": 2, "accounts_with_items": 1}


def test_display_formats_and_renames_columns(spark):
    schema = (
        "row_no int, nsf_bin string, accounts long, avg_dep_amount double, fees double"
    )
    df = make_dataframe(spark, [(1000, "1–6", 12345, None, 1234.5)], schema)
    formatted_df = display.format_columns(df, "sheet", {"fees": NumberKind.MONEY})
    assert collect_sorted_rows(formatted_df) == [(1000, "1–6", "12,345", "", "$1,234")]
    display_row = display.present(df, "screen", ["fees", "accounts"]).first().asDict()
    assert list(display_row.items()) == [
        ("fees", "1,234.50"),
        ("# of Accounts", "12,345"),
    ]
