"""Tests for the stratification operator, using inputs whose results can be verified by hand."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from overstrata.analyses import reports, vintage
from overstrata.cohorts import DIGIT_CODES, LETTER_CODES, Cohort, Profile
from overstrata.operators.declarations import GroupKey, Stratification
from overstrata.operators.measures import Count, Mean, Median, Share, Sum
from overstrata.operators.stratify import stratify, stratify_all
from overstrata.operators.summaries import detail_rows, total_rows
from overstrata.plans import reports as report_queries
from overstrata.schema import ColumnError
from overstrata.sinks.books import Book
from overstrata.sources.tables import read_accounts
from tests.support import (
    accounts,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def test_total_row_sums_detail_rows_but_averages_whole_cohort(spark):
    df = accounts(
        spark,
        {"total_items": 0, "swipes": 10},
        {"total_items": 8, "swipes": 20, "acct_no": None},
        {"total_items": -1, "swipes": 60},
        {"total_items": 5, "swipes": 99, "account_status": "C"},
    )
    result = stratify(df, reports.nsf_behavior(LETTER_CODES.personal))
    assert collect_sorted_rows(
        result, "nsf_bin", "accounts", "items", "avg_swipes", order="row_no"
    ) == [
        ("0", 1, 0, 10.0),
        ("7–12", 0, 8, 20.0),
        ("Grand Total", 1, 8, 30.0),
    ]


@pytest.mark.parametrize(
    ("zero_fill", "figures"), [(True, (2, 4.0)), (False, (1, 8.0))]
)
def test_null_handling_follows_profile_zero_fill(spark, zero_fill, figures):
    expected = [("0", *figures), ("Grand Total", *figures)]
    df = accounts(spark, {"total_items": 0, "swipes": 8}, {})
    result = stratify(
        df, reports.nsf_behavior(Profile(["O"], ["P"], [], zero_fill).personal)
    )
    assert (
        collect_sorted_rows(result, "nsf_bin", "accounts", "avg_swipes", order="row_no")
        == expected
    )


def test_empty_cohort_has_total_row_unless_skipped(spark):
    df = accounts(spark, {})
    report = reports.od_limit_detail(LETTER_CODES.business)
    total_row = ("0001", 1, None, 0, 0, 0, None, None, None, 100.0, 100.0, None)
    assert collect_sorted_rows(stratify(df, report)) == [total_row]
    assert collect_sorted_rows(stratify(df, report, skip_empty=True)) == []


def test_key_matching_total_label_remains_a_detail_row(spark):
    df = accounts(spark, {"account_status": "Grand Total"}, {"account_status": "Z"})
    result = stratify(df, reports.status_summary(Cohort()), mark_totals=True)
    assert collect_sorted_rows(detail_rows(result), "account_status") == [
        ("Grand Total",),
        ("Z",),
    ]
    assert collect_sorted_rows(total_rows(result), "row_no", "accounts") == [(3, 2)]


def test_limits_are_sorted_numerically_and_labelled_in_whole_dollars(spark):
    limits = [1e20, 2.0**62, 1e7, 1000.0, 500.75, 500.0, -0.5]
    df = accounts(spark, *({"od_limit": limit} for limit in limits))
    result = stratify(df, reports.od_limit(LETTER_CODES.personal))
    labels = [
        label for (label,) in collect_sorted_rows(result, "od_limit", order="row_no")
    ]
    assert labels == [
        "0",
        "500",
        "500",
        "1000",
        "10000000",
        str(2**62),
        str(10**20),
        "Grand Total",
    ]


def test_group_label_appears_only_on_first_row_of_group(spark):
    eligible = {"od_status": "ODP Account"}
    df = accounts(
        spark,
        {"reg_e_flag": "Y"},
        eligible | {"reg_e_flag": "Y"},
        eligible | {"reg_e_flag": "N"},
    )
    result = stratify(df, reports.reg_e_eligibility(LETTER_CODES.personal))
    assert collect_sorted_rows(
        result, "eligibility", "reg_e_flag", "pct_accounts", order="row_no"
    ) == [
        ("Eligible", "N", 33.33),
        ("", "Y", 33.33),
        ("Ineligible", "Y", 33.33),
        ("Grand Total", "", 100.0),
    ]


def test_missing_columns_skip_optional_measures_and_raise_if_required(spark):
    df = accounts(spark, {})
    report = reports.type_deposit_profile(LETTER_CODES.open)
    result = stratify(df.drop("deposit_amount"), report)
    assert result.columns[-3:] == ["pay_ratio", "avg_dep_count", "med_dep_count"]
    with pytest.raises(ColumnError, match="account_status, paid_items$"):
        stratify(df.drop("paid_items", "account_status", "deposit_count"), report)


def test_groups_by_expression_across_clients(spark):
    df = accounts(
        spark,
        {"open_date": date(2020, 2, 9), "spend": 1.5},
        {"open_date": date(2020, 2, 1), "spend": 4.5, "client_id": "0002"},
        {"open_date": date(2019, 12, 5), "spend": 2.0},
        {"open_date": date(2019, 12, 6), "spend": -9.0},
    )
    total_spend = Sum("spent", "spend")
    report = Stratification(
        Cohort().where("spend > 0", "spend"),
        [
            GroupKey(
                "month", "open_date", group=lambda column: f"trunc({column}, 'month')"
            )
        ],
        [
            Count("n", "acct_no"),
            total_spend,
            Share("share", total_spend),
            Median("middle", "spend"),
        ],
    )
    assert collect_sorted_rows(stratify(df, report, scope=[]), order="row_no") == [
        (1, "2019-12-01", 1, 2.0, 25.0, 2.0),
        (2, "2020-02-01", 2, 6.0, 75.0, 3.0),
        (3, "Grand Total", 3, 8.0, 100.0, 2.0),
    ]


@pytest.mark.parametrize("counts", [(1, 2, 4), (9000, 9001, 9002)])
@pytest.mark.parametrize("amounts", [(1.0, 2.0, 4.0), (900.0, 900.25, 900.5)])
def test_medians_are_exact_for_spread_and_clustered_values(spark, counts, amounts):
    deposits = [
        {"deposit_count": n, "deposit_amount": x} for n, x in zip(counts, amounts)
    ]
    result = stratify(
        accounts(spark, *deposits), reports.type_deposit_profile(LETTER_CODES.open)
    )
    assert (
        collect_sorted_rows(result, "med_dep_count", "med_dep_amount")
        == [(counts[1], amounts[1])] * 2
    )


def test_stratify_all_matches_separate_stratify_calls(spark, odd_dir):
    df = read_accounts(spark, odd_dir)
    report_specs = {
        "eligibility": reports.reg_e_eligibility(DIGIT_CODES.business),
        "medians": reports.deposit_medians(DIGIT_CODES.personal),
        "limits": reports.od_limit_detail(DIGIT_CODES.personal),
        "years": vintage.opt_in_by_year(DIGIT_CODES.open),
        "days": Stratification(
            Cohort(), [GroupKey("day", "open_date")], [Mean("mean", "spend")]
        ),
    }
    for name, result in stratify_all(df, report_specs).items():
        assert_same_rows(
            collect_sorted_rows(result),
            collect_sorted_rows(stratify(df, report_specs[name])),
        )


def test_overdraft_tables_scan_input_once(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = read_accounts(spark, odd_dir)
    results = stratify_all(
        df.mapInArrow(count_rows, df.schema), reports.overdraft_tables()
    )
    assert all(result.count() for result in results.values())
    assert rows_read.value == df.count()


def test_stratify_all_rejects_mixed_zero_fill_settings(spark):
    report_specs = {
        "a": reports.nsf_volume(LETTER_CODES.open),
        "b": reports.nsf_volume(DIGIT_CODES.open),
    }
    with pytest.raises(ValueError, match="zero_fill"):
        stratify_all(accounts(spark, {}), report_specs)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.none() | st.integers(-2, 60), min_size=5, max_size=60),
    st.integers(2, 7),
)
def test_detail_rows_sum_to_total_for_any_partitioning(
    spark, item_counts, num_partitions
):
    df = accounts(spark, *({"total_items": n} for n in [1, *item_counts]))
    measures = [
        reports.ACCOUNTS,
        reports.ITEMS,
        reports.pct_accounts(),
        reports.pct_items(),
    ]
    report = Stratification(Cohort(), [reports.NSF_BIN], measures)
    result = stratify(df.repartition(num_partitions), report)
    *details, total = collect_sorted_rows(
        result, *(measure.name for measure in measures), order="row_no"
    )
    binned_counts = [n for n in [1, *item_counts] if n is not None and n >= 0]
    assert total == (len(binned_counts), sum(binned_counts), 100.0, 100.0)
    assert tuple(map(sum, zip(*details))) == pytest.approx(total)


def test_opt_in_flag_is_inferred_unless_specified(spark):
    df = accounts(
        spark, *({"reg_e_flag": f, "open_date": date(2015, 1, 1)} for f in "NNNU")
    )
    for opt_in_flag, expected in [(None, ("N", 75.0)), ("Y", ("Y", 0.0))]:
        result = stratify(
            df, vintage.opt_in_by_year(LETTER_CODES.personal, opt_in_flag=opt_in_flag)
        )
        assert collect_sorted_rows(result, "opt_in_flag", "opt_in_pct") == [
            expected,
            expected,
        ]


def test_wide_vintage_matches_long_format(spark, data_dir):
    wide_rows = report_queries.reg_e_vintage_wide(spark, data_dir).collect()
    long_rows = [
        (*row[:3], *cell, *row[5:]) for row in wide_rows for cell in zip(*row[3:5])
    ]
    assert all(row.flags == sorted(row.flags) for row in wide_rows)
    assert_same_rows(
        long_rows, collect_sorted_rows(report_queries.reg_e_vintage(spark, data_dir))
    )


def test_pivot_includes_only_each_clients_own_flags(spark):
    base_row = {"open_date": date(2015, 1, 1)}
    rows = (
        {"client_id": f"{n % 200:04}", "reg_e_flag": f"{n:04}", **base_row}
        for n in range(1200)
    )
    result = stratify(
        accounts(spark, *rows), vintage.vintage_by_flag(LETTER_CODES.personal)
    )
    wide_rows = vintage.pivot_flags_to_arrays(result).collect()
    assert len(wide_rows) == 400 and all(
        row.flag_accounts == [1] * 6 for row in wide_rows
    )
    client_df = vintage.pivot_flags_to_columns(result.where("client_id = '0007'"))
    assert client_df.columns[3:-3] == [f"flag_{n:04}" for n in range(7, 1200, 200)]
    assert collect_sorted_rows(client_df)[0] == (
        "0007",
        1,
        "2015",
        *[1] * 6,
        6,
        "0007",
        16.7,
    )


def test_high_cardinality_key_uses_distributed_row_numbering(spark):
    df = spark.range(3_000_000).selectExpr(
        "'0001' AS client_id", "double(id DIV 3) AS od_limit"
    )
    count = Count("accounts", "od_limit")
    limit_key = GroupKey("od_limit", "od_limit", total_label=None)
    result = stratify(
        df, Stratification(Cohort(), [limit_key], [count, Share("pct", count)])
    )
    assert "Window" not in get_physical_plan(result)
    mismatched_df = result.where(
        "NOT (row_no - 1 <=> od_limit AND abs(pct - 1e-4) < 1e-12)"
    )
    assert collect_sorted_rows(mismatched_df) == [
        ("0001", 1_000_001, None, 3_000_000, 100.0)
    ]


def test_distributed_row_numbering_matches_window_numbering(
    spark, odd_dir, configure, monkeypatch
):
    df = read_accounts(spark, odd_dir)
    report_specs = reports.data_book_tables()
    window_rows = collect_sorted_rows(
        Book.of(stratify_all(df, report_specs), "client_id").cells()
    )
    monkeypatch.setattr("overstrata.operators.stratify.SMALL_INPUT_BYTES", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        collect_sorted_rows(
            Book.of(stratify_all(df, report_specs), "client_id").cells()
        ),
        window_rows,
    )
