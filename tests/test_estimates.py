"""Tests for sketch-based estimates against exact results."""

from collections import defaultdict

import numpy as np
import pytest

from overstrata.analyses import estimates
from overstrata.cohorts import ANY_CODES
from overstrata.plans import portfolio
from overstrata.sources.tables import read_accounts, read_table
from tests.support import collect_sorted_rows


def assert_quantiles_within_tolerance(result, accounts_df, columns):
    values_by_group = defaultdict(list)
    for client_id, *values in accounts_df.select("client_id", *columns).collect():
        for column, value in zip(columns, values):
            for group in (client_id, "ALL") if value is not None else ():
                values_by_group[group, column].append(value)
    actual = {row[:3]: row[3:] for row in result.collect()}
    assert len(actual) == 3 * len(values_by_group)
    for group, values in values_by_group.items():
        values, size = np.array(values), len(values)
        quantile_rows = [actual[*group, percentile] for percentile in (50, 90, 99)]
        assert quantile_rows == sorted(quantile_rows)
        for probability, (value_count, estimate) in zip(
            (0.5, 0.9, 0.99), quantile_rows
        ):
            assert value_count == size and estimate in values
            assert (values < estimate).sum() <= (probability + 0.001) * size + 1
            assert (values > estimate).sum() <= (1 - probability + 0.001) * size + 1


def test_approx_deposit_quantiles_are_within_tolerance(spark, data_dir):
    open_accounts_df = read_accounts(spark, data_dir).where(ANY_CODES.open.condition)
    result = portfolio.approx_deposit_quantiles(spark, data_dir)
    assert_quantiles_within_tolerance(
        result, open_accounts_df, ["deposit_count", "deposit_amount", "avg_bal"]
    )


def test_quantiles_stay_within_tolerance_after_merging_many_large_sketches(spark):
    accounts_df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, '0001', '0002') AS client_id",
        "exp(hash(id) / 3e8) AS mixed",
        "id AS sorted",
    )
    columns = ["mixed", "sorted"]
    assert_quantiles_within_tolerance(
        estimates.approx_quantiles(accounts_df, columns), accounts_df, columns
    )


def test_approx_distinct_accounts_are_within_tolerance(spark, data_dir):
    keys_by_group = defaultdict(list)
    for table_name in ("deposit_accounts", "account_refreshes"):
        for row in (
            read_table(spark, data_dir, table_name)
            .where("acct_no IS NOT NULL")
            .collect()
        ):
            net_items = (row.paid_items or 0) + (row.returned_items or 0)
            band = ["0", "1–3", "4–6", "7–12", "13+"][
                sum(net_items > edge for edge in (0, 3, 6, 12))
            ]
            for group in (
                (c, b) for c in (row.client_id, "ALL") for b in (band, "ALL")
            ):
                keys_by_group[group].append((row.client_id, row.acct_no))
    actual = portfolio.approx_distinct_accounts(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        group: (len(keys), pytest.approx(len(set(keys)), rel=0.03))
        for group, keys in keys_by_group.items()
    }


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "string(id % 2) AS client_id",
        "string(id DIV 2) AS acct_no",
        "id % 5 AS paid_items",
        "0 AS returned_items",
    )
    columns = ["client_id", "od_frequency_band", "approx_accounts"]
    baseline = collect_sorted_rows(estimates.approx_distinct_accounts(df), *columns)
    duplicated_df = df.union(df).repartition(13)
    assert (
        collect_sorted_rows(estimates.approx_distinct_accounts(duplicated_df), *columns)
        == baseline
    )
    assert baseline[-1] == ("ALL", "ALL", pytest.approx(300_000, rel=0.03))
