"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from overstrata.plans import ingest, insights, kpis, portfolio, quality, reports
from tests.support import get_physical_plan, get_queries_with_sql

QUERIES = {
    name: query
    for module in (reports, kpis, insights, quality, ingest, portfolio)
    for name, (query, _) in get_queries_with_sql(module).items()
}
JIT_LIMIT_BYTES = 8000


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_report_pushes_down_cohort_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(reports.personal_nsf_volume(spark, sample_dir))
    assert "EqualTo(account_status,O), EqualTo(business_flag,P)" in plan
    assert [
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ] == [
        ["client_id", "acct_no", "account_status", "business_flag", "total_items"],
        ["client_id"],
    ]


@pytest.mark.parametrize(
    "name", ["account_status_summary", "zero_nsf_gap", "nsf_concentration"]
)
def test_aggregations_shuffle_twice_and_findings_add_no_shuffle(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "partial_" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(
    "name", ["clean_accounts_zero_fill", "read_extract_csv", "account_features"]
)
def test_row_level_transformations_do_not_shuffle(spark, sample_dir, name):
    assert " Exchange" not in get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["extract_preview", "monthly_overdraft_trend"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert re.search("WindowGroupLimit .*, Partial", plan[plan.rindex("Exchange") :])


@pytest.mark.parametrize(
    "name",
    [
        "clean_accounts_zero_fill",
        "table_profile",
        "coercion_loss_audit",
        "read_extract_csv",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, configure, capsys, odd_dir, name
):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, odd_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
