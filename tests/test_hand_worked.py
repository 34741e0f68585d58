"""Test findings, benchmarks and trends against hand-computed results for a small synthetic dataset.

Client 0001 is designed to produce ties in every ranking query. Client 0002 has no business
accounts, and client 0003 has no open accounts.
"""

from datetime import date

import pytest

from overstrata.cli import named_queries
from tests.odd_tables import write_tables
from tests.support import (
    make_account_rows,
    assert_same_rows,
    get_physical_plan,
    make_refresh,
    collect_sorted_rows,
)

APRIL, JUNE = date(2026, 4, 30), date(2026, 6, 30)
A, B, C = "0001", "0002", "0003"

_COLUMNS = (
    "client_id acct_no account_status business_flag total_items paid_items returned_items"
    " deposit_count swipes od_limit product_code"
).split()
_ACCOUNTS = [
    (A, "1", "0", "P", 0, 0, 0, 0, 10, 1000, "10"),
    (A, "2", "0", "P", 5, 5, 0, 0, 0, 500, "9"),
    (A, "2", "0", "P", 5, 5, 0, 0, 0, 500, "9"),
    (A, "3", "0", "P", 10, 0, 10, 11, 0, 500, "9"),
    (A, "4", "0", "P", 60, 30, None, 11, 40, 1000, "10"),
    (A, "5", "0", "P", 0, 0, 1, 11, 20, None, "X"),
    (A, "6", "0", "B", 0, 0, 0, 2, 0, None, None),
    (A, "7", "0", "B", 10, 5, 5, 2, 0, None, None),
    (A, "7", "0", "B", 10, 5, 5, 2, None, None, None),
    (A, None, "C", "P", 100, 25, 75, 0, 0, 0, "9"),
    (B, "1", "0", "P", 4, 2, 2, 1, 3, 0, None),
    (C, "1", "C", "P", 0, 0, 0, 0, 0, 0, "9"),
]
_REFRESHES = [
    make_refresh(1, month=4, total_items=50),
    # Same arrival timestamp as the first refresh; the higher refresh_id breaks the tie.
    make_refresh(1, month=4, total_items=4, paid_items=1) | {"refresh_id": 2},
    *[make_refresh(3, month=6, total_items=8, paid_items=8)] * 2,
    make_refresh(4, month=4, acct_no="002", total_items=4, paid_items=1),
    make_refresh(5, month=6, acct_no="002", total_items=-1, account_status="C"),
    make_refresh(6, month=4, client_id=C, account_status="C"),
]

EXPECTED = {
    "item_disposition": [
        (A, "0", 100, 50, 50, 50.0, 50.0),
        (A, "C", 100, 25, 75, 25.0, 75.0),
        (B, "0", 4, 2, 2, 50.0, 50.0),
        (C, "C", 0, 0, 0, 0.0, 100.0),
    ],
    "top_statuses_by_items": [
        (A, 1, "0", 100, 50.0, 1.0),
        (A, 2, "C", 100, 50.0, 1.0),
        (B, 1, "0", 4, 100.0, 1.0),
        (C, 1, "C", 0, None, None),
    ],
    "item_disproportion": [
        (A, 1, "P", 200 / 3, 80.0, 40 / 3, "MORE"),
        (A, 2, "B", 100 / 3, 20.0, -40 / 3, "FEWER"),
        (B, 1, "P", 100.0, 100.0, 0.0, None),
    ],
    "deposit_insights": [
        (A, "personal", 6, "0", 50.0, 50.0, 5.5),
        (A, "business", 3, "2", None, None, 2.0),
        (B, "personal", 1, "1", None, None, 1.0),
    ],
    "nsf_tail_shares": [
        (A, "personal", 2, 33.33, 1, 16.67),
        (A, "business", 1, 33.33, 0, 0.0),
        (B, "personal", None, None, 0, 0.0),
    ],
    "nsf_concentration": [(A, "49+, 1–6", 87.5), (B, "1–6", 100.0)],
    "zero_nsf_gap": [(A, 33.33, 33.33, 0.0, "fewer")],
    "pay_ratio_by_bin": [
        (A, "personal", "0", 2, 0.0, 0.5),
        (A, "personal", "1–6", 2, 1.0, 0.5),
        (A, "personal", "7–12", 1, 0.0, 0.5),
        (A, "personal", "49+", 1, 0.5, 0.5),
        (A, "business", "0", 1, 0.0, 0.5),
        (A, "business", "7–12", 2, 0.5, 0.5),
        (B, "personal", "1–6", 1, 0.5, 0.5),
    ],
    "pay_ratio_gap": [
        (A, 0.5, 0.5, 0.0, "worse"),
        (B, 0.5, 0.0, -0.5, "worse"),
        (C, 0.0, 0.0, 0.0, "worse"),
    ],
    "nsf_extremes": [(A, 5.5, 11.0, 15.0, 40.0), (B, None, None, None, None)],
    "od_limit_series": [
        (A, 1, 500.0, 11 / 3, 20),
        (A, 2, 1000.0, 5.5, 60),
        (B, 1, 0.0, 1.0, 4),
    ],
    "client_peer_benchmark": [
        (A, "any_od_rate", 7 / 9, 1.0, -2 / 9, 2),
        (B, "any_od_rate", 1.0, 7 / 9, 2 / 9, 1),
        (A, "frequent_user_rate", 4 / 9, 0.0, 4 / 9, 1),
        (B, "frequent_user_rate", 0.0, 4 / 9, -4 / 9, 2),
        (A, "pay_ratio", 0.5, 0.5, 0.0, 1),
        (B, "pay_ratio", 0.5, 0.5, 0.0, 1),
    ],
    "item_concentration_deciles": [
        (A, 2, 1, 100, 100, 100, 50.0, 50.0),
        (A, 3, 1, 60, 60, 60, 30.0, 80.0),
        (A, 5, 1, 10, 10, 10, 5.0, 85.0),
        (A, 6, 1, 10, 10, 10, 5.0, 90.0),
        (A, 8, 1, 10, 10, 10, 5.0, 95.0),
        (A, 9, 1, 5, 5, 5, 2.5, 97.5),
        (A, 10, 1, 5, 5, 5, 2.5, 100.0),
        (B, 10, 1, 4, 4, 4, 100.0, 100.0),
    ],
    "count_reconciliation": [
        (A, 10, 9, 7, 2, 1, 1, 1),
        (B, 1, 1, 1, 0, 0, 0, 0),
        (C, 1, 1, 1, 0, 0, 0, 0),
    ],
    "product_summary": [
        (A, 1, "9", 3, 1, 20, 10, 0.5),
        (A, 2, "10", 2, 1, 60, 30, 0.5),
        (A, 3, "X", 1, 0, 0, 0, None),
        (A, 4, "Grand Total", 6, 2, 80, 40, 0.5),
    ],
    "monthly_overdraft_trend": [
        (A, APRIL, 2, 8, 2, 0, 0.25, None, None, None),
        (A, JUNE, 1, 8, 8, 1, 1.0, APRIL, 0, 0.75),
    ],
    "nsf_bin_migration": [(A, "1–6", "7–12", 1, 50.0), (A, "1–6", "unbinned", 1, 50.0)],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("hand_worked")
    rows = make_account_rows(*(dict(zip(_COLUMNS, values)) for values in _ACCOUNTS))
    write_tables(
        tables_dir, {"deposit_accounts": rows, "account_refreshes": _REFRESHES}
    )
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_same_rows(
        collect_sorted_rows(named_queries()[name](spark, tables)), EXPECTED[name]
    )


def test_product_summary_preserves_order_with_distributed_row_numbering(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("overstrata.analyses.products.SMALL_INPUT_BYTES", 0)
    summary_df = named_queries()["product_summary"](spark, tables)
    assert "Window" not in get_physical_plan(summary_df)
    assert_same_rows(collect_sorted_rows(summary_df), EXPECTED["product_summary"])


def test_key_findings_are_rendered_as_sentences(spark, tables):
    findings_df = named_queries()["key_findings"](spark, tables).orderBy(
        "client_id", "line_no"
    )
    assert [(row.client_id, row.finding) for row in findings_df.collect()] == [
        (A, "Status 0 has 50.0% of all items."),
        (A, "Status C has 50.0% of all items."),
        (A, "Type P has 66.7% of open accounts but 80.0% of their items."),
        (A, "Type B has 33.3% of open accounts but 20.0% of their items."),
        (A, "Among 6 personal accounts, the commonest deposit count is 0."),
        (A, "Among 3 business accounts, the commonest deposit count is 2."),
        (A, "33.3% of personal accounts have no items, and 16.7% have 37 or more."),
        (A, "33.3% of business accounts have no items, and 0.0% have 37 or more."),
        (A, "The leading bins (49+, 1–6) hold 87.5% of personal items."),
        (A, "Per hundred, 0.0 fewer business than personal accounts have no items."),
        (A, "The bank pays 50.0% of personal items and 50.0% of business items."),
        (
            A,
            "Personal accounts average 5.5 deposits and 15 swipes without items,"
            " and 11.0 and 40 with 49 or more.",
        ),
        (B, "Status 0 has 100.0% of all items."),
        (B, "Among 1 personal accounts, the commonest deposit count is 1."),
        (B, "0.0% of personal accounts have no items, and 0.0% have 37 or more."),
        (B, "The leading bins (1–6) hold 100.0% of personal items."),
    ]
