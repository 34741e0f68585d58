"""Test header normalization and type coercion of raw values."""

from datetime import date

import pytest

from overstrata.schema import (
    ACCOUNT_COLUMNS,
    ColumnError,
    canonicalize,
    find_column,
    build_rename_map,
    require_columns,
)
from overstrata.sources.cleaning import clean_accounts


def make_string_dataframe(spark, record):
    return spark.createDataFrame([tuple(record.values())]).toDF(*record)


def test_known_headers_are_renamed_and_others_pass_through(spark):
    headers = [
        " Acct_Stat\t",
        "Business?",
        "# of Deposits",
        "deps_amt",
        "OD-Limit",
        "a.b",
    ]
    renamed_df = canonicalize(make_string_dataframe(spark, dict.fromkeys(headers, "")))
    canonical_columns = [
        "account_status",
        "business_flag",
        "deposit_count",
        "deposit_amount",
    ]
    assert renamed_df.columns == [*canonical_columns, "OD-Limit", "a.b"]


def test_canonical_columns_map_to_themselves():
    assert build_rename_map(ACCOUNT_COLUMNS) == {
        column: column for column in ACCOUNT_COLUMNS
    }


def test_header_collision_error_lists_both_headers():
    with pytest.raises(ColumnError, match=r"total_items \(Items, Total NSF\)"):
        build_rename_map(["AcctNo", "Items", "Total NSF"])


def test_find_column_prefers_first_matching_alias(spark):
    df = make_string_dataframe(spark, {"Items": "", "TOTAL_ITEMS": ""})
    assert find_column(df, ["total items", "items"]) == "TOTAL_ITEMS"
    assert find_column(df, ["swipes"]) is None


def test_require_columns_reports_all_missing_columns(spark):
    df = make_string_dataframe(spark, {"acct_no": ""})
    with pytest.raises(ColumnError, match="paid_items, total_items$"):
        require_columns(df, ["total_items", "acct_no", "paid_items"])


@pytest.mark.parametrize(("zero_fill", "missing"), [(True, 0), (False, None)])
def test_clean_accounts_coerces_types_and_is_idempotent(spark, zero_fill, missing):
    raw_record = {
        "Account No": "007",
        "Reg E": "N/A",
        "Date Opened": "3/7/2019 9:05",
        "Deps": "2.9\t\t14",
        "Items": "2\t14",
        "Monthly Deposits": "1,200",
        "Officer's note": "NA",
    }
    cleaned_df = clean_accounts(
        make_string_dataframe(spark, raw_record), zero_fill=zero_fill
    )
    assert cleaned_df.first().asDict() == {
        "acct_no": "007",
        "reg_e_flag": None,
        "open_date": date(2019, 3, 7),
        "deposit_count": 2,
        "total_items": missing,
        "deposit_amount": missing,
        "Officer's note": "NA",
        "year_opened": 2019,
    }
    assert (
        clean_accounts(cleaned_df, zero_fill=zero_fill).collect()
        == cleaned_df.collect()
    )


def test_custom_date_formats_are_parsed_only_when_specified(spark):
    raw_df = make_string_dataframe(spark, {"OpenDate": " 07.03.2019"})
    assert clean_accounts(raw_df).first().open_date is None
    assert clean_accounts(
        raw_df, date_formats=["dd.MM.yyyy"]
    ).first().open_date == date(2019, 3, 7)
