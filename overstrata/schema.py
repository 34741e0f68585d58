"""The canonical account schema and the mapping from extract headers to its columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ACCOUNT_TYPES = {
    "acct_no": "string",
    "account_status": "string",
    "business_flag": "string",
    "product_code": "string",
    "od_status": "string",
    "od_limit": "double",
    "reg_e_flag": "string",
    "open_date": "date",
    "avg_bal": "double",
    "total_items": "bigint",
    "paid_items": "bigint",
    "returned_items": "bigint",
    "deposit_count": "bigint",
    "deposit_amount": "double",
    "swipes": "bigint",
    "spend": "double",
    "segment": "string",
}
ACCOUNT_COLUMNS = tuple(ACCOUNT_TYPES)
NUMERIC_COLUMNS = tuple(
    c for c in ACCOUNT_COLUMNS if ACCOUNT_TYPES[c] in ("double", "bigint")
)

# The minimum set of columns needed to build any overdraft report.
REQUIRED_COLUMNS = (
    "acct_no",
    "account_status",
    "business_flag",
    "total_items",
    "paid_items",
)

# A scope is a set of grouping columns: results are computed separately for each distinct key.
PER_CLIENT = ("client_id",)
PER_EXTRACT = ("source_file",)
PER_FILE = ("file_id",)

# The 16 headers of a standard extract, mapped to their canonical column names.
STANDARD_HEADERS = {
    "AcctNo": "acct_no",
    "AccountStatus": "account_status",
    "BusinessFlag": "business_flag",
    "ProdCode": "product_code",
    "ODStatus": "od_status",
    "ODLimit": "od_limit",
    "RegEValue": "reg_e_flag",
    "OpenDate": "open_date",
    "AvgColBal": "avg_bal",
    "TOTALITEMS": "total_items",
    "PaidItems": "paid_items",
    "ReturnedItems": "returned_items",
    "DepositCount": "deposit_count",
    "DepositAmount": "deposit_amount",
    "swipes": "swipes",
    "spend": "spend",
}

# Header variants that banks use for each canonical column, as normalized by `header_key`.
HEADER_VARIANTS = {
    "acct_no": ("acctno", "accountnumber", "accountno"),
    "account_status": ("accountstatus", "acctstat", "opstatus"),
    "business_flag": ("businessflag", "business?", "business"),
    "product_code": ("prodcode", "productcode"),
    "od_status": ("odstatus", "statcode", "odcode"),
    "od_limit": ("odlimit", "overdraftlimit", "limitod"),
    "reg_e_flag": ("regevalue", "regeflag", "rege"),
    "open_date": ("opendate", "dateopen", "dateopened"),
    "avg_bal": (
        "avgcolbal",
        "avgbal",
        "avgcollectedbalance",
        "averagecollectedbalance",
    ),
    "total_items": ("totalitems", "items", "totalnsf"),
    "paid_items": (
        "paiditems",
        "itemspaid",
        "numberofitemspaid",
        "#ofitemspaid",
        "paid",
    ),
    "returned_items": ("returneditems",),
    "deposit_count": (
        "depositcount",
        "#ofdeposits",
        "numberofdeposits",
        "deps",
        "nbrdeplastmonth",
    ),
    "deposit_amount": (
        "depositamount",
        "depsamt",
        "monthlydeposits",
        "amountdeplastmonth",
        "amountdepositedinlastmonth",
    ),
    "swipes": ("swipes", "trancount"),
    "spend": ("spend", "transamt"),
    "segment": ("segment",),
}

HEADER_ALIASES = {
    key: column for column, keys in HEADER_VARIANTS.items() for key in keys
}
STANDARD_ALIASES = {
    header.lower(): column for header, column in STANDARD_HEADERS.items()
}


class ColumnError(ValueError):
    """Raised when an input's columns are invalid for the requested operation."""


def header_key(header: str) -> str:
    """Normalize a header for comparison: trim, lowercase, and remove spaces and underscores."""
    return "".join(char for char in header.strip().lower() if char not in " _")


def find_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the actual column name for the first matching candidate, or None if none match."""
    matches = (
        name
        for candidate in candidates
        for name in df.columns
        if header_key(name) == header_key(candidate)
    )
    return next(matches, None)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ColumnError listing all required columns that are missing from the DataFrame."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ColumnError(f"missing required columns: {', '.join(missing)}")


def build_rename_map(
    headers: Iterable[str], aliases: Mapping[str, str] = HEADER_ALIASES
) -> dict[str, str]:
    """Map known headers to canonical names. Raise a ColumnError if several map to one column."""
    headers_by_column = defaultdict(list)
    for header in headers:
        if column := aliases.get(header_key(header)):
            headers_by_column[column].append(header)
    duplicates = [
        f"{column} ({', '.join(names)})"
        for column, names in headers_by_column.items()
        if names[1:]
    ]
    if duplicates:
        raise ColumnError(f"columns given more than once: {'; '.join(duplicates)}")
    return {names[0]: column for column, names in headers_by_column.items()}


def canonicalize(
    df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Rename known headers to their canonical column names. Unknown columns pass through."""
    rename_map = build_rename_map(df.columns, aliases)
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))
