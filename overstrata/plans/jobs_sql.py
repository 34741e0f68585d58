"""DuckDB SQL for the outputs of the end-to-end jobs, composed from the queries for each step."""

from types import ModuleType

from overstrata.plans import kpis_sql, reports_sql
from overstrata.plans.common_sql import SUM_TOTAL_ITEMS, shown
from overstrata.plans.ingest_sql import (
    CLEAN_ACCOUNTS_ZERO_FILL,
    EXTRACT_HEADER_MAPPING,
    READ_EXTRACT_CSV,
    cast_cell_sql,
)
from overstrata.schema import ACCOUNT_COLUMNS

_SLIDE_DATASETS = (
    "account_status_summary",
    "account_type_summary",
    *(
        f"{cohort}_{table}"
        for table in "deposit_distribution nsf_volume nsf_pay_rate nsf_behavior od_status".split()
        for cohort in ("personal", "business")
    ),
    "reg_e_distribution",
    "personal_od_limit",
    "reg_e_by_year_opened",
)


def _get_sql_by_name(module: ModuleType, *names: str) -> dict[str, str]:
    return {name: getattr(module, name.upper()) for name in names}


def _unpivot_sql(
    tables: dict[str, str], id_cols: str = "client_id, row_no, label"
) -> str:
    value_cols = (
        f"COLUMNS(lambda c: c NOT IN {(*id_cols.split(', '), 'opt_in_flag')})::DOUBLE"
    )
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, *
        FROM (SELECT {id_cols}, {value_cols} FROM ({sql}) t({id_cols}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({id_cols}))))"""
        for name, sql in tables.items()
    )


def _drop_payment_columns(sql: str) -> str:
    return f"SELECT * EXCLUDE (paid, pay_ratio) FROM ({sql})"


_SLIDE_CELLS = _unpivot_sql(_get_sql_by_name(reports_sql, *_SLIDE_DATASETS))

OVERDRAFT_REPORT_JOB = f"""
WITH deposit_accounts AS MATERIALIZED (
    SELECT source_file AS client_id, * FROM ({CLEAN_ACCOUNTS_ZERO_FILL}))
SELECT client_id AS source_file, dataset, row_no, label, measure, value FROM ({_SLIDE_CELLS})"""

_OPT_IN = "CASE reg_e_opt_in WHEN true THEN 'Y' WHEN false THEN 'N' END"
_REVISED_TABLES = {
    **_get_sql_by_name(reports_sql, "reg_e_distribution"),
    **_get_sql_by_name(kpis_sql, "od_frequency_distribution"),
}

REPORT_REVISION_JOB = f"""
SELECT *, false AS revised FROM ({OVERDRAFT_REPORT_JOB}) WHERE dataset != 'reg_e_distribution'
UNION ALL (
    WITH cleaned AS MATERIALIZED (
        SELECT source_file AS client_id, * FROM ({CLEAN_ACCOUNTS_ZERO_FILL})),
    choices AS (WITH deposit_accounts AS (FROM cleaned)
        SELECT row_id, {_OPT_IN} AS choice FROM ({kpis_sql.ACCOUNT_FEATURES})),
    deposit_accounts AS (
        SELECT * REPLACE (choice AS reg_e_flag) FROM cleaned JOIN choices USING (row_id))
    SELECT client_id, dataset, row_no, label, measure, value, true
    FROM ({_unpivot_sql(_REVISED_TABLES)}))"""

_VOLUME = "accounts pct_accounts items pct_items"
_SHARES = "pct_accounts pct_items"
_MEAN_COLUMNS = "avg_dep_count avg_dep_amount"
_BEHAVIOR_COLUMNS = f"{_MEAN_COLUMNS} avg_od_limit avg_swipes"
# Label column header and space-separated measure columns for each worksheet.
_SHEETS = [
    ("Account Status", f"{_VOLUME} paid pay_ratio"),
    ("Business Flag", f"accounts items paid {_SHARES} pay_ratio"),
    *2 * [("Deposit Bin", "accounts avg_dep_amount avg_dep_count pct_accounts")],
    *2 * [("NSF Bin", _VOLUME)],
    *2 * [("NSF Bin", f"accounts items paid {_SHARES} pay_rate_pct")],
    *2
    * [("NSF Bin", f"accounts items paid {_BEHAVIOR_COLUMNS} {_SHARES} pay_rate_pct")],
    *2 * [("OD Status", f"accounts items paid {_SHARES} pay_ratio")],
    ("Reg E Flag", "accounts pct_accounts"),
    ("OD Limit", f"{_VOLUME} paid pay_ratio {_MEAN_COLUMNS} avg_swipes"),
    ("Year Opened", "flag_n flag_y flag_other accounts opt_in_pct"),
]

WORKBOOK_DELIVERY_JOB = f"""
WITH figures AS MATERIALIZED (
    SELECT *, list_position({list(_SLIDE_DATASETS)}, dataset) AS sheet_no FROM ({OVERDRAFT_REPORT_JOB}))
SELECT DISTINCT source_file, sheet_no, row_no, 1 AS column_no,
    {[header for header, _ in _SHEETS]}[sheet_no] AS heading, label, NULL::DOUBLE AS value
FROM figures
UNION ALL
SELECT source_file, sheet_no, row_no,
    1 + list_position({[measures.split() for _, measures in _SHEETS]}[sheet_no], measure),
    CASE measure
        WHEN 'accounts' THEN if(sheet_no IN (3, 4), 'Accounts', '# of Accounts')
        WHEN 'pct_accounts' THEN '% of Accounts'
        WHEN 'items' THEN if(sheet_no <= 2, '# of Items', 'Total OD/NSF Items')
        WHEN 'pct_items' THEN if(sheet_no BETWEEN 5 AND 12, '% of Items Presented', '% of Items')
        WHEN 'paid' THEN if(sheet_no = 2, '# of Paid Items', '# of Items Paid')
        WHEN 'pay_ratio' THEN 'Pay Ratio' WHEN 'pay_rate_pct' THEN '% Pay Rate'
        WHEN 'avg_dep_count' THEN if(sheet_no IN (3, 4), 'Avg # Deposits', 'Avg # Dep/Month')
        WHEN 'avg_dep_amount' THEN if(sheet_no IN (3, 4), 'Avg $$ Deposits', 'Avg $$ Dep/Month')
        WHEN 'avg_od_limit' THEN 'Average of OD Limit' WHEN 'avg_swipes' THEN 'Average of Swipes'
        WHEN 'flag_n' THEN 'N' WHEN 'flag_y' THEN 'Y' WHEN 'flag_other' THEN 'Other'
        WHEN 'opt_in_pct' THEN 'Opt In %' END,
    NULL, value
FROM figures"""

DECK_TABLES_JOB = f"""
SELECT client_id, list_position({list(_SLIDE_DATASETS)}, dataset) AS slide_no, row_no, label, measure,
    coalesce(CASE
        WHEN measure IN ('accounts', 'items', 'paid', 'flag_n', 'flag_y', 'flag_other')
            THEN {shown("value::BIGINT", ",")}
        WHEN contains(measure, 'pct') THEN {shown("value", ".1f")} || '%'
        WHEN measure = 'pay_ratio' THEN {shown("value", ".2f")}
        WHEN measure IN ('avg_dep_amount', 'avg_od_limit')
            THEN '$' || if(abs(value) >= 100, {shown("value", ",.0f")}, {shown("value", ".2f")})
        ELSE {shown("value", ".1f")} END, '') AS cell
FROM ({_SLIDE_CELLS})"""

_TYPED_COLUMNS = ", ".join(
    f"{cast_cell_sql(column, f'cells.{column}')} AS {column}"
    for column in ACCOUNT_COLUMNS
)
_DELIVERED_ACCOUNTS_CTE = f"""deposit_accounts AS MATERIALIZED (
    SELECT file_id AS client_id, {_TYPED_COLUMNS} FROM ({READ_EXTRACT_CSV}) cells)"""

_SHARED_TABLES = {
    **_get_sql_by_name(
        reports_sql,
        "account_status_summary",
        "account_type_deposit_profile",
        "personal_deposit_medians",
        "business_deposit_medians",
        "personal_nsf_pay_ratio",
        "personal_nsf_metrics",
    ),
    "personal_nsf_volume": _drop_payment_columns(reports_sql.PERSONAL_NSF_PAY_RATIO),
}
_MASTER_TABLES = {
    **_SHARED_TABLES,
    "business_nsf_pay_ratio": reports_sql.BUSINESS_NSF_PAY_RATIO,
    "business_nsf_volume": _drop_payment_columns(reports_sql.BUSINESS_NSF_PAY_RATIO),
}
_DATA_BOOK_TABLES = {
    **_SHARED_TABLES,
    **_get_sql_by_name(
        reports_sql, "personal_stat_code", "reg_e_behavior", "reg_e_vintage"
    ),
    "personal_od_limit_known": reports_sql.PERSONAL_OD_LIMIT_SUMMARY,
}

ALIASED_MASTER_REPORT_JOB = f"""
WITH {_DELIVERED_ACCOUNTS_CTE},
headed AS (SELECT file_id, list(column_name) AS names FROM ({EXTRACT_HEADER_MAPPING}) GROUP BY ALL)
SELECT file_id, dataset, row_no, label, measure, value
FROM ({_unpivot_sql(_MASTER_TABLES)}) JOIN headed ON file_id = client_id
WHERE list_has_all(names, CASE
    WHEN dataset LIKE '%deposit_medians' THEN ['deposit_count', 'deposit_amount']
    WHEN measure LIKE '%dep_count' THEN ['deposit_count']
    WHEN measure LIKE '%dep_amount' THEN ['deposit_amount']
    WHEN measure = 'avg_od_limit' THEN ['od_limit']
    WHEN measure = 'avg_swipes' THEN ['swipes'] ELSE [] END)"""

_RISK_TABLES = {
    "portfolio_kpis": f"""SELECT client_id, 'All', * EXCLUDE (client_id)
        FROM ({kpis_sql.PORTFOLIO_KPIS})""",
    **_get_sql_by_name(
        kpis_sql, "segment_kpis", "frequency_band_kpis", "risk_flag_summary"
    ),
}

RISK_KPI_JOB = f"""
WITH {_DELIVERED_ACCOUNTS_CTE}
SELECT client_id AS file_id, dataset, label, measure, value
FROM ({_unpivot_sql(_RISK_TABLES, "client_id, label")})"""

_SUMMARY_ENTRIES = " UNION ALL ".join(
    f"""SELECT client_id, '{name}', count(row_no), arg_max(accounts, row_no),
        {"NULL" if "medians" in name or "vintage" in name else "arg_max(items, row_no)"}
    FROM (SELECT DISTINCT client_id FROM deposit_accounts) LEFT JOIN ({sql}) USING (client_id)
    GROUP BY client_id""" for name, sql in _DATA_BOOK_TABLES.items()
)

DATA_BOOK_EXPORT_JOB = f"""
SELECT client_id, 'raw_data' AS dataset, count(*) AS row_count, count(acct_no) AS accounts,
    {SUM_TOTAL_ITEMS} AS items
FROM deposit_accounts GROUP BY client_id
UNION ALL {_SUMMARY_ENTRIES}"""

ACCOUNT_ROWS_EXPORT = "SELECT * FROM deposit_accounts"

ACCOUNT_MASTER_UPSERT = f"""
SELECT client_id, {", ".join(ACCOUNT_COLUMNS)}, as_of, refresh_id
FROM (FROM deposit_accounts UNION ALL BY NAME FROM account_refreshes WHERE as_of IS NOT NULL)
WHERE acct_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, acct_no
    ORDER BY as_of DESC NULLS LAST, received_at DESC, refresh_id DESC, row_id DESC) = 1"""
