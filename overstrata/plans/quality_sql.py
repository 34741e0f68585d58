"""DuckDB SQL for the profiling queries and data quality checks."""

from overstrata.plans.common_sql import VINTAGE_COHORT, round_half_even
from overstrata.plans.ingest_sql import NULL_MARKERS, NUMBER_PATTERN, cast_cell_sql
from overstrata.schema import ACCOUNT_COLUMNS, ACCOUNT_TYPES, STANDARD_ALIASES

EXTRACT_PREVIEW = """
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY row_id))::INT AS row_no,
    * EXCLUDE (client_id)
FROM deposit_accounts QUALIFY row_no <= 5"""

_RAW_CELLS = " UNION ALL ".join(
    f"""SELECT source_file, '{raw_column}' AS column_name, {position} AS position, {raw_column} AS cell
    FROM raw_accounts"""
    for position, raw_column in enumerate(STANDARD_ALIASES, 1)
)

TABLE_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN coalesce(cell, '') IN {NULL_MARKERS} THEN 'missing'
        WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN 'integer'
        WHEN regexp_full_match(cell, {NUMBER_PATTERN}) THEN 'decimal' ELSE 'text' END AS kind
    FROM ({_RAW_CELLS}))
SELECT source_file, column_name, position, count(*) AS row_count,
    count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'integer') AS integer_cells,
    count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CASE WHEN bool_or(kind = 'text') THEN 'string' WHEN bool_and(kind = 'integer') THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM cells GROUP BY ALL"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT client_id, '{column}' AS column_name, count(*) - count({column}) AS null_count,
        count(*) AS row_count FROM deposit_accounts GROUP BY client_id"""
    for column in ACCOUNT_COLUMNS
)

NULL_PROFILE = f"""
SELECT *, {round_half_even("null_count / row_count * 100", 1)} AS null_pct
FROM ({_NULL_COUNTS}) WHERE null_count > 0"""

KEY_METRICS = """
SELECT client_id, count(*) AS row_count, count(*) FILTER (total_items > 0) AS accounts_with_items,
    coalesce(sum(spend), 0) AS total_spend,
    count(*) FILTER (account_status = 'Open') AS active_accounts
FROM deposit_accounts GROUP BY client_id"""

CODE_DOMAINS = """
SELECT client_id, column_name,
    (row_number() OVER (PARTITION BY client_id, column_name ORDER BY code NULLS LAST))::INT
        AS position, code
FROM (
    SELECT client_id, 'account_status' AS column_name, account_status AS code FROM deposit_accounts
    UNION SELECT client_id, 'business_flag', business_flag FROM deposit_accounts
    UNION SELECT client_id, 'reg_e_flag', reg_e_flag FROM deposit_accounts
        WHERE reg_e_flag IS NOT NULL)"""

COHORT_DIAGNOSTICS = f"""
WITH unexplained AS (FROM deposit_accounts
    WHERE client_id NOT IN (SELECT client_id FROM deposit_accounts WHERE {VINTAGE_COHORT})),
counts AS (
    SELECT client_id, 'account_status' AS column_name, account_status AS code, count(*) AS row_count
    FROM unexplained GROUP BY ALL
    UNION ALL
    SELECT client_id, 'business_flag', business_flag, count(*) FROM unexplained GROUP BY ALL)
SELECT client_id, column_name, (row_number() OVER (PARTITION BY client_id, column_name
    ORDER BY row_count DESC, code NULLS LAST))::INT AS position, code, row_count
FROM counts QUALIFY column_name = 'business_flag' OR position <= 10"""

COERCION_LOSS_AUDIT = " UNION ALL ".join(
    f"""SELECT source_file, '{raw_column}' AS column_name, {raw_column} AS cell, count(*) AS row_count,
        min(row_id) AS first_row_id
    FROM raw_accounts WHERE {raw_column} NOT IN {NULL_MARKERS} AND ({cast_cell_sql(column, raw_column)}) IS NULL
    GROUP BY ALL"""
    for raw_column, column in STANDARD_ALIASES.items()
    if ACCOUNT_TYPES[column] != "string"
)

COUNT_RECONCILIATION = """
WITH repeated AS (SELECT client_id, acct_no, true AS repeats FROM deposit_accounts
    GROUP BY ALL HAVING count(*) > 1),
conflicting AS (SELECT client_id, acct_no, true AS conflicts
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM deposit_accounts)
    GROUP BY ALL HAVING count(*) > 1)
SELECT client_id, count(*) AS row_count, count(acct_no) AS numbered_rows,
    count(DISTINCT acct_no) AS distinct_accounts,
    count(DISTINCT acct_no) FILTER (repeats) AS repeated_accounts,
    count(DISTINCT acct_no) FILTER (conflicts) AS conflicting_accounts,
    count(*) - count(total_items + paid_items + returned_items) AS unchecked_rows,
    count(*) FILTER (paid_items + returned_items != total_items) AS mismatched_rows
FROM deposit_accounts LEFT JOIN repeated USING (client_id, acct_no)
    LEFT JOIN conflicting USING (client_id, acct_no)
GROUP BY client_id"""
