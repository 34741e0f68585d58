"""DuckDB reference queries for reading, validating and cleaning extracts."""

from overstrata.schema import ACCOUNT_COLUMNS, ACCOUNT_TYPES, STANDARD_ALIASES

NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"

_DATE_PATTERN = r"' *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?) *'"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def cast_cell_sql(column: str, cell: str) -> str:
    """Return SQL that casts a string cell to the account column's type, or null if invalid."""
    if column == "deposit_count":
        cell = f"split_part({cell}, chr(9), 1)"
    number_expr = f"if(regexp_full_match({cell}, {NUMBER_PATTERN}), try_cast({cell} AS DOUBLE), NULL)"
    integer_part_expr = rf"regexp_replace(trim({cell}), '^([+-]?)(\d*).*', '\10\2')"
    date_expr = (
        f"try_strptime(trim({cell}), ['%Y-%m-%d', '%m/%d/%Y', '%m/%d/%Y %H:%M'])::DATE"
    )
    return {
        "string": f"if({cell} IN {NULL_MARKERS}, NULL, {cell})",
        "double": f"if(isfinite({number_expr}), {number_expr}, NULL)",
        "bigint": f"""CASE
            WHEN {number_expr} IS NULL THEN NULL
            WHEN contains(lower({cell}), 'e')
                THEN try_cast(trunc(try_cast({cell} AS DECIMAL(38, 19))) AS BIGINT)
            ELSE try_cast({integer_part_expr} AS BIGINT) END""",
        "date": f"if(regexp_full_match({cell}, {_DATE_PATTERN}) AND year({date_expr}) > 0, {date_expr}, NULL)",
    }[ACCOUNT_TYPES[column]]


def _clean_accounts_sql(numeric_default: str) -> str:
    select_exprs = []
    for raw_column, column in STANDARD_ALIASES.items():
        default = (
            numeric_default if ACCOUNT_TYPES[column] in ("double", "bigint") else "NULL"
        )
        select_exprs.append(
            f"coalesce({cast_cell_sql(column, raw_column)}, {default}) AS {column}"
        )
    return f"""SELECT *, year(open_date)::INT AS year_opened
FROM (SELECT row_id, source_file, {", ".join(select_exprs)} FROM raw_accounts)"""


def _split_csv_line_sql(line: str) -> str:
    return f"""if(regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
        list_transform(regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)), NULL)"""


CLEAN_ACCOUNTS_ZERO_FILL = _clean_accounts_sql("0")
CLEAN_ACCOUNTS_KEEP_NULLS = _clean_accounts_sql("NULL")

_FILE_NAME = "string_split(source_file, '/')[-1]"
_CLIENT_ID = (
    rf"if(regexp_matches({_FILE_NAME}, '^\d{{4}}'), left({_FILE_NAME}, 4), '0000')"
)

REPORT_MANIFEST = f"""
WITH extracts AS (
    SELECT source_file, {_FILE_NAME} AS file_name, {_CLIENT_ID} AS client_id, count(*) AS row_count
    FROM raw_accounts GROUP BY source_file),
dated AS (SELECT extracts.*, coalesce(report_date, DATE '2026-04-20') AS d
    FROM extracts LEFT JOIN bank_profiles USING (client_id))
SELECT * EXCLUDE (d), format('{{:,}}', row_count) AS total_accounts,
    strftime(d, '%B %d, %Y') AS report_date, strftime(d, '%B %Y') AS title_month,
    upper(strftime(d, '%b %Y')) AS period, upper(strftime(d, '%b%y')) AS period_code
FROM dated"""

EXTRACT_HEADER_MAPPING = f"""
WITH first_lines AS (
    SELECT file_id, if(header_line[1] = chr(65279), header_line[2:], header_line) AS line
    FROM extract_files),
split AS (SELECT file_id, {_split_csv_line_sql("line")} AS fields FROM first_lines WHERE line != ''),
headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS header
    FROM split)
SELECT headers.*, column_name, coalesce(column_name, header) AS output_name,
    output_name != header AS renamed,
    count(column_name) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM headers LEFT JOIN header_aliases
    ON header_key = regexp_replace(lower(header), '^\\s+|\\s+$|[ _]', '', 'g')"""

_FILE_CTES = f"""
WITH mapping AS ({EXTRACT_HEADER_MAPPING}),
bound AS (
    SELECT file_id, source_file, count(position) AS width,
        list(column_name ORDER BY position) AS names,
        coalesce(string_agg(DISTINCT column_name, ', ' ORDER BY column_name) FILTER (collides), '')
            AS doubled_columns
    FROM extract_files LEFT JOIN mapping USING (file_id) GROUP BY file_id, source_file),
files AS (
    SELECT *, coalesce(array_to_string(list_filter(
        ['account_status', 'acct_no', 'business_flag', 'paid_items', 'total_items'],
        lambda name: NOT list_contains(names, name)), ', '), '') AS missing_columns,
        missing_columns = '' AND doubled_columns = '' AS accepted
    FROM bound),
lines AS (SELECT *, {_split_csv_line_sql("line")} AS fields FROM extract_lines)"""

EXTRACT_VALIDATION = f"""{_FILE_CTES}
SELECT file_id, accepted, missing_columns, doubled_columns,
    count(*) FILTER (line = '') AS empty_lines,
    count(*) FILTER (line != '' AND fields IS NULL) AS badly_quoted_lines,
    count(*) FILTER (line != '' AND len(fields) > width) AS long_lines,
    count(*) FILTER (line != '' AND len(fields) < width) AS short_lines,
    count(*) FILTER (line != '' AND len(fields) = width) AS complete_lines
FROM files LEFT JOIN lines USING (file_id) GROUP BY ALL"""

EXTRACT_QUARANTINE = f"""{_FILE_CTES}
SELECT file_id, line_no, source_file,
    CASE WHEN width IS NULL THEN 'unlisted_file' WHEN fields IS NULL THEN 'badly_quoted'
        WHEN line != '' AND len(fields) > width THEN 'long' END AS reason, line
FROM lines LEFT JOIN files USING (file_id) WHERE reason IS NOT NULL"""

_CELL_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in ACCOUNT_COLUMNS
)

READ_EXTRACT_CSV = f"""{_FILE_CTES}
SELECT file_id, line_no, source_file, {_CLIENT_ID} AS client_id, {_CELL_COLUMNS}
FROM files JOIN lines USING (file_id) WHERE accepted AND line != '' AND len(fields) <= width"""
