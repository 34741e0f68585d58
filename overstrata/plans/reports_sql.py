"""Stratification reports in DuckDB SQL, built as GROUP BY aggregations plus a grand total row."""

from overstrata.plans.common_sql import (
    IS_BUSINESS_ANY_CODE,
    IS_OPEN_ANY_CODE,
    IS_PERSONAL_ANY_CODE,
    DEPOSIT_BAND,
    DEPOSIT_LABELS,
    IS_OPEN_DIGIT_CODE,
    SUM_TOTAL_ITEMS,
    IS_OPEN_LETTER_CODE,
    NET_ITEMS_OR_ZERO,
    NSF_BAND,
    NSF_LABELS,
    SUM_PAID_ITEMS,
    VINTAGE_COHORT,
    round_half_even,
    zero_fill_sql,
)

_AVERAGES = """avg(deposit_count) AS avg_dep_count, median(deposit_count::DOUBLE) AS med_dep_count,
    avg(deposit_amount) AS avg_dep_amount, median(deposit_amount) AS med_dep_amount,
    avg(od_limit) AS avg_od_limit, avg(swipes) AS avg_swipes"""


def _table(cohort: str, key: tuple[str, str], *columns: str) -> str:
    group, label = key
    return f"""
WITH cohort AS (SELECT *, {group} AS grp FROM {cohort}),
shown AS (
    SELECT client_id, grp, count(acct_no) AS accounts, {SUM_TOTAL_ITEMS} AS items, {SUM_PAID_ITEMS} AS paid, {_AVERAGES}
    FROM cohort WHERE grp IS NOT NULL GROUP BY client_id, grp),
sums AS (
    SELECT client_id, coalesce(sum(accounts), 0)::BIGINT AS all_accounts,
        coalesce(sum(items), 0)::BIGINT AS all_items, coalesce(sum(paid), 0)::BIGINT AS all_paid
    FROM (SELECT DISTINCT client_id FROM deposit_accounts) LEFT JOIN shown USING (client_id)
    GROUP BY client_id),
averages AS (SELECT client_id, {_AVERAGES} FROM cohort GROUP BY client_id),
table_rows AS (
    SELECT *, false AS is_total FROM shown
    UNION ALL BY NAME
    SELECT client_id, all_accounts AS accounts, all_items AS items, all_paid AS paid,
        averages.* EXCLUDE (client_id), true AS is_total
    FROM sums LEFT JOIN averages USING (client_id))
SELECT client_id, (row_number() OVER in_order)::INT AS row_no, {label}, {", ".join(columns)}
FROM table_rows JOIN sums USING (client_id)
WINDOW in_order AS (PARTITION BY client_id ORDER BY is_total, grp)"""


def _key(name: str, group: str, label: str = "grp") -> tuple[str, str]:
    return group, f"if(is_total, 'Grand Total', {label}) AS {name}"


def _share_column_sql(name: str, value: str) -> str:
    return f"if(is_total, 100, {value})::DOUBLE AS {name}"


def _round_columns_sql(*names: str) -> str:
    return ", ".join(f"{round_half_even(name, 2)} AS {name}" for name in names)


_FILLED = zero_fill_sql("deposit_accounts")
_LETTER_PERSONAL = f"{_FILLED} WHERE {IS_OPEN_LETTER_CODE} AND business_flag = 'P'"
_LETTER_BUSINESS = f"{_FILLED} WHERE {IS_OPEN_LETTER_CODE} AND business_flag = 'B'"
_DIGIT = f"deposit_accounts WHERE {IS_OPEN_DIGIT_CODE}"
_DIGIT_PERSONAL = f"{_DIGIT} AND {IS_PERSONAL_ANY_CODE}"
_DIGIT_BUSINESS = f"{_DIGIT} AND {IS_BUSINESS_ANY_CODE}"
_DIGIT_P = f"{_DIGIT} AND business_flag = 'P'"
_DIGIT_B = f"{_DIGIT} AND business_flag = 'B'"

_NSF_BIN = _key("nsf_bin", NSF_BAND, f"{NSF_LABELS}[grp]")
_DEPOSIT_BIN = _key("deposit_bin", DEPOSIT_BAND, f"{DEPOSIT_LABELS}[grp]")
_OD_STATUS = _key("od_status", "od_status")
_REG_E_FLAG = _key("reg_e_flag", "reg_e_flag")
_EXACT_LIMIT = ("od_limit", "grp AS od_limit")
_ELIGIBILITY = (
    "[if(od_status = 'ODP Account', 'Eligible', 'Ineligible'), reg_e_flag]",
    """CASE WHEN is_total THEN 'Grand Total' WHEN grp[1] = lag(grp[1]) OVER in_order THEN ''
        ELSE grp[1] END AS eligibility, if(is_total, '', grp[2]) AS reg_e_flag""",
)

_OF_ACCOUNTS = "accounts / nullif(all_accounts, 0) * 100"
_OF_ITEMS = "items / nullif(all_items, 0) * 100"
_PAID_OR_ZERO = "if(items > 0, paid / items, 0)"
_PCT_ACCOUNTS = _share_column_sql("pct_accounts", _OF_ACCOUNTS)
_PCT_ACCOUNTS_2 = _share_column_sql("pct_accounts", round_half_even(_OF_ACCOUNTS, 2))
_PCT_ITEMS = _share_column_sql("pct_items", _OF_ITEMS)
_PCT_ITEMS_2 = _share_column_sql("pct_items", round_half_even(_OF_ITEMS, 2))
_PCT_ITEMS_OR_ZERO = _share_column_sql(
    "pct_items", f"if(all_items > 0, {round_half_even(_OF_ITEMS, 2)}, 0)"
)
_PAY_RATIO = "paid / nullif(items, 0) AS pay_ratio"
_PAY_RATIO_2 = f"{round_half_even(_PAID_OR_ZERO, 2)} AS pay_ratio"
_PAY_RATIO_4 = f"{round_half_even(_PAID_OR_ZERO, 4)} AS pay_ratio"
_PAY_RATE = f"{round_half_even(f'{_PAID_OR_ZERO} * 100', 1)} AS pay_rate_pct"
_BEHAVIOR_2 = _round_columns_sql(
    "avg_dep_count", "avg_dep_amount", "avg_od_limit", "avg_swipes"
)

ACCOUNT_STATUS_SUMMARY = _table(
    _FILLED,
    _key("account_status", "account_status"),
    f"accounts, {_PCT_ACCOUNTS_2}, items, {_PCT_ITEMS_2}, paid, {_PAY_RATIO_2}",
)

ACCOUNT_TYPE_SUMMARY = _table(
    f"{_FILLED} WHERE {IS_OPEN_LETTER_CODE}",
    _key(
        "account_type",
        "business_flag",
        "CASE grp WHEN 'P' THEN 'Personal' WHEN 'B' THEN 'Business' ELSE grp END",
    ),
    f"accounts, items, paid, {_PCT_ACCOUNTS_2}, {_PCT_ITEMS_2}, {_PAY_RATIO_2}",
)

_DISTRIBUTION = f"accounts, avg_dep_amount, avg_dep_count, {_PCT_ACCOUNTS_2}"
PERSONAL_DEPOSIT_DISTRIBUTION = _table(_LETTER_PERSONAL, _DEPOSIT_BIN, _DISTRIBUTION)
BUSINESS_DEPOSIT_DISTRIBUTION = _table(_LETTER_BUSINESS, _DEPOSIT_BIN, _DISTRIBUTION)

_VOLUME = f"accounts, {_PCT_ACCOUNTS_2}, items, {_PCT_ITEMS_OR_ZERO}"
PERSONAL_NSF_VOLUME = _table(_LETTER_PERSONAL, _NSF_BIN, _VOLUME)
BUSINESS_NSF_VOLUME = _table(_LETTER_BUSINESS, _NSF_BIN, _VOLUME)

_SUMS = "accounts, items, paid"
_RATES = f"{_PCT_ACCOUNTS_2}, {_PCT_ITEMS_OR_ZERO}, {_PAY_RATE}"
PERSONAL_NSF_PAY_RATE = _table(_LETTER_PERSONAL, _NSF_BIN, _SUMS, _RATES)
BUSINESS_NSF_PAY_RATE = _table(_LETTER_BUSINESS, _NSF_BIN, _SUMS, _RATES)
PERSONAL_NSF_BEHAVIOR = _table(_LETTER_PERSONAL, _NSF_BIN, _SUMS, _BEHAVIOR_2, _RATES)
BUSINESS_NSF_BEHAVIOR = _table(_LETTER_BUSINESS, _NSF_BIN, _SUMS, _BEHAVIOR_2, _RATES)

_FILLED_BY_PROFILE = ", ".join(
    f"if(zero_fill IS FALSE, {name}, coalesce({name}, 0)) AS {name}"
    for name in ("total_items", "deposit_count", "deposit_amount", "od_limit", "swipes")
)
_OWN_PERSONAL = f"""(SELECT * REPLACE ({_FILLED_BY_PROFILE})
    FROM deposit_accounts LEFT JOIN bank_profiles USING (client_id))
    WHERE list_contains(coalesce(open_codes, ['O']), account_status)
        AND list_contains(coalesce(personal_codes, ['P']), business_flag)"""
PERSONAL_NSF_BEHAVIOR_BY_PROFILE = _table(
    _OWN_PERSONAL, _NSF_BIN, _SUMS, _BEHAVIOR_2, _RATES
)

_STANDING = f"{_SUMS}, {_PCT_ACCOUNTS_2}, {_PCT_ITEMS_OR_ZERO}, {_PAY_RATIO_4}"
PERSONAL_OD_STATUS = _table(_LETTER_PERSONAL, _OD_STATUS, _STANDING)
BUSINESS_OD_STATUS = _table(_LETTER_BUSINESS, _OD_STATUS, _STANDING)

REG_E_DISTRIBUTION = _table(_LETTER_PERSONAL, _REG_E_FLAG, "accounts", _PCT_ACCOUNTS_2)

PERSONAL_OD_LIMIT = _table(
    _LETTER_PERSONAL,
    _key("od_limit", "od_limit", "trunc(grp)::HUGEINT::VARCHAR"),
    f"{_VOLUME}, paid, {_PAY_RATIO_4}, avg_dep_count, avg_dep_amount, avg_swipes",
)

ACCOUNT_TYPE_DEPOSIT_PROFILE = _table(
    _DIGIT,
    _key(
        "business_flag",
        "[(business_flag IS NULL)::VARCHAR, coalesce(business_flag, 'Unknown')]",
        "grp[2]",
    ),
    "accounts",
    """if(is_total, if(all_accounts = 0, 0, 100), accounts / greatest(all_accounts, 1) * 100)
        AS pct_accounts""",
    "items",
    "if(is_total, if(all_items = 0, 0, 100), items / greatest(all_items, 1) * 100) AS pct_items",
    "paid",
    "if(items = 0, 0, paid / items) AS pay_ratio",
    "avg_dep_count, med_dep_count, avg_dep_amount, med_dep_amount",
)

_COUNTED = "AND deposit_count IS NOT NULL"
_MEDIANS = (
    "accounts",
    _PCT_ACCOUNTS_2,
    _round_columns_sql("avg_dep_count", "med_dep_count", "avg_dep_amount"),
)
PERSONAL_DEPOSIT_MEDIANS = _table(
    f"{_DIGIT_PERSONAL} {_COUNTED}", _DEPOSIT_BIN, *_MEDIANS
)
BUSINESS_DEPOSIT_MEDIANS = _table(
    f"{_DIGIT_BUSINESS} {_COUNTED}", _DEPOSIT_BIN, *_MEDIANS
)

_RATIOS = f"{_PCT_ACCOUNTS_2}, {_PCT_ITEMS_2}, {_PAY_RATIO_4}"
PERSONAL_NSF_PAY_RATIO = _table(_DIGIT_PERSONAL, _NSF_BIN, _SUMS, _RATIOS)
BUSINESS_NSF_PAY_RATIO = _table(_DIGIT_BUSINESS, _NSF_BIN, _SUMS, _RATIOS)
PERSONAL_NSF_METRICS = _table(
    f"{_DIGIT_PERSONAL} AND total_items IS NOT NULL",
    _NSF_BIN,
    _SUMS,
    _BEHAVIOR_2,
    _RATIOS,
)

_UNROUNDED = f"accounts, {_PCT_ACCOUNTS}, items, {_PCT_ITEMS}, paid, {_PAY_RATIO}"
PERSONAL_STAT_CODE = _table(_DIGIT_P, _OD_STATUS, _UNROUNDED)
BUSINESS_STAT_CODE = _table(_DIGIT_B, _OD_STATUS, _UNROUNDED)
REG_E_BEHAVIOR = _table(
    _DIGIT_P,
    _REG_E_FLAG,
    _UNROUNDED,
    "avg_dep_count, avg_dep_amount, avg_od_limit, avg_swipes",
)

PERSONAL_REG_E_ELIGIBILITY = _table(
    f"{_DIGIT_P} AND reg_e_flag IS NOT NULL", _ELIGIBILITY, "accounts", _PCT_ACCOUNTS_2
)
BUSINESS_REG_E_ELIGIBILITY = _table(
    f"{_DIGIT_B} AND reg_e_flag IS NOT NULL", _ELIGIBILITY, "accounts", _PCT_ACCOUNTS
)

_SHARES = f"{_PCT_ACCOUNTS}, {_PCT_ITEMS}, {_PAY_RATIO}"
_BY_LIMIT = f"{_SUMS}, avg_dep_count, avg_dep_amount, avg_swipes, {_SHARES}"
PERSONAL_OD_LIMIT_KNOWN = _table(
    f"{_DIGIT_P} AND od_limit IS NOT NULL", _EXACT_LIMIT, _BY_LIMIT
)
BUSINESS_OD_LIMIT_KNOWN = _table(
    f"{_DIGIT_B} AND od_limit IS NOT NULL", _EXACT_LIMIT, _BY_LIMIT
)
PERSONAL_OD_LIMIT_SUMMARY = _table(_DIGIT_P, _EXACT_LIMIT, _BY_LIMIT)

CUSTOM_BAND_STRATIFICATION = _table(
    f"deposit_accounts WHERE {IS_OPEN_ANY_CODE}",
    _key(
        "band",
        """CASE WHEN avg_bal > 100000 THEN NULL WHEN avg_bal > 10000 THEN 5
            WHEN avg_bal > 1000 THEN 4 WHEN avg_bal > 100 THEN 3 WHEN avg_bal > 0 THEN 2
            WHEN avg_bal > -1000 THEN 1 END""",
        "['overdrawn', 'low', 'modest', 'solid', 'high'][grp]",
    ),
    f"{_SUMS}, avg_swipes, {_SHARES}",
)


def _vintage_ctes(cohort: str) -> str:
    """Build the CTEs shared by the vintage reports.

    ``members`` has each account twice: once under its opening year and once under the grand total.
    ``chosen`` has each client's opt-in flag.
    """
    return f"""
WITH cohort AS (SELECT client_id, acct_no, reg_e_flag, year(open_date) AS y
    FROM deposit_accounts WHERE {cohort}),
members AS (
    SELECT *, CASE WHEN y < 2010 THEN '<2010' WHEN y > 2025 THEN '2025+' ELSE y::VARCHAR END
        AS year_opened FROM cohort
    UNION ALL SELECT * REPLACE (NULL AS y), 'Grand Total' FROM cohort),
chosen AS (SELECT client_id, if(bool_or(reg_e_flag = 'Y'), 'Y', min(reg_e_flag)) AS opt_in_flag
    FROM cohort GROUP BY client_id)"""


_YEAR_NO = "(row_number() OVER (PARTITION BY client_id ORDER BY min(y) NULLS LAST))::INT AS row_no"
_OPTED_IN = "count(acct_no) FILTER (reg_e_flag = opt_in_flag) / greatest(count(acct_no), 1) * 100"
_DATED = "open_date IS NOT NULL AND reg_e_flag IS NOT NULL"

REG_E_BY_YEAR_OPENED = f"""{_vintage_ctes(f"{IS_OPEN_LETTER_CODE} AND business_flag = 'P' AND {_DATED}")}
SELECT client_id, {_YEAR_NO}, year_opened,
    count(acct_no) FILTER (reg_e_flag = 'N') AS flag_n,
    count(acct_no) FILTER (reg_e_flag = 'Y') AS flag_y,
    count(acct_no) FILTER (reg_e_flag NOT IN ('N', 'Y')) AS flag_other,
    count(acct_no) AS accounts, opt_in_flag, {round_half_even(_OPTED_IN, 1)} AS opt_in_pct
FROM (FROM members UNION ALL BY NAME
    SELECT DISTINCT client_id, 'Grand Total' AS year_opened FROM deposit_accounts)
LEFT JOIN chosen USING (client_id)
GROUP BY client_id, year_opened, opt_in_flag"""

REG_E_VINTAGE = f"""{_vintage_ctes(VINTAGE_COHORT)},
years AS (
    SELECT client_id, {_YEAR_NO}, year_opened, count(acct_no) AS accounts, opt_in_flag,
        {round_half_even(_OPTED_IN, 1)} AS opt_in_pct
    FROM members JOIN chosen USING (client_id) GROUP BY client_id, year_opened, opt_in_flag),
cells AS (SELECT client_id, year_opened, reg_e_flag, count(acct_no) AS n FROM members GROUP BY ALL)
SELECT client_id, row_no, year_opened, reg_e_flag, coalesce(n, 0) AS flag_accounts, accounts,
    opt_in_flag, opt_in_pct
FROM years JOIN (SELECT DISTINCT client_id, reg_e_flag FROM cohort) USING (client_id)
LEFT JOIN cells USING (client_id, year_opened, reg_e_flag)"""

PRODUCT_SUMMARY = f"""
SELECT client_id, (row_number() OVER (PARTITION BY client_id
        ORDER BY code IS NULL, try_cast(code AS DOUBLE), code))::INT AS row_no,
    coalesce(code, 'Grand Total') AS product_code, * EXCLUDE (client_id, code),
    if(items > 0, paid / items, NULL) AS pay_ratio
FROM (
    SELECT client_id, product_code AS code, count(acct_no) AS accounts,
        count(*) FILTER ({NET_ITEMS_OR_ZERO} > 6) AS frequent_users, {SUM_TOTAL_ITEMS} AS items, {SUM_PAID_ITEMS} AS paid
    FROM deposit_accounts WHERE {IS_OPEN_ANY_CODE} AND product_code IS NOT NULL
    GROUP BY client_id, ROLLUP (product_code))"""
