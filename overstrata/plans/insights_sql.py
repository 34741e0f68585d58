"""DuckDB reference queries for the insights, computed from account rows rather than summaries."""

from overstrata.plans.common_sql import (
    IS_BUSINESS_ANY_CODE,
    IS_PERSONAL_ANY_CODE,
    DEPOSIT_BAND,
    DEPOSIT_LABELS,
    IS_OPEN_DIGIT_CODE,
    SUM_TOTAL_ITEMS,
    NSF_BAND,
    NSF_LABELS,
    SUM_PAID_ITEMS,
    round_half_even,
    shown,
)

_COHORTS = f"""(SELECT *, if({IS_PERSONAL_ANY_CODE}, 'personal', 'business') AS cohort
    FROM deposit_accounts WHERE {IS_OPEN_DIGIT_CODE} AND ({IS_PERSONAL_ANY_CODE} OR {IS_BUSINESS_ANY_CODE}))"""
_BINNED = f"(SELECT *, {NSF_BAND} AS band FROM {_COHORTS} WHERE total_items >= 0)"
_PAY_RATIO = round_half_even(
    f"if({SUM_TOTAL_ITEMS} > 0, {SUM_PAID_ITEMS} / {SUM_TOTAL_ITEMS}, 0)", 4
)
_BY_STATUS = f"""(SELECT client_id, account_status, {SUM_TOTAL_ITEMS} AS items, {SUM_PAID_ITEMS} AS paid
    FROM deposit_accounts WHERE account_status IS NOT NULL GROUP BY ALL)"""
_ITEM_SHARE_PCT = round_half_even(
    "items / nullif(sum(items) OVER (PARTITION BY client_id), 0) * 100", 2
)


def _account_share(condition: str) -> str:
    return round_half_even(
        f"count(acct_no) FILTER ({condition}) / count(acct_no) * 100", 2
    )


ITEM_DISPOSITION = f"""
SELECT *, items - paid AS returned,
    {round_half_even("if(items > 0, paid / items * 100, 0)", 1)} AS pct_paid, 100 - pct_paid AS pct_returned
FROM {_BY_STATUS}"""

TOP_STATUSES_BY_ITEMS = f"""
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY pct_items DESC, account_status))::INT
        AS position,
    account_status, items, pct_items,
    pct_items / nullif(max(pct_items) OVER (PARTITION BY client_id), 0) AS relative_to_max
FROM (SELECT *, {_ITEM_SHARE_PCT} AS pct_items FROM {_BY_STATUS})
QUALIFY position <= 3"""

ITEM_DISPROPORTION = f"""
WITH types AS (SELECT client_id, business_flag AS flag, count(acct_no) AS accounts, {SUM_TOTAL_ITEMS} AS items
    FROM deposit_accounts WHERE {IS_OPEN_DIGIT_CODE} GROUP BY ALL),
shares AS (
    SELECT *, accounts / greatest(sum(accounts) OVER client, 1) * 100 AS pct_accounts,
        items / greatest(sum(items) OVER client, 1) * 100 AS pct_items
    FROM types WINDOW client AS (PARTITION BY client_id))
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY pct_accounts DESC, flag NULLS LAST))::INT
        AS position,
    coalesce(flag, 'Unknown') AS business_flag, pct_accounts, pct_items,
    pct_items - pct_accounts AS gap,
    CASE WHEN gap > 5 THEN 'MORE' WHEN gap < -5 THEN 'FEWER' END AS verdict
FROM shares"""

DEPOSIT_INSIGHTS = f"""
WITH bins AS (
    SELECT client_id, cohort, {DEPOSIT_BAND} AS band, count(acct_no) AS n,
        (sum(count(acct_no)) OVER (PARTITION BY client_id, cohort))::BIGINT AS accounts
    FROM {_COHORTS} WHERE deposit_count >= 0 GROUP BY client_id, cohort, band),
shares AS (SELECT *, {round_half_even("n / accounts * 100", 2)} AS pct FROM bins WHERE accounts > 0),
means AS (
    SELECT client_id, cohort, avg(deposit_count) AS avg_dep_count FROM {_COHORTS} GROUP BY ALL)
SELECT client_id, cohort, accounts,
    {DEPOSIT_LABELS}[first(band ORDER BY pct DESC, band)] AS top_bin,
    max(pct) FILTER (band = 1) AS pct_zero, max(pct) FILTER (band = 6) AS pct_high, avg_dep_count
FROM shares JOIN means USING (client_id, cohort) GROUP BY ALL"""

NSF_TAIL_SHARES = f"""
SELECT client_id, cohort,
    if(min(total_items) = 0, count(acct_no) FILTER (total_items = 0), NULL) AS zero_accounts,
    if(min(total_items) = 0, {_account_share("total_items = 0")}, NULL) AS zero_pct,
    count(acct_no) FILTER (total_items >= 37) AS heavy_accounts,
    {_account_share("band = 6")} + {_account_share("band = 7")} AS heavy_pct
FROM {_BINNED} GROUP BY client_id, cohort HAVING count(acct_no) > 0"""

NSF_CONCENTRATION = f"""
WITH bins AS (
    SELECT client_id, band, {SUM_TOTAL_ITEMS} AS items FROM {_BINNED} WHERE cohort = 'personal' GROUP BY ALL),
leaders AS (
    FROM (SELECT *, {_ITEM_SHARE_PCT} AS pct FROM bins) WHERE pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY pct DESC, band) <= 2)
SELECT client_id, string_agg({NSF_LABELS}[band], ', ' ORDER BY pct DESC, band) AS top_bins,
    sum(pct) AS top_pct
FROM leaders GROUP BY client_id"""

ZERO_NSF_GAP = f"""
WITH tails AS (FROM ({NSF_TAIL_SHARES}) WHERE zero_pct IS NOT NULL)
SELECT client_id, p.zero_pct AS personal_zero_pct, b.zero_pct AS business_zero_pct,
    abs(b.zero_pct - p.zero_pct) AS gap, if(b.zero_pct > p.zero_pct, 'more', 'fewer') AS verdict
FROM tails p JOIN tails b USING (client_id) WHERE p.cohort = 'personal' AND b.cohort = 'business'"""

_OVERALL_PAY_RATIO = (
    f"(SELECT client_id, cohort, {_PAY_RATIO} AS overall FROM {_BINNED} GROUP BY ALL)"
)

PAY_RATIO_BY_BIN = f"""
SELECT client_id, cohort, {NSF_LABELS}[band] AS nsf_bin, count(acct_no) AS accounts,
    {_PAY_RATIO} AS pay_ratio, overall AS overall_pay_ratio
FROM {_BINNED} JOIN {_OVERALL_PAY_RATIO} USING (client_id, cohort) GROUP BY ALL"""

PAY_RATIO_GAP = f"""
SELECT client_id, coalesce(max(overall) FILTER (cohort = 'personal'), 0) AS personal_pay_ratio,
    coalesce(max(overall) FILTER (cohort = 'business'), 0) AS business_pay_ratio,
    business_pay_ratio - personal_pay_ratio AS gap, if(gap > 0, 'better', 'worse') AS verdict
FROM (SELECT DISTINCT client_id FROM deposit_accounts) LEFT JOIN {_OVERALL_PAY_RATIO} USING (client_id)
GROUP BY client_id"""

NSF_EXTREMES = f"""
SELECT client_id,
    {round_half_even("avg(deposit_count) FILTER (total_items = 0)", 2)} AS zero_avg_dep_count,
    {round_half_even("avg(deposit_count) FILTER (total_items >= 49)", 2)} AS heavy_avg_dep_count,
    {round_half_even("avg(swipes) FILTER (total_items = 0)", 2)} AS zero_avg_swipes,
    {round_half_even("avg(swipes) FILTER (total_items >= 49)", 2)} AS heavy_avg_swipes
FROM {_BINNED} WHERE cohort = 'personal' GROUP BY client_id"""

OD_LIMIT_SERIES = f"""
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY od_limit))::INT AS position,
    od_limit, avg(deposit_count) AS avg_dep_count, {SUM_TOTAL_ITEMS} AS items
FROM deposit_accounts WHERE {IS_OPEN_DIGIT_CODE} AND business_flag = 'P' AND od_limit IS NOT NULL
GROUP BY client_id, od_limit"""

_COHORT_NO = "if(cohort = 'personal', 1, 2)"

KEY_FINDINGS = f"""
WITH sentences (client_id, topic_no, place, topic, finding) AS (
    SELECT client_id, 1, position, 'leading_statuses',
        'Status ' || account_status || ' has ' || {shown("pct_items", ".1f")} || '% of all items.'
    FROM ({TOP_STATUSES_BY_ITEMS})
    UNION ALL SELECT client_id, 2, position, 'disproportion',
        'Type ' || business_flag || ' has ' || {shown("pct_accounts", ".1f")}
        || '% of open accounts but ' || {shown("pct_items", ".1f")} || '% of their items.'
    FROM ({ITEM_DISPROPORTION}) WHERE abs(gap) > 5
    UNION ALL SELECT client_id, 3, {_COHORT_NO}, 'deposit_frequency',
        'Among ' || {shown("accounts", ",")} || ' ' || cohort
        || ' accounts, the commonest deposit count is ' || top_bin || '.'
    FROM ({DEPOSIT_INSIGHTS})
    UNION ALL SELECT client_id, 4, {_COHORT_NO}, 'tails',
        {shown("coalesce(zero_pct, 0)", ".1f")} || '% of ' || cohort
        || ' accounts have no items, and ' || {shown("heavy_pct", ".1f")} || '% have 37 or more.'
    FROM ({NSF_TAIL_SHARES})
    UNION ALL SELECT client_id, 5, 1, 'concentration', 'The leading bins (' || top_bins
        || ') hold ' || {shown("top_pct", ".1f")} || '% of personal items.'
    FROM ({NSF_CONCENTRATION})
    UNION ALL SELECT client_id, 6, 1, 'no_items_gap', 'Per hundred, ' || {shown("gap", ".1f")}
        || ' ' || verdict || ' business than personal accounts have no items.'
    FROM ({ZERO_NSF_GAP})
    UNION ALL SELECT client_id, 7, 1, 'pay_ratios',
        'The bank pays ' || {shown("personal_pay_ratio * 100", ".1f")} || '% of personal items and '
        || {shown("business_pay_ratio * 100", ".1f")} || '% of business items.'
    FROM ({PAY_RATIO_GAP}) WHERE client_id IN (SELECT client_id FROM {_COHORTS}
        WHERE total_items > 0 GROUP BY client_id HAVING count(DISTINCT cohort) = 2)
    UNION ALL SELECT client_id, 8, 1, 'extremes',
        'Personal accounts average ' || {shown("zero_avg_dep_count", ".1f")} || ' deposits and '
        || {shown("zero_avg_swipes", ".0f")} || ' swipes without items, and '
        || {shown("heavy_avg_dep_count", ".1f")} || ' and ' || {shown("heavy_avg_swipes", ".0f")}
        || ' with 49 or more.'
    FROM ({NSF_EXTREMES}))
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY topic_no, place))::INT AS line_no,
    topic, finding
FROM sentences WHERE finding IS NOT NULL"""
