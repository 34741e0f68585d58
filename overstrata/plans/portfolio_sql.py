"""DuckDB SQL for cross-client and monthly comparisons. Approximate queries have no exact SQL."""

from overstrata.plans.common_sql import (
    IS_OPEN_ANY_CODE,
    SUM_TOTAL_ITEMS,
    NET_ITEMS_OR_ZERO,
    NSF_BAND,
    NSF_LABELS,
    SUM_PAID_ITEMS,
    zero_fill_sql,
)

POOLED_NSF_BY_PROFILE = f"""
WITH open_accounts AS (
    SELECT * REPLACE (
        if(zero_fill IS FALSE, total_items, coalesce(total_items, 0)) AS total_items,
        if(zero_fill IS FALSE, deposit_amount, coalesce(deposit_amount, 0)) AS deposit_amount)
    FROM deposit_accounts LEFT JOIN bank_profiles USING (client_id)
    WHERE list_contains(coalesce(open_codes, ['O']), account_status)),
members AS (
    SELECT *, 'personal' AS cohort FROM open_accounts
    WHERE list_contains(coalesce(personal_codes, ['P']), business_flag)
    UNION ALL
    SELECT *, 'business' FROM open_accounts
    WHERE list_contains(coalesce(business_codes, ['B']), business_flag)),
bins AS (
    SELECT cohort, {NSF_LABELS}[{NSF_BAND}] AS nsf_bin, count(DISTINCT client_id) AS client_count,
        count(acct_no) AS accounts, {SUM_TOTAL_ITEMS} AS items, {SUM_PAID_ITEMS} AS paid,
        avg(deposit_amount) AS avg_dep_amount
    FROM members WHERE total_items >= 0 GROUP BY ALL)
SELECT *, accounts / nullif(sum(accounts) OVER (PARTITION BY cohort), 0) * 100 AS pct_accounts,
    paid / nullif(items, 0) AS pay_ratio
FROM bins"""

CLIENT_PEER_BENCHMARK = f"""
WITH members AS (SELECT *, {NET_ITEMS_OR_ZERO} AS net FROM deposit_accounts WHERE {IS_OPEN_ANY_CODE}),
sums AS (
    SELECT client_id, 'any_od_rate' AS measure, count(*) FILTER (net > 0) AS a, count(*) AS b
    FROM members GROUP BY ALL
    UNION ALL SELECT client_id, 'frequent_user_rate', count(*) FILTER (net > 6), count(*)
    FROM members GROUP BY ALL
    UNION ALL SELECT client_id, 'pay_ratio', {SUM_PAID_ITEMS}, {SUM_TOTAL_ITEMS} FROM members GROUP BY ALL),
rates AS (SELECT *, if(b > 0, a / b, NULL) AS rate FROM sums)
SELECT own.client_id, own.measure, own.rate AS value,
    if(sum(peer.b) > 0, sum(peer.a) / sum(peer.b), NULL) AS peer_value,
    own.rate - peer_value AS gap,
    if(own.rate IS NULL, NULL, 1 + count(*) FILTER (peer.rate > own.rate))::INT AS value_rank
FROM rates own LEFT JOIN rates peer
    ON peer.measure = own.measure AND peer.client_id != own.client_id
GROUP BY own.client_id, own.measure, own.rate"""

ITEM_CONCENTRATION_DECILES = f"""
WITH ranked AS (
    SELECT *, ceil(10 * row_number() OVER (PARTITION BY client_id ORDER BY total_items DESC)
        / count(*) OVER (PARTITION BY client_id))::INT AS decile
    FROM deposit_accounts WHERE total_items > 0),
deciles AS (
    SELECT client_id, decile, count(*) AS row_count, {SUM_TOTAL_ITEMS} AS items,
        min(total_items) AS min_items, max(total_items) AS max_items
    FROM ranked GROUP BY ALL)
SELECT *, items / sum(items) OVER client * 100 AS pct_items,
    sum(items) OVER (client ORDER BY decile) / sum(items) OVER client * 100 AS cumulative_pct_items
FROM deciles WINDOW client AS (PARTITION BY client_id)"""

MONTH_ENDS = f"""(
    FROM {zero_fill_sql("account_refreshes")} WHERE acct_no IS NOT NULL AND as_of IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, acct_no, as_of ORDER BY received_at DESC, refresh_id DESC) = 1)"""

MONTHLY_OVERDRAFT_TREND = f"""
WITH months AS (
    SELECT client_id, as_of, count(*) AS accounts, {SUM_TOTAL_ITEMS} AS items, {SUM_PAID_ITEMS} AS paid,
        count(*) FILTER ({NET_ITEMS_OR_ZERO} > 6) AS frequent_users,
        if(items > 0, paid / items, NULL) AS pay_ratio
    FROM {MONTH_ENDS} WHERE {IS_OPEN_ANY_CODE} GROUP BY client_id, as_of)
SELECT *, lag(as_of) OVER earlier AS previous_as_of,
    items - lag(items) OVER earlier AS items_change,
    pay_ratio - lag(pay_ratio) OVER earlier AS pay_ratio_change
FROM months WINDOW earlier AS (PARTITION BY client_id ORDER BY as_of)"""

NSF_BIN_MIGRATION = f"""
WITH binned AS (
    SELECT *, coalesce({NSF_LABELS}[{NSF_BAND}], 'unbinned') AS from_bin FROM {MONTH_ENDS}),
steps AS (
    SELECT *, lead(from_bin) OVER (PARTITION BY client_id, acct_no ORDER BY as_of) AS to_bin
    FROM binned)
SELECT client_id, from_bin, to_bin, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY client_id, from_bin) * 100 AS pct_of_from
FROM steps WHERE to_bin IS NOT NULL GROUP BY client_id, from_bin, to_bin"""
