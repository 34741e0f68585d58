"""DuckDB SQL for the account features and KPI tables."""

from overstrata.plans.common_sql import FREQUENCY_LABEL, NET_ITEMS_OR_ZERO, shown

_SPACE = r"[\t-\r\x{85}\pZ]+"

_FEATURES = f"""(
    SELECT *,
        if(paid_items IS NULL AND returned_items IS NULL, NULL, {NET_ITEMS_OR_ZERO}) AS net_od_items,
        if(swipes > 0, net_od_items / swipes, NULL) AS od_usage_rate,
        if(net_od_items > 0, returned_items / net_od_items, NULL) AS return_ratio,
        (coalesce(avg_bal, 0) < 100 AND net_od_items > 0) IS TRUE AS low_bal_od,
        (net_od_items > 6) IS TRUE AS frequent_user,
        (return_ratio > 0.5) IS TRUE AS high_return_ratio,
        {FREQUENCY_LABEL} AS od_frequency_band,
        lower(regexp_replace(reg_e_flag, '^{_SPACE}|{_SPACE}$', '', 'g')) AS choice,
        CASE WHEN choice IN ('y', 'yes', 'opt-in', 'opt in') THEN true
            WHEN choice IN ('n', 'no', 'opt-out', 'opt out', 'default opt out') THEN false
        END AS reg_e_opt_in
    FROM deposit_accounts)"""

ACCOUNT_FEATURES = f"""
SELECT row_id, client_id, acct_no, net_od_items, od_usage_rate, return_ratio, low_bal_od,
    frequent_user, high_return_ratio, od_frequency_band, reg_e_opt_in
FROM {_FEATURES}"""

_KPIS = f"""count(DISTINCT acct_no) AS accounts, avg(reg_e_opt_in::INT) AS opt_in_rate,
    avg(swipes) AS avg_swipes, avg(spend) AS avg_spend,
    count(*) FILTER (net_od_items > 0) / count(*) AS any_od_rate,
    avg(net_od_items) AS avg_net_od_items, avg(frequent_user::INT) AS frequent_user_rate,
    avg(return_ratio) AS avg_return_ratio, avg(avg_bal) AS avg_bal, avg(od_limit) AS avg_od_limit
FROM {_FEATURES}"""

PORTFOLIO_KPIS = f"SELECT client_id, {_KPIS} GROUP BY ALL"
SEGMENT_KPIS = (
    f"SELECT client_id, segment, {_KPIS} WHERE segment IS NOT NULL GROUP BY ALL"
)
FREQUENCY_BAND_KPIS = f"SELECT client_id, od_frequency_band, {_KPIS} GROUP BY ALL"

RISK_FLAG_SUMMARY = " UNION ALL ".join(
    f"""SELECT client_id, '{flag}' AS flag, count(*) FILTER ({flag}) AS flagged,
        flagged / count(*) * 100 AS flagged_pct FROM {_FEATURES} GROUP BY client_id"""
    for flag in ("frequent_user", "high_return_ratio", "low_bal_od")
)

OD_FREQUENCY_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT client_id, {row_no} AS row_no, '{band}' AS od_frequency_band,
        count(*) FILTER ({FREQUENCY_LABEL} = '{band}') AS row_count
    FROM deposit_accounts GROUP BY client_id"""
    for row_no, band in enumerate(("0", "1–3", "4–6", "7–12", "13+"), 1)
)

PAID_VS_RETURNED = """
SELECT client_id, 'Paid' AS disposition, coalesce(sum(paid_items), 0)::BIGINT AS items
FROM deposit_accounts GROUP BY client_id
UNION ALL
SELECT client_id, 'Returned', coalesce(sum(returned_items), 0)::BIGINT
FROM deposit_accounts GROUP BY client_id"""

FREQUENT_USER_RATE = f"""
SELECT client_id, segment, count(*) AS row_count,
    count(*) FILTER ({NET_ITEMS_OR_ZERO} > 6) AS frequent_users,
    frequent_users / row_count AS frequent_user_rate
FROM deposit_accounts WHERE segment IS NOT NULL GROUP BY client_id, segment"""

DISPLAY_STYLES = f"""
WITH figures AS (
    SELECT client_id, count(acct_no)::DOUBLE AS accounts,
        count(*) FILTER (total_items > 0) / count(*) * 100 AS pct_with_items,
        if(sum(total_items) > 0, sum(paid_items) / sum(total_items), NULL) AS pay_rate,
        avg(deposit_amount) AS avg_dep_amount, avg(deposit_count) AS avg_dep_count,
        avg(swipes) AS avg_swipes
    FROM deposit_accounts GROUP BY client_id),
cells AS (
    SELECT *, unnest(['executive', 'screen', 'sheet', 'plain']) AS style
    FROM figures UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (client_id)))))
SELECT client_id, measure, style, coalesce(CASE
    WHEN measure = 'accounts' THEN {shown("v", ",.0f")}
    WHEN style = 'plain' THEN {shown("v", ",.2f")}
    WHEN measure = 'avg_swipes' THEN {shown("v", ",.0f")}
    WHEN measure = 'pct_with_items'
        THEN if(style = 'screen', {shown("v", ".2f")}, {shown("v", ".1f")}) || '%'
    WHEN measure = 'pay_rate'
        THEN {shown("if(style = 'executive' AND v > 1, v, v * 100)", ".0f")} || '%'
    WHEN measure = 'avg_dep_amount'
        THEN '$' || if(abs(v) >= 1000, {shown("v", ",.0f")}, {shown("v", ",.2f")})
    WHEN style = 'executive' THEN {shown("v", ".1f")}
    WHEN style = 'screen' THEN {shown("v", ".2f")}
    ELSE {shown("v", ",.2f")} END, '') AS cell
FROM cells"""
