"""DuckDB SQL fragments shared by the reference queries."""

IS_OPEN_LETTER_CODE = "account_status = 'O'"
IS_OPEN_DIGIT_CODE = "account_status = '0'"
IS_OPEN_ANY_CODE = "account_status IN ('O', '0', 'Open', 'Active')"
IS_PERSONAL_ANY_CODE = "business_flag IN ('0', 'P', 'Personal')"
IS_BUSINESS_ANY_CODE = "business_flag IN ('1', 'B', 'Business')"
VINTAGE_COHORT = """account_status IN ('0', 'Active', 'Open') AND business_flag = 'P'
    AND open_date IS NOT NULL AND reg_e_flag IS NOT NULL"""

NSF_BAND = """CASE WHEN total_items = 0 THEN 1 WHEN total_items BETWEEN 1 AND 6 THEN 2
    WHEN total_items BETWEEN 7 AND 12 THEN 3 WHEN total_items BETWEEN 13 AND 24 THEN 4
    WHEN total_items BETWEEN 25 AND 36 THEN 5 WHEN total_items BETWEEN 37 AND 48 THEN 6
    WHEN total_items >= 49 THEN 7 END"""
NSF_LABELS = "['0', '1–6', '7–12', '13–24', '25–36', '37–48', '49+']"

DEPOSIT_BAND = """CASE WHEN deposit_count BETWEEN 0 AND 2 THEN deposit_count + 1
    WHEN deposit_count BETWEEN 3 AND 5 THEN 4 WHEN deposit_count BETWEEN 6 AND 10 THEN 5
    WHEN deposit_count > 10 THEN 6 END"""
DEPOSIT_LABELS = "['0', '1', '2', '3–5', '6–10', '10+']"

NET_ITEMS_OR_ZERO = "(coalesce(paid_items, 0) + coalesce(returned_items, 0))"
FREQUENCY_LABEL = f"""CASE WHEN {NET_ITEMS_OR_ZERO} >= 13 THEN '13+' WHEN {NET_ITEMS_OR_ZERO} >= 7 THEN '7–12'
    WHEN {NET_ITEMS_OR_ZERO} >= 4 THEN '4–6' WHEN {NET_ITEMS_OR_ZERO} >= 1 THEN '1–3' ELSE '0' END"""

SUM_TOTAL_ITEMS = "coalesce(sum(total_items), 0)::BIGINT"
SUM_PAID_ITEMS = "coalesce(sum(paid_items), 0)::BIGINT"


def round_half_even(expr: str, digits: int) -> str:
    """Return SQL that scales by ``10**digits``, rounds half to even and scales back."""
    return f"(round_even(({expr})::DOUBLE * {10**digits}, 0) / {10**digits})"


def zero_fill_sql(table: str) -> str:
    """Return a subquery that fills nulls with 0 in the numeric account columns used by reports."""
    numeric_cols = "od_limit total_items paid_items returned_items deposit_count deposit_amount swipes"
    fill_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in numeric_cols.split()
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {table})"


def shown(expr: str, format_spec: str) -> str:
    """Return SQL that applies a Python format spec and strips the sign from negative zero."""
    return rf"regexp_replace(format('{{:{format_spec}}}', {expr}), '^-([0.]+)$', '\1')"
