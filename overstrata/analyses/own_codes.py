"""Client-specific cohort codes from ``bank_profiles``, as an alternative to one shared code set.

Call ``apply_client_profiles`` on the accounts, then define tables with the ``CLIENT_CODES`` cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from overstrata.cohorts import LETTER_CODES, Cohort, Profile
from overstrata.functions.sql import array_literal, literal, alias_exprs, quoted
from overstrata.operators.lookup import join_lookup
from overstrata.schema import NUMERIC_COLUMNS, PER_CLIENT

_PROFILE_SETTINGS = ("open_codes", "personal_codes", "business_codes", "zero_fill")


class _FlaggedCohorts:
    everyone = Cohort()
    open = everyone.where("is_open", "is_open")
    personal = open.where("is_personal", "is_personal")
    business = open.where("is_business", "is_business")


CLIENT_CODES = _FlaggedCohorts()


def profile_flags(default: Profile = LETTER_CODES) -> dict[str, str]:
    """Return SQL flag expressions that classify rows already joined to their client's profile.

    ``default`` is the fallback for a missing profile or setting. An empty code list matches nothing.
    """

    def matches_codes(column: str, setting: str) -> str:
        codes = f"coalesce({setting}, {array_literal(getattr(default, setting))})"
        return f"array_contains({codes}, {column}) IS TRUE"

    return {
        "is_open": matches_codes("account_status", "open_codes"),
        "is_personal": matches_codes("business_flag", "personal_codes"),
        "is_business": matches_codes("business_flag", "business_codes"),
        "is_zero_filled": f"coalesce(zero_fill, {literal(default.zero_fill)})",
    }


def apply_client_profiles(
    accounts: DataFrame, bank_profiles: DataFrame, default: Profile = LETTER_CODES
) -> DataFrame:
    """Add the ``profile_flags`` columns and zero-fill numeric nulls for clients that enable it."""
    flags = profile_flags(default)
    fill_value = f"IF({flags['is_zero_filled']}, 0, NULL)"
    column_exprs = {
        name: (
            f"coalesce({name}, {fill_value})"
            if name in NUMERIC_COLUMNS
            else quoted(name)
        )
        for name in accounts.columns
    }
    settings = bank_profiles.selectExpr(*PER_CLIENT, *_PROFILE_SETTINGS)
    return join_lookup(accounts, settings, PER_CLIENT, "left").selectExpr(
        *alias_exprs(column_exprs | flags)
    )
