"""Overdraft table definitions. Pass one to ``stratify``, or a set to ``stratify_all``.

An *item* is a payment presented against insufficient funds (NSF), which the bank pays or returns.
The *pay ratio* is items paid divided by items presented.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from overstrata.analyses.vintage import opt_in_by_year, vintage_by_flag
from overstrata.cohorts import (
    DIGIT_CODES,
    DIGIT_STATUS_CODES,
    LETTER_CODES,
    VINTAGE_CODES,
    CohortCodes,
    Cohort,
)
from overstrata.functions.bands import DEPOSIT_BANDS, NSF_BANDS, Bands
from overstrata.functions.formats import integer_text
from overstrata.functions.numeric import DivisionGuard
from overstrata.functions.sql import is_in
from overstrata.functions.text import decode_labels
from overstrata.operators.declarations import GroupKey, Stratification
from overstrata.operators.measures import (
    Count,
    Mean,
    Measure,
    Median,
    Ratio,
    Share,
    Sum,
)

# Display labels for the account type codes, and the program statuses that allow overdrafts.
ACCOUNT_TYPE_LABELS = {"P": "Personal", "B": "Business"}
ELIGIBLE_STATUSES = ("ODP Account",)

NSF_BIN = GroupKey.banded("nsf_bin", "total_items", NSF_BANDS)
DEPOSIT_BIN = GroupKey.banded("deposit_bin", "deposit_count", DEPOSIT_BANDS)
OD_STATUS = GroupKey("od_status", "od_status")
REG_E_FLAG = GroupKey("reg_e_flag", "reg_e_flag")

ACCOUNTS = Count("accounts", "acct_no")
ITEMS = Sum("items", "total_items")
PAID = Sum("paid", "paid_items")

# Measures whose rounding and division-by-zero handling vary by table.
pct_accounts = partial(Share, "pct_accounts", ACCOUNTS)
pct_items = partial(Share, "pct_items", ITEMS)
pay_ratio = partial(Ratio, "pay_ratio", PAID, ITEMS)
pay_rate_pct = partial(Ratio, "pay_rate_pct", PAID, ITEMS, as_percent=True)
avg_dep_count = partial(Mean, "avg_dep_count", "deposit_count")
med_dep_count = partial(Median, "med_dep_count", "deposit_count")
avg_dep_amount = partial(Mean, "avg_dep_amount", "deposit_amount")
med_dep_amount = partial(Median, "med_dep_amount", "deposit_amount")
avg_od_limit = partial(Mean, "avg_od_limit", "od_limit")
avg_swipes = partial(Mean, "avg_swipes", "swipes")

_BEHAVIOR_MEANS = (avg_dep_count, avg_dep_amount, avg_od_limit, avg_swipes)
_OR_ZERO = DivisionGuard.ZERO_UNLESS_POSITIVE


def status_summary(cohort: Cohort) -> Stratification:
    """Accounts, items and pay ratio by account status."""
    return Stratification(
        cohort,
        [GroupKey("account_status", "account_status")],
        [ACCOUNTS, pct_accounts(2), ITEMS, pct_items(2), PAID, pay_ratio(2, _OR_ZERO)],
    )


def type_summary(cohort: Cohort) -> Stratification:
    """Accounts, items and pay ratio by account type: personal, business and other."""
    label = partial(decode_labels, labels=ACCOUNT_TYPE_LABELS)
    return Stratification(
        cohort,
        [GroupKey("account_type", "business_flag", label=label)],
        [ACCOUNTS, ITEMS, PAID, pct_accounts(2), pct_items(2), pay_ratio(2, _OR_ZERO)],
    )


def type_volume(cohort: Cohort) -> Stratification:
    """Unrounded shares and pay ratio by raw account type, with a row for null types."""
    return Stratification(
        cohort,
        [GroupKey("business_flag", "business_flag", null_label="Unknown")],
        [
            ACCOUNTS,
            pct_accounts(guard=DivisionGuard.AT_LEAST_ONE),
            ITEMS,
            pct_items(guard=DivisionGuard.AT_LEAST_ONE),
            PAID,
            pay_ratio(guard=DivisionGuard.ZERO_IF_ZERO),
        ],
    )


def type_deposit_profile(cohort: Cohort) -> Stratification:
    """``type_volume`` with mean and median deposits, if those columns exist."""
    base_table = type_volume(cohort)
    deposit_measures = (avg_dep_count, med_dep_count, avg_dep_amount, med_dep_amount)
    return replace(
        base_table,
        measures=[*base_table.measures, *(m(optional=True) for m in deposit_measures)],
    )


def deposit_distribution(cohort: Cohort) -> Stratification:
    """Accounts and mean deposits by monthly deposit count."""
    return Stratification(
        cohort,
        [DEPOSIT_BIN],
        [ACCOUNTS, avg_dep_amount(), avg_dep_count(), pct_accounts(2)],
    )


def deposit_medians(cohort: Cohort) -> Stratification:
    """Mean and median deposits by deposit count, excluding null counts."""
    return Stratification(
        cohort.with_known("deposit_count"),
        [DEPOSIT_BIN],
        [
            ACCOUNTS,
            pct_accounts(2),
            avg_dep_count(2),
            med_dep_count(2),
            avg_dep_amount(2),
        ],
    )


def nsf_volume(cohort: Cohort) -> Stratification:
    """Shares of accounts and items by the number of items presented."""
    return Stratification(
        cohort, [NSF_BIN], [ACCOUNTS, pct_accounts(2), ITEMS, pct_items(2, _OR_ZERO)]
    )


def nsf_pay_rate(cohort: Cohort, means: Sequence[Measure] = ()) -> Stratification:
    """Percentage of items paid, by the number of items presented."""
    shares = [pct_accounts(2), pct_items(2, _OR_ZERO), pay_rate_pct(1, _OR_ZERO)]
    return Stratification(cohort, [NSF_BIN], [ACCOUNTS, ITEMS, PAID, *means, *shares])


def nsf_behavior(cohort: Cohort) -> Stratification:
    """``nsf_pay_rate`` with mean deposits, overdraft limit and card swipes."""
    return nsf_pay_rate(cohort, [mean(2) for mean in _BEHAVIOR_MEANS])


def nsf_pay_ratio(cohort: Cohort, means: Sequence[Measure] = ()) -> Stratification:
    """Fraction of items paid, by the number of items presented, excluding null item counts."""
    shares = [pct_accounts(2), pct_items(2), pay_ratio(4, _OR_ZERO)]
    return Stratification(
        cohort.with_known("total_items"),
        [NSF_BIN],
        [ACCOUNTS, ITEMS, PAID, *means, *shares],
    )


def known_nsf_volume(cohort: Cohort) -> Stratification:
    """``nsf_pay_ratio`` without the ``paid`` and ``pay_ratio`` columns."""
    return nsf_pay_ratio(cohort).without("paid", "pay_ratio")


def nsf_metrics(cohort: Cohort) -> Stratification:
    """``nsf_pay_ratio`` with mean deposits, overdraft limit and swipes, if those columns exist."""
    return nsf_pay_ratio(cohort, [mean(2, optional=True) for mean in _BEHAVIOR_MEANS])


def od_status(cohort: Cohort) -> Stratification:
    """Accounts, items and pay ratio by overdraft program status."""
    return Stratification(
        cohort,
        [OD_STATUS],
        [
            ACCOUNTS,
            ITEMS,
            PAID,
            pct_accounts(2),
            pct_items(2, _OR_ZERO),
            pay_ratio(4, _OR_ZERO),
        ],
    )


def stat_code(cohort: Cohort) -> Stratification:
    """Unrounded ``od_status`` measures, with null for a zero denominator."""
    return Stratification(
        cohort,
        [OD_STATUS],
        [ACCOUNTS, pct_accounts(), ITEMS, pct_items(), PAID, pay_ratio()],
    )


def od_limit(cohort: Cohort) -> Stratification:
    """Items, pay ratio, deposits and swipes by exact overdraft limit, labelled in whole dollars."""
    volume_measures = [ACCOUNTS, pct_accounts(2), ITEMS, pct_items(2, _OR_ZERO)]
    return Stratification(
        cohort,
        [GroupKey("od_limit", "od_limit", label=integer_text)],
        [
            *volume_measures,
            PAID,
            pay_ratio(4, _OR_ZERO),
            avg_dep_count(),
            avg_dep_amount(),
            avg_swipes(),
        ],
    )


def od_limit_detail(cohort: Cohort) -> Stratification:
    """Unrounded measures by exact overdraft limit. The total row has a null limit.

    Accounts with a null limit contribute only to the total row's means. Use
    ``cohort.with_known("od_limit")`` to exclude them entirely.
    """
    means = [avg_dep_count(), avg_dep_amount(), avg_swipes()]
    return Stratification(
        cohort,
        [GroupKey("od_limit", "od_limit", total_label=None)],
        [ACCOUNTS, ITEMS, PAID, *means, pct_accounts(), pct_items(), pay_ratio()],
    )


def reg_e_distribution(cohort: Cohort) -> Stratification:
    """Accounts by raw Reg E flag value."""
    return Stratification(cohort, [REG_E_FLAG], [ACCOUNTS, pct_accounts(2)])


def reg_e_behavior(cohort: Cohort) -> Stratification:
    """Items, pay ratio, deposits, overdraft limit and card swipes by Reg E flag."""
    volume_measures = [ACCOUNTS, pct_accounts(), ITEMS, pct_items(), PAID, pay_ratio()]
    return Stratification(
        cohort, [REG_E_FLAG], [*volume_measures, *(mean() for mean in _BEHAVIOR_MEANS)]
    )


def reg_e_eligibility(
    cohort: Cohort,
    digits: int | None = 2,
    eligible_statuses: Sequence[str] = ELIGIBLE_STATUSES,
) -> Stratification:
    """Accounts by overdraft eligibility (Eligible or Ineligible) and Reg E flag."""
    eligibility_key = GroupKey(
        "eligibility",
        "od_status",
        group=lambda status: f"IF({is_in(status, eligible_statuses)}, 'Eligible', 'Ineligible')",
        blank_repeats=True,
    )
    return Stratification(
        cohort.with_known("reg_e_flag"),
        [eligibility_key, replace(REG_E_FLAG, total_label="")],
        [ACCOUNTS, pct_accounts(digits)],
    )


def custom_bands(
    cohort: Cohort,
    column: str,
    edges: Sequence[float],
    labels: Sequence[str],
    measures: Sequence[Measure],
) -> Stratification:
    """Custom measures for a cohort, grouped by right-closed bands of a numeric column."""
    return Stratification(
        cohort, [GroupKey.banded("band", column, Bands(edges, labels))], measures
    )


def overdraft_tables(codes: CohortCodes = LETTER_CODES) -> dict[str, Stratification]:
    """Return the fifteen overdraft report tables in presentation order."""
    return {
        "account_status_summary": status_summary(codes.everyone),
        "account_type_summary": type_summary(codes.open),
        "personal_deposit_distribution": deposit_distribution(codes.personal),
        "business_deposit_distribution": deposit_distribution(codes.business),
        "personal_nsf_volume": nsf_volume(codes.personal),
        "business_nsf_volume": nsf_volume(codes.business),
        "personal_nsf_pay_rate": nsf_pay_rate(codes.personal),
        "business_nsf_pay_rate": nsf_pay_rate(codes.business),
        "personal_nsf_behavior": nsf_behavior(codes.personal),
        "business_nsf_behavior": nsf_behavior(codes.business),
        "personal_od_status": od_status(codes.personal),
        "business_od_status": od_status(codes.business),
        "reg_e_distribution": reg_e_distribution(codes.personal),
        "personal_od_limit": od_limit(codes.personal),
        "reg_e_by_year_opened": opt_in_by_year(codes.personal),
    }


def master_tables(codes: CohortCodes = DIGIT_CODES) -> dict[str, Stratification]:
    """Return the nine master report tables. Numeric nulls are not zero-filled by default."""
    return {
        "account_status_summary": status_summary(codes.everyone),
        "account_type_deposit_profile": type_deposit_profile(codes.open),
        "personal_deposit_medians": deposit_medians(codes.personal),
        "business_deposit_medians": deposit_medians(codes.business),
        "personal_nsf_volume": known_nsf_volume(codes.personal),
        "business_nsf_volume": known_nsf_volume(codes.business),
        "personal_nsf_pay_ratio": nsf_pay_ratio(codes.personal),
        "business_nsf_pay_ratio": nsf_pay_ratio(codes.business),
        "personal_nsf_metrics": nsf_metrics(codes.personal),
    }


def data_book_tables(codes: CohortCodes | None = None) -> dict[str, Stratification]:
    """Return the eleven data book summaries. ``codes`` overrides the default for all of them."""
    general_codes = codes or DIGIT_CODES
    program_codes = codes or DIGIT_STATUS_CODES
    vintage_codes = codes or VINTAGE_CODES
    return {
        "account_status_summary": status_summary(general_codes.everyone),
        "account_type_deposit_profile": type_deposit_profile(general_codes.open),
        "personal_deposit_medians": deposit_medians(general_codes.personal),
        "business_deposit_medians": deposit_medians(general_codes.business),
        "personal_nsf_volume": known_nsf_volume(general_codes.personal),
        "personal_nsf_pay_ratio": nsf_pay_ratio(general_codes.personal),
        "personal_nsf_metrics": nsf_metrics(general_codes.personal),
        "personal_stat_code": stat_code(program_codes.personal),
        "reg_e_behavior": reg_e_behavior(program_codes.personal),
        "reg_e_vintage": vintage_by_flag(vintage_codes.personal),
        "personal_od_limit_known": od_limit_detail(program_codes.personal),
    }
