"""Account cohort filters and the bank code profiles that define them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from overstrata.functions.sql import is_in, quoted


@dataclass(frozen=True)
class Cohort:
    """A filter on account rows. ``Cohort()`` matches every row, and each method adds a predicate.

    Attributes:
        conditions: SQL predicates that a row must all satisfy.
        columns: The input columns that the predicates are known to require.
        zero_fill: Whether numeric nulls are treated as 0 instead of being ignored.
    """

    conditions: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    zero_fill: bool = False

    @property
    def condition(self) -> str:
        """All conditions combined into a single SQL predicate."""
        return " AND ".join(f"({condition})" for condition in self.conditions) or "true"

    def where(self, condition: str, *columns: str) -> Cohort:
        """Return a cohort with an additional SQL predicate that references the given columns."""
        return replace(
            self,
            conditions=(*self.conditions, condition),
            columns=(*self.columns, *columns),
        )

    def coded(self, column: str, codes: Sequence[str]) -> Cohort:
        """Return a cohort filtered to rows where the column exactly matches one of the codes."""
        return self.where(is_in(quoted(column), codes), column)

    def with_known(self, column: str) -> Cohort:
        """Return a cohort filtered to rows where the column is not null."""
        return self.where(f"{quoted(column)} IS NOT NULL", column)


class CohortCodes(Protocol):
    """Interface for objects that provide the four cohorts used in table definitions."""

    everyone: Cohort
    open: Cohort
    personal: Cohort
    business: Cohort


@dataclass(frozen=True)
class Profile:
    """A core banking system's account codes and its handling of numeric nulls."""

    open_codes: Sequence[str]
    personal_codes: Sequence[str]
    business_codes: Sequence[str]
    zero_fill: bool = False

    @property
    def everyone(self) -> Cohort:
        """All accounts, regardless of status."""
        return Cohort(zero_fill=self.zero_fill)

    @property
    def open(self) -> Cohort:
        """Open accounts of any type."""
        return self.everyone.coded("account_status", self.open_codes)

    @property
    def personal(self) -> Cohort:
        """Open personal accounts."""
        return self.open.coded("business_flag", self.personal_codes)

    @property
    def business(self) -> Cohort:
        """Open business accounts."""
        return self.open.coded("business_flag", self.business_codes)


# Built-in code sets, each given as open statuses, personal flags and business flags.
# Note the difference between the letter O and the digit 0.
LETTER_CODES = Profile(("O",), ("P",), ("B",), zero_fill=True)
DIGIT_CODES = Profile(("0",), ("0", "P", "Personal"), ("1", "B", "Business"))
DIGIT_STATUS_CODES = Profile(("0",), ("P",), ("B",))
VINTAGE_CODES = Profile(("0", "Active", "Open"), ("P",), ("B",))
ANY_CODES = Profile(
    ("O", "0", "Open", "Active"), ("0", "P", "Personal"), ("1", "B", "Business")
)
