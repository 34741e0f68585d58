"""Measures: the aggregate columns of a stratification.

A measure defines SQL for each phase of ``stratify``: partial aggregation over account rows, merging
the partials into a table row, and computing the output value. Identical partials are shared.

On the total row, counts and sums cover only the displayed rows, while means and medians cover the
whole cohort, including accounts that belong to no displayed group.
"""

from __future__ import annotations

from dataclasses import dataclass

from overstrata.functions.numeric import DivisionGuard, percent, ratio, round_even
from overstrata.functions.sql import quoted

# Flag columns marking whether a partial aggregate belongs to a displayed row and to the cohort.
IN_ROW = "_in_row"
IN_COHORT = "_in_cohort"


@dataclass(frozen=True)
class Measure:
    """Base class for an aggregate output column."""

    name: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns this measure reads."""
        return ()

    def is_wanted(self, available: set[str]) -> bool:
        """Return whether to include this measure, given the available input columns."""
        return True

    def partials(self) -> dict[str, str]:
        """Return named, additive partial aggregates over account rows."""
        return {}

    def merged(self) -> dict[str, str]:
        """Return named aggregates that merge the partials of one table row."""
        return {}

    def table_totals(self) -> dict[str, str]:
        """Return named table-level aggregates, which are available to every row."""
        return {}

    def value(self) -> str:
        """Return the SQL for the output value, using the merged aggregates and table totals."""
        raise NotImplementedError


@dataclass(frozen=True)
class Statistic(Measure):
    """A measure of one input column."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def slot(self) -> str:
        """The intermediate column name, shared by statistics of the same type and input column."""
        return f"_{type(self).__name__.lower()}_{self.column}"

    def value(self) -> str:
        return quoted(self.slot)


@dataclass(frozen=True)
class Sum(Statistic):
    """The sum of a column, or 0 if it has no non-null values."""

    def partials(self) -> dict[str, str]:
        return {self.slot: f"sum({quoted(self.column)})"}

    def merged(self) -> dict[str, str]:
        return {
            self.slot: f"coalesce(sum({quoted(self.slot)}) FILTER (WHERE {IN_ROW}), 0)"
        }


@dataclass(frozen=True)
class Count(Sum):
    """The number of non-null values in a column, including duplicates."""

    def partials(self) -> dict[str, str]:
        return {self.slot: f"count({quoted(self.column)})"}


@dataclass(frozen=True)
class Average(Statistic):
    """Base class for means and medians, which are null if there are no non-null values.

    If ``optional`` is set, a missing input column omits the measure instead of raising an error.
    """

    digits: int | None = None
    optional: bool = False

    def is_wanted(self, available: set[str]) -> bool:
        return not self.optional or self.column in available

    def value(self) -> str:
        return round_even(quoted(self.slot), self.digits)


@dataclass(frozen=True)
class Mean(Average):
    """The mean of a column's non-null values."""

    def partials(self) -> dict[str, str]:
        column = quoted(self.column)
        return {
            f"{self.slot}_sum": f"sum(double({column}))",
            f"{self.slot}_n": f"count({column})",
        }

    def merged(self) -> dict[str, str]:
        total, count = (
            f"sum({quoted(p)}) FILTER (WHERE {IN_COHORT})" for p in self.partials()
        )
        return {self.slot: ratio(total, count)}


@dataclass(frozen=True)
class Median(Average):
    """The exact median of a column's non-null values.

    Medians are not additive, so each table row receives its precomputed median as a single partial.
    """

    def merged(self) -> dict[str, str]:
        return {self.slot: f"max({quoted(self.slot)})"}


@dataclass(frozen=True)
class Share(Measure):
    """A count or sum as a percentage of the table's total.

    The total row shows 100. With ``DivisionGuard.AT_LEAST_ONE``, it shows 0 if the total is zero.
    """

    of: Sum
    digits: int | None = None
    guard: DivisionGuard = DivisionGuard.NULL_IF_ZERO

    @property
    def columns(self) -> tuple[str, ...]:
        return self.of.columns

    def partials(self) -> dict[str, str]:
        return self.of.partials()

    def merged(self) -> dict[str, str]:
        return self.of.merged()

    def table_totals(self) -> dict[str, str]:
        return {f"_total{self.of.slot}": f"max(IF(is_total, {self.of.value()}, NULL))"}

    def value(self) -> str:
        (total,) = map(quoted, self.table_totals())
        share = round_even(percent(self.of.value(), total, self.guard), self.digits)
        total_share = (
            f"IF({total} = 0, 0D, 100D)"
            if self.guard is DivisionGuard.AT_LEAST_ONE
            else "100D"
        )
        return f"IF(is_total, {total_share}, {share})"


@dataclass(frozen=True)
class Ratio(Measure):
    """The ratio of two sums, computed separately for each row, including the total row."""

    top: Sum
    bottom: Sum
    digits: int | None = None
    guard: DivisionGuard = DivisionGuard.NULL_IF_ZERO
    as_percent: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.top.columns + self.bottom.columns

    def partials(self) -> dict[str, str]:
        return self.top.partials() | self.bottom.partials()

    def merged(self) -> dict[str, str]:
        return self.top.merged() | self.bottom.merged()

    def value(self) -> str:
        divide = percent if self.as_percent else ratio
        return round_even(
            divide(self.top.value(), self.bottom.value(), self.guard), self.digits
        )
