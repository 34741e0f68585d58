"""Declarative summary table definitions: a cohort, grouping keys and measures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from overstrata.cohorts import Cohort
from overstrata.functions.bands import Bands
from overstrata.functions.sql import literal, window_clause
from overstrata.operators.measures import Measure
from overstrata.schema import require_columns

GRAND_TOTAL = "Grand Total"


def _identity(value: str) -> str:
    return value


@dataclass(frozen=True)
class GroupKey:
    """A grouping key of a summary table and its display settings.

    Attributes:
        name: The output column.
        column: The input column.
        group: Maps the column's SQL expression to the grouping expression. Groups are sorted
            in ascending order of this value, not by label.
        label: Maps the grouping expression to the SQL expression for its label.
        null_label: If set, nulls form a group with this label, sorted last. Otherwise the null
            group is omitted from the table.
        total_label: The total row's label. If None, it is null and labels keep their data type.
        blank_repeats: Whether to show the label only on the first row of its group, as a heading.
        bounded: Whether the key has low cardinality regardless of the data, as bands do.
    """

    name: str
    column: str
    group: Callable[[str], str] = _identity
    label: Callable[[str], str] = _identity
    null_label: str | None = None
    total_label: str | None = GRAND_TOTAL
    blank_repeats: bool = False
    bounded: bool = False

    @classmethod
    def banded(cls, name: str, column: str, bands: Bands) -> GroupKey:
        """Create a key that bins a numeric column, with one row per non-empty band."""
        return cls(name, column, group=bands.number, label=bands.label_of, bounded=True)

    def value(self, group_expr: str, scope: Sequence[str]) -> str:
        """Build the display label's SQL from ``group_expr``, ``row_no`` and ``is_total``."""
        label = self.label(group_expr)
        if self.null_label is not None:
            label = f"coalesce(string({label}), {literal(self.null_label)})"
        if self.blank_repeats:
            is_repeat = f"row_no > 1 AND lag({group_expr}) {window_clause(scope, 'row_no')} <=> {group_expr}"
            label = f"IF({is_repeat}, '', string({label}))"
        if self.total_label is None:
            return f"IF(is_total, NULL, {label})"
        return f"IF(is_total, {literal(self.total_label)}, string({label}))"


@dataclass(frozen=True)
class Stratification:
    """The definition of one summary table.

    ``reshape`` optionally transforms the final table, for example into a cross-tab. It receives
    the table and its scope columns, and must preserve the ``is_total`` column.
    """

    cohort: Cohort
    keys: Sequence[GroupKey]
    measures: Sequence[Measure]
    reshape: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    def without(self, *names: str) -> Stratification:
        """Return a copy without the named measures."""
        return replace(self, measures=[m for m in self.measures if m.name not in names])

    @property
    def required_columns(self) -> set[str]:
        """The input columns required to build the table."""
        required_measures = [
            measure for measure in self.measures if measure.is_wanted(available=set())
        ]
        measure_columns = {
            name for measure in required_measures for name in measure.columns
        }
        return {
            *self.cohort.columns,
            *(key.column for key in self.keys),
            *measure_columns,
        }

    def fitted_to(self, accounts: DataFrame) -> Stratification:
        """Validate the required columns and drop optional measures whose columns are missing."""
        require_columns(accounts, self.required_columns)
        available = set(accounts.columns)
        return replace(
            self, measures=[m for m in self.measures if m.is_wanted(available)]
        )
