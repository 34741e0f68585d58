"""Assign account rows to the groups of several summary tables in a single scan.

A *grouping* is a cohort and its keys, shared by tables that differ only in their measures. Each
distinct grouping has an integer ID, its *tag*. An account row is exploded into one row per grouping
whose cohort it matches. Unlike SQL grouping sets, rows are not replicated for the other groupings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from overstrata.functions.sql import alias_exprs, quoted
from overstrata.operators.declarations import Stratification

# Placeholders for key columns that a grouping does not use. Spark's fastest aggregation path
# does not support null keys.
_PLACEHOLDER_BY_TYPE = {"string": "''", "int": "0", "bigint": "0", "double": "0"}


class _Grouping(NamedTuple):
    condition: str
    groups: tuple[str, ...]
    keeps_null: tuple[bool, ...]

    @classmethod
    def of(cls, report: Stratification) -> _Grouping:
        return cls(
            report.cohort.condition,
            tuple(key.group(quoted(key.column)) for key in report.keys),
            tuple(key.null_label is not None for key in report.keys),
        )


class _KeySlot(NamedTuple):
    """Identifies the column shared by all keys with the same position and data type."""

    position: int
    data_type: str


class Groupings:
    """The distinct groupings of a set of reports over one account table."""

    def __init__(self, accounts: DataFrame, reports: Sequence[Stratification]) -> None:
        self.accounts = accounts
        self._groupings = list(dict.fromkeys(map(_Grouping.of, reports)))
        exprs = [expr for grouping in self._groupings for expr in grouping.groups]
        data_types = dict(
            zip(exprs, (dtype for _, dtype in accounts.selectExpr(*exprs).dtypes))
        )
        self._slots = [
            [
                _KeySlot(position, data_types[expr])
                for position, expr in enumerate(grouping.groups)
            ]
            for grouping in self._groupings
        ]
        sorted_slots = sorted({slot for slots in self._slots for slot in slots})
        self._columns = {
            slot: f"_key{index}" for index, slot in enumerate(sorted_slots)
        }

    @property
    def tags(self) -> range:
        """The tags of all groupings."""
        return range(len(self._groupings))

    @property
    def keys(self) -> list[str]:
        """All key columns. Sorting by them sorts each grouping by its own keys."""
        return list(self._columns.values())

    def tag_of(self, report: Stratification) -> int:
        """Return the tag of a report's grouping."""
        return self._groupings.index(_Grouping.of(report))

    def keys_of(self, tag: int) -> list[str]:
        """Return the key columns of the given grouping."""
        return [self._columns[slot] for slot in self._slots[tag]]

    def members(self, tags: Sequence[int], outsiders: int | None = None) -> DataFrame:
        """Explode accounts to one row per matching grouping in ``tags``, adding ``_tag`` and keys.

        If ``outsiders`` is set, it is the tag for rows outside the first grouping's cohort.
        """
        conditions = [self._groupings[tag].condition for tag in tags]
        tag_exprs = [
            f"IF({condition}, {tag}, NULL)" for tag, condition in zip(tags, conditions)
        ]
        if outsiders is None:
            df = self.accounts.where(" OR ".join(conditions))
        else:
            df = self.accounts
            tag_exprs[0] = f"coalesce({tag_exprs[0]}, {outsiders})"
        # Explode even a single tag. Spark 4.1 would otherwise fold the constant into downstream
        # generators, and can then prune the wrong input column.
        return (
            df.selectExpr("*", f"explode(array({', '.join(tag_exprs)})) AS _tag")
            .where("_tag IS NOT NULL")
            .selectExpr("*", *alias_exprs(self._key_values()))
        )

    def has_row(self) -> str:
        """Return a SQL predicate for whether a row's group is shown (no disallowed null keys)."""
        cases = []
        for tag, grouping in enumerate(self._groupings):
            keys = zip(self.keys_of(tag), grouping.keeps_null)
            null_checks = [
                f"{column} IS NOT NULL" for column, nullable in keys if not nullable
            ]
            cases.append(f"WHEN {tag} THEN {' AND '.join(null_checks) or 'true'}")
        return f"CASE _tag {' '.join(cases)} ELSE false END"

    def _key_values(self) -> dict[str, str]:
        cases = defaultdict(str)
        for tag, grouping in enumerate(self._groupings):
            for slot, expr in zip(self._slots[tag], grouping.groups):
                cases[slot] += f" WHEN {tag} THEN {expr}"
        return {
            column: f"CASE _tag{cases[slot]} ELSE {_PLACEHOLDER_BY_TYPE.get(slot.data_type, 'NULL')} END"
            for slot, column in self._columns.items()
        }
