"""Rounding and division that behave the same with ANSI mode on or off."""

from __future__ import annotations

from enum import Enum


class DivisionGuard(Enum):
    """Strategy for handling a zero or otherwise invalid denominator."""

    NULL_IF_ZERO = "try_divide({top}, {bottom})"
    ZERO_IF_ZERO = "IF({bottom} = 0, 0D, {top} / {bottom})"
    NULL_UNLESS_POSITIVE = "IF({bottom} > 0, {top} / {bottom}, NULL)"
    ZERO_UNLESS_POSITIVE = "IF({bottom} > 0, {top} / {bottom}, 0D)"
    AT_LEAST_ONE = "({top} / greatest({bottom}, 1))"


def ratio(
    top: str, bottom: str, guard: DivisionGuard = DivisionGuard.NULL_IF_ZERO
) -> str:
    """Return ``top / bottom`` as a double."""
    return guard.value.format(top=f"({top})", bottom=f"({bottom})")


def percent(
    top: str, bottom: str, guard: DivisionGuard = DivisionGuard.NULL_IF_ZERO
) -> str:
    """Return ``top / bottom * 100``. The order of operations matters when the result is rounded."""
    return f"({ratio(top, bottom, guard)} * 100)"


def round_even(value: str, digits: int | None) -> str:
    """Round half to even by scaling the double, rounding and scaling back, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on near-ties.
    ``digits=None`` returns the value unchanged.
    """
    if digits is None:
        return value
    return f"(rint(({value}) * 1e{digits}) / 1e{digits})"


def truncate(value: str) -> str:
    """Truncate the value toward zero, preserving its type to avoid overflow."""
    return f"({value} - {value} % 1)"


def total(value: str) -> str:
    """Sum the value over a group, returning 0 if the group has no non-null values."""
    return f"coalesce(sum({value}), 0)"
