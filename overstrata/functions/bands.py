"""Ordered bands for binning numeric values and account opening years."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

from overstrata.functions.sql import array_literal, literal


@dataclass(frozen=True)
class Bands:
    """Labelled right-closed intervals ``(lower, upper]`` between strictly increasing edges."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one edge more than labels"
            )
        if not all(lower < upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"band edges must rise: {self.edges}")

    def number(self, value: str) -> str:
        """Return the 1-based band number, or null if the value is null or out of range."""
        min_edge, *upper_edges = map(literal, self.edges)
        cases = " ".join(
            f"WHEN {value} <= {edge} THEN {n}" for n, edge in enumerate(upper_edges, 1)
        )
        return f"CASE WHEN {value} <= {min_edge} THEN NULL {cases} END"

    def label_of(self, band_number: str) -> str:
        """Return the label for a band number, or null if the number is null."""
        return f"try_element_at({array_literal(self.labels)}, {band_number})"

    def label(self, value: str) -> str:
        """Return the label of the band that contains the value."""
        return self.label_of(self.number(value))


@dataclass(frozen=True)
class Vintages:
    """Yearly bands from ``first`` to ``last``, plus an open-ended band on each side."""

    first: int = 2010
    last: int = 2025

    def number(self, date_expr: str) -> str:
        """Return the date's band number: its year, clamped to ``[first - 1, last + 1]``."""
        clamped_year = (
            f"least(greatest(year({date_expr}), {self.first - 1}), {self.last + 1})"
        )
        return f"IF({date_expr} IS NULL, NULL, {clamped_year})"

    def label_of(self, band_number: str) -> str:
        """Return the label for a band number. ``2025+`` means after 2025."""
        return (
            f"CASE WHEN {band_number} < {self.first} THEN '<{self.first}'"
            f" WHEN {band_number} > {self.last} THEN '{self.last}+'"
            f" ELSE coalesce(string({band_number}), 'Unknown') END"
        )


# Bands used in the reports. Range labels use an en dash.
# Items presented in twelve months:
NSF_BANDS = Bands(
    edges=(-1, 0, 6, 12, 24, 36, 48, inf),
    labels=("0", "1–6", "7–12", "13–24", "25–36", "37–48", "49+"),
)
# Deposits per month, where "10+" means more than ten:
DEPOSIT_BANDS = Bands(
    edges=(-1, 0, 1, 2, 5, 10, inf),
    labels=("0", "1", "2", "3–5", "6–10", "10+"),
)
# Items paid plus items returned:
FREQUENCY_BANDS = Bands(
    edges=(-inf, 0, 3, 6, 12, inf),
    labels=("0", "1–3", "4–6", "7–12", "13+"),
)
