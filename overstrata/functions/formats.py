"""Format numbers and dates for display."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from overstrata.functions.numeric import truncate
from overstrata.functions.sql import literal


class NumberKind(Enum):
    """Semantic type of a number, used to select its format within a style."""

    COUNT = auto()
    PERCENT = auto()
    PAY_RATE = auto()
    MONEY = auto()
    RATIO = auto()
    MEAN_SWIPES = auto()
    MEAN = auto()
    OTHER = auto()


@dataclass(frozen=True)
class NumberFormat:
    """Display format for a number.

    Attributes:
        pattern: A ``format_number`` pattern. The double's exact value is rounded half to even.
        prefix: Text placed before the number and its sign.
        suffix: Text placed after the number.
        whole_from: Absolute value at or above which the number is formatted with thousands
            separators and no decimals.
        shown: SQL template applied before formatting, with ``{0}`` as the value placeholder.
    """

    pattern: str
    prefix: str = ""
    suffix: str = ""
    whole_from: int | None = None
    shown: str = "{0}"

    def text(self, value: str) -> str:
        """Format the value. Null becomes an empty string, and zero never has a minus sign."""
        number = self.shown.format(value)
        if self.whole_from is None:
            formatted = _format_exact(number, self.pattern)
        else:
            pattern_text = f"format_number({number}, {literal(self.pattern)})"
            whole_text = _format_exact(number, "#,##0")
            formatted = f"IF(abs(double({number})) >= {self.whole_from}, {whole_text}, {pattern_text})"
        formatted = f"regexp_replace({formatted}, '^-(?=[0.]+$)', '')"
        return f"coalesce(concat({literal(self.prefix)}, {formatted}, {literal(self.suffix)}), '')"


def _format_exact(number: str, pattern: str) -> str:
    """Apply ``format_number`` to a double's exact value, up to 2 ** 124 (within decimal range).

    Spark formats and casts a double using its shortest round-trip representation, which from
    2 ** 43 upward can have fewer digits than are displayed. Such values are therefore rebuilt from
    parts that convert exactly.
    """
    value = f"({number})"
    magnitude = f"abs(double({number}))"
    base = f"{1 << 62}L"
    whole_and_fraction = f"bigint({value}) + CAST({value} % 1 AS decimal(10, 9))"
    high = f"bigint(({value} - {value} % {base}) / {base})"
    low = f"bigint({value} % {base})"
    high_and_low = f"CAST({high} AS decimal(19, 0)) * {base} + {low}"
    default_text, bigint_text, decimal_text = (
        f"format_number({expr}, {literal(pattern)})"
        for expr in (value, whole_and_fraction, high_and_low)
    )
    return (
        f"CASE WHEN {magnitude} < {1 << 43}D OR {magnitude} >= {1 << 124}D THEN {default_text}"
        f" WHEN {magnitude} < {base} THEN {bigint_text} ELSE {decimal_text} END"
    )


WHOLE_NUMBER = NumberFormat("#,##0")
_TRUNCATED = NumberFormat("#,##0", shown=truncate("{0}"))
_ONE_DECIMAL = NumberFormat("0.0")
_TWO_DECIMALS = NumberFormat("0.00")
_GROUPED_TWO_DECIMALS = NumberFormat("#,##0.00")
_PERCENT = NumberFormat("0.0", suffix="%")
_FRACTION_AS_PERCENT = NumberFormat("0", suffix="%", shown="{0} * 100")
_DOLLARS = NumberFormat("#,##0.00", prefix="$", whole_from=1000)

# Built-in number styles for slides, executive slides, screens, spreadsheets and plain tables.
STYLES: Mapping[str, Mapping[NumberKind, NumberFormat]] = {
    "deck": {
        NumberKind.COUNT: WHOLE_NUMBER,
        NumberKind.PERCENT: _PERCENT,
        NumberKind.PAY_RATE: NumberFormat("0.0", suffix="%", shown="{0} * 100"),
        NumberKind.MONEY: NumberFormat("0.00", prefix="$", whole_from=100),
        NumberKind.RATIO: _TWO_DECIMALS,
        NumberKind.MEAN_SWIPES: _ONE_DECIMAL,
        NumberKind.MEAN: _ONE_DECIMAL,
        NumberKind.OTHER: NumberFormat("0.00", whole_from=10),
    },
    "executive": {
        NumberKind.COUNT: _TRUNCATED,
        NumberKind.PERCENT: _PERCENT,
        NumberKind.PAY_RATE: NumberFormat(
            "0", suffix="%", shown="IF({0} <= 1, {0} * 100, {0})"
        ),
        NumberKind.MONEY: _DOLLARS,
        NumberKind.RATIO: _TWO_DECIMALS,
        NumberKind.MEAN_SWIPES: WHOLE_NUMBER,
        NumberKind.MEAN: _ONE_DECIMAL,
        NumberKind.OTHER: NumberFormat("0.00", whole_from=1000),
    },
    "screen": {
        NumberKind.COUNT: _TRUNCATED,
        NumberKind.PERCENT: NumberFormat("#,##0.00", suffix="%"),
        NumberKind.PAY_RATE: _FRACTION_AS_PERCENT,
        NumberKind.MONEY: _DOLLARS,
        NumberKind.RATIO: _GROUPED_TWO_DECIMALS,
        NumberKind.MEAN_SWIPES: WHOLE_NUMBER,
        NumberKind.MEAN: _TWO_DECIMALS,
        NumberKind.OTHER: _GROUPED_TWO_DECIMALS,
    },
    "sheet": {
        NumberKind.COUNT: WHOLE_NUMBER,
        NumberKind.PERCENT: _PERCENT,
        NumberKind.PAY_RATE: _FRACTION_AS_PERCENT,
        NumberKind.MONEY: _DOLLARS,
        NumberKind.RATIO: _TWO_DECIMALS,
        NumberKind.MEAN_SWIPES: WHOLE_NUMBER,
        NumberKind.MEAN: _GROUPED_TWO_DECIMALS,
        NumberKind.OTHER: _GROUPED_TWO_DECIMALS,
    },
    "plain": {
        kind: WHOLE_NUMBER if kind is NumberKind.COUNT else _GROUPED_TWO_DECIMALS
        for kind in NumberKind
    },
}


def integer_text(value: str) -> str:
    """Truncate the value toward zero and format it as plain digits, exact within bigint range."""
    overflow_text = NumberFormat("0").text(value)
    return f"coalesce(string(try_cast({value} AS BIGINT)), {overflow_text})"


def period_labels(date_expr: str) -> dict[str, str]:
    """Return the four cover date labels, e.g. May 04, 2026; May 2026; MAY 2026; MAY26."""
    return {
        "report_date": f"date_format({date_expr}, 'MMMM dd, yyyy')",
        "title_month": f"date_format({date_expr}, 'MMMM yyyy')",
        "period": f"upper(date_format({date_expr}, 'MMM yyyy'))",
        "period_code": f"upper(date_format({date_expr}, 'MMMyy'))",
    }
