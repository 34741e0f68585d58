"""Parse numbers and dates from the raw string cells of an extract.

Spark's casts are too permissive (they accept ``12d``, ``inf`` and ``2019``), so each cell is
validated with a regex and the cast only converts it. Invalid input returns null and never raises.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from overstrata.functions.sql import literal, is_in

# Strings that are treated as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = literal(r"^ *+[+-]?[0-9]++ *+\z")
_NUMBER = literal(rf"^ *+{_MANTISSA}(?:[eE][+-]?[0-9]++)? *+\z")

_YEAR = "(?!0000)[0-9]{4}"
_TIME_OF_DAY = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATE = literal(rf"^ *+{_YEAR}-[0-9]{{2}}-[0-9]{{2}} *+\z")
_US_DATE = literal(
    rf"^ *+([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})(?: {_TIME_OF_DAY})? *+\z"
)

# Regex for each datetime pattern field. Spark's own parser also accepts extra digits and signs.
_DATE_FIELDS = {
    "yyyy": _YEAR,
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def is_missing(cell: str) -> str:
    """Check whether the cell is null, empty or a missing-value marker."""
    return f"({cell} IS NULL OR {is_in(cell, MISSING_MARKERS)})"


def is_integer(cell: str) -> str:
    """Check whether the cell is an optionally signed integer, ignoring surrounding spaces."""
    return f"{cell} RLIKE {_INTEGER}"


def is_number(cell: str) -> str:
    """Check whether the cell is a number, with an optional decimal point and exponent."""
    return f"{cell} RLIKE {_NUMBER}"


def first_token(cell: str) -> str:
    """Return the text before the first tab in the cell."""
    return rf"substring_index({cell}, '\t', 1)"


def parse_text(cell: str) -> str:
    """Return the cell unchanged, or null if it represents a missing value."""
    return f"IF({is_missing(cell)}, NULL, {cell})"


def parse_double(cell: str) -> str:
    """Parse the cell as a finite double."""
    value = f"try_cast({cell} AS DOUBLE)"
    return f"IF({is_number(cell)} AND abs({value}) < double('inf'), {value}, NULL)"


def parse_long(cell: str) -> str:
    """Parse the cell as a bigint, truncating toward zero.

    The result is exact for any value in range. Numbers with a decimal point or exponent are cast
    via a decimal with scale 19. The double cast only excludes exponents that are costly to expand.
    """
    # Rounding to scale 19 could carry through 19 consecutive nines. For an in-range value the last
    # nine is after the decimal point, so replacing it with 8 does not affect the integer part.
    carry_free = f"regexp_replace({cell}, '((?:9[.]?){{18}})9', '$18')"
    magnitude = f"abs(try_cast({cell} AS DOUBLE))"
    return (
        f"CASE WHEN {is_integer(cell)} THEN try_cast({cell} AS BIGINT)"
        f" WHEN NOT {is_number(cell)} THEN NULL WHEN {magnitude} < 0.5D THEN 0"
        f" WHEN {magnitude} < 1e19 THEN try_cast(try_cast({carry_free} AS DECIMAL(38, 19)) AS BIGINT)"
        " END"
    )


def parse_date(cell: str, other_formats: Sequence[str] = ()) -> str:
    """Parse the cell as a valid date in yyyy-MM-dd, M/d/yyyy or M/d/yyyy H:mm format.

    Falls back to the Spark datetime patterns in ``other_formats``, in order.
    """
    default_expr = (
        f"try_cast(CASE WHEN {cell} RLIKE {_ISO_DATE} THEN {cell}"
        f" WHEN {cell} RLIKE {_US_DATE} THEN regexp_replace({cell}, {_US_DATE}, '$3-$1-$2')"
        " END AS DATE)"
    )
    fallback_exprs = [parse_date_as(cell, pattern) for pattern in other_formats]
    return f"coalesce({', '.join([default_expr, *fallback_exprs])})"


def parse_date_as(cell: str, pattern: str) -> str:
    """Parse the cell as a valid date using one Spark datetime pattern, case-insensitively."""
    regex = "".join(
        _DATE_FIELDS.get(token[0], ".*?" if token["open"] else re.escape(token[0]))
        for token in re.finditer(r"(?P<open>([A-Za-z])\2*|'[^']*'|\[.*\])|.", pattern)
    )
    matches_format = f"{cell} RLIKE {literal(rf'^ *+{regex} *+\z')}"
    return f"IF({matches_format}, try_to_date(trim({cell}), {literal(pattern)}), NULL)"
