"""Normalise and decode codes, flags and file names."""

from __future__ import annotations

from collections.abc import Mapping

from overstrata.functions.sql import literal, look_up

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted spellings of the Reg E flag, mapped to whether the customer opted in.
OPT_IN_SPELLINGS = {
    "y": True,
    "yes": True,
    "opt-in": True,
    "opt in": True,
    "n": False,
    "no": False,
    "opt-out": False,
    "opt out": False,
    "default opt out": False,
}

UNKNOWN_CLIENT = "0000"


def normalize_text(text: str) -> str:
    """Trim surrounding whitespace and convert the text to lower case."""
    return f"lower(btrim({text}, {literal(WHITE_SPACE)}))"


def decode_labels(code: str, labels: Mapping[str, str]) -> str:
    """Map a code to its label, falling back to the code itself."""
    return f"coalesce({look_up(code, labels)}, {code})"


def parse_opt_in(flag: str) -> str:
    """Parse a Reg E opt-in flag as a boolean, or null if it is missing or unrecognised."""
    # Fast path: most flags are exactly Y or N, which can be matched without allocating strings.
    lookup_expr = look_up(normalize_text(flag), OPT_IN_SPELLINGS)
    return f"CASE {flag} WHEN 'N' THEN false WHEN 'Y' THEN true ELSE {lookup_expr} END"


def file_name(path: str) -> str:
    """Return the part of the path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def extract_client_id(path: str) -> str:
    """Extract the client ID from the file name's four-digit prefix, or use ``UNKNOWN_CLIENT``."""
    digits = f"regexp_substr({file_name(path)}, '^[0-9]{{4}}')"
    return f"coalesce({digits}, {literal(UNKNOWN_CLIENT)})"
