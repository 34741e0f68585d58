"""Strict RFC 4180 field splitting for a single CSV line.

``from_csv`` requires one schema for all rows and silently repairs stray quotes. Each input file
has its own columns and malformed lines must be reported, so lines are split with regexes instead.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows on very
long lines.
"""

from __future__ import annotations

from overstrata.functions.sql import literal

_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_RECORD = literal(rf"^{_FIELD}(?:,{_FIELD})*+\z")
_MULTILINE_RECORD_START = literal(rf'^(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')
_MULTILINE_RECORD_END = literal(rf'^{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z')
_FIELD_AND_COMMA = literal(f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,')
_BYTE_ORDER_MARK = literal("^\N{BYTE ORDER MARK}")
_QUOTE = literal('"')
_DOUBLED_QUOTE = literal('""')


def strip_bom(line: str) -> str:
    """Remove a leading byte order mark from the line."""
    return f"regexp_replace({line}, {_BYTE_ORDER_MARK}, '')"


def split_fields(line: str) -> str:
    """Split the line into unquoted fields, or return null if a quote is unclosed or misplaced.

    Embedded quotes remain escaped (doubled), so apply ``unescape`` to each field that is used.
    """
    return (
        f"CASE WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',')"
        f" WHEN {line} RLIKE {_RECORD}"
        f" THEN regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1) END"
    )


def has_odd_quotes(line: str) -> str:
    """Check whether the line has an odd number of quotes, and so cannot be a complete record."""
    return f"(octet_length({line}) - octet_length(replace({line}, {_QUOTE}))) % 2 = 1"


def opens_quote(line: str) -> str:
    """Check whether the line starts a multiline record by ending inside a quoted field."""
    return f"{line} RLIKE {_MULTILINE_RECORD_START}"


def closes_quote(line: str) -> str:
    """Check whether the line ends a multiline record, assuming it starts inside a quoted field."""
    return f"{line} RLIKE {_MULTILINE_RECORD_END}"


def unescape(field: str) -> str:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return f"replace({field}, {_DOUBLED_QUOTE}, {_QUOTE})"
