"""Helpers for safely embedding Python values and column names in Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date

LiteralValue = str | bool | int | float | date | None


def literal(value: LiteralValue) -> str:
    """Convert a Python value to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Spark substitutes ${name} before parsing, even inside string literals, so escape the brace.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Join column names into a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def array_literal(values: Iterable[LiteralValue]) -> str:
    """Build a SQL array literal from Python values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def look_up(value: str, mapping: Mapping[str, LiteralValue]) -> str:
    """Look up the value in a map literal, returning null if the key is not found."""
    if not mapping:
        return "NULL"
    entries = ", ".join(
        f"{literal(key)}, {literal(item)}" for key, item in mapping.items()
    )
    return f"try_element_at(map({entries}), {value})"


def stack_rows(rows: Iterable[Iterable[str]], names: Iterable[str]) -> str:
    """Build a ``stack`` generator that expands each input row into the given expression rows."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({column_list(names)})"


def window_clause(partition_by: Iterable[str], order: str | None = None) -> str:
    """Build an ``OVER`` clause from partition column names and an optional SQL ordering."""
    columns = column_list(partition_by)
    clauses = [
        f"PARTITION BY {columns}" if columns else "",
        f"ORDER BY {order}" if order else "",
    ]
    return f"OVER ({' '.join(clauses).strip()})"


def isolate_codegen(value: str) -> str:
    """Wrap an expression so that Spark generates a separate Java method for it.

    Spark generates one method for an entire projection. The JIT compiler optimises large methods
    poorly and skips those over 8,000 bytes, which makes parsing two to four times slower.
    Referencing the expression twice triggers subexpression elimination, which moves it to its own
    method. It is still evaluated once, and its value is unchanged.
    """
    return f"greatest({value}, {value})"
