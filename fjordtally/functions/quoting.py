"""Safe SQL quoting for identifiers and literals that come from users or data."""

import re
from collections.abc import Iterable


def quoted_name(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Return a SQL string literal, also escaping ``$`` to prevent ``${...}`` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def sql_string_literals(values: Iterable[str]) -> str:
    """Return comma-separated literals, much cheaper to send to the JVM than a ``lit`` per value."""
    return ", ".join(map(quoted_text, values))


def sql_string_array(values: Iterable[str]) -> str:
    """Return SQL for a string array that keeps its type even when empty."""
    return f"CAST(array({sql_string_literals(values)}) AS ARRAY<STRING>)"


def double_literal(value: float | list) -> str:
    """Return a lossless SQL literal for a double or an arbitrarily nested array of doubles."""
    if isinstance(value, list):
        return f"array({', '.join(map(double_literal, value))})"
    return f"({float(value)!r}D)"
