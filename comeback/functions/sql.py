"""Small helpers for composing SQL expressions.

Feature tables have about a hundred columns. Passing each as one string costs one call into the
JVM, whereas building it from ``Column`` operators costs dozens.
"""

from collections.abc import Iterable, Mapping

# Added to the denominator of every behavioural ratio to avoid division by zero.
EPSILON = 1e-6


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array(items: Iterable[object]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(map(str, items))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio with ``EPSILON`` added to the denominator: 1 / 0 gives 1,000,000."""
    return f"({numerator}) / (({denominator}) + {double(EPSILON)})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 on division by zero, as used for precision and recall."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def nan_as_null(value: str) -> str:
    """Replace NaN with null. Spark would otherwise count it and sort it above every number."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs(CAST({value} AS DOUBLE)) < {double(float('inf'))}, {value}, NULL)"
