"""Helpers for building SQL expressions and converting ``{name: expression}`` mappings to DataFrame method arguments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format ``value`` as a SQL literal. Floats get a ``D`` suffix so they parse as doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(value)


def double_array_literal(values: Iterable[float]) -> str:
    """Format ``values`` as a SQL array of double literals."""
    return f"array({', '.join(literal(float(value)) for value in values)})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return aliased expressions for ``selectExpr``."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return aliased Columns for ``agg``."""
    return [expr(expression) for expression in alias_expressions(expressions)]


def add_prefix(prefix: str, expressions: Mapping[str, str]) -> dict[str, str]:
    """Prepend ``prefix`` to each expression's name."""
    return {prefix + name: expression for name, expression in expressions.items()}


def partition_by(keys: Iterable[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string (a global window) if there are no keys."""
    key_list = ", ".join(map(identifier, keys))
    return f"PARTITION BY {key_list}" if key_list else ""


def without_codegen(expression: str) -> str:
    """Wrap ``expression`` in a no-op that excludes its projection from whole-stage code generation.

    With whole-stage codegen, a very wide projection becomes one method that is too large for the JVM
    to compile. Without it, Spark splits the projection into small methods, which run about twice as fast.
    """
    return f"transform(array({expression}), same -> same)[0]"


def struct_array(*rows: Mapping[str, str]) -> str:
    """Build an array with one struct per mapping. All mappings must have the same keys."""
    return (
        "array("
        + ", ".join(f"struct({', '.join(alias_expressions(row))})" for row in rows)
        + ")"
    )


def explode_rows(*rows: Mapping[str, str]) -> str:
    """Build an expression that explodes each input row into one row per mapping."""
    return f"inline({struct_array(*rows)})"
