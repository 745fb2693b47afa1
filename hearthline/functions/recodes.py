"""Expressions for recoding survey responses. Nulls propagate unless an explicit default is given."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from hearthline.codebook import MAX_MEMBERS
from hearthline.functions.columns import literal


def dummy(condition: str) -> str:
    """Convert a condition to a dummy variable: 1 if true, 0 if false and null if null."""
    return f"int({condition})"


def is_in(code: str, values: Iterable[int | str]) -> str:
    """Check whether ``code`` is in ``values``; null if the code is null."""
    return f"{code} IN ({', '.join(map(literal, values))})"


def if_else_or_null(condition: str, if_true: str, if_false: str) -> str:
    """Return ``if_true`` or ``if_false`` depending on the condition; null if the condition is null."""
    return f"CASE WHEN {condition} THEN {if_true} WHEN NOT ({condition}) THEN {if_false} END"


def sentinel_to_null(code: str, sentinel: int) -> str:
    """Replace the "not applicable" sentinel in ``code`` with null."""
    return f"nullif({code}, {sentinel})"


def switch_by_year(
    year: str, initial_expr: str, exprs_by_start_year: Mapping[int, str]
) -> str:
    """Select the expression effective in ``year``, using ``initial_expr`` before the earliest start year.

    Never falls back to another period's expression, because overlapping variables often disagree.
    """
    cases = " ".join(
        f"WHEN {year} >= {start} THEN {exprs_by_start_year[start]}"
        for start in sorted(exprs_by_start_year, reverse=True)
    )
    return f"CASE {cases} ELSE {initial_expr} END"


def classify(
    conditions: Mapping[str | int, str], default: str | int | None = None
) -> str:
    """Return the label of the first matching condition, or ``default`` if none matches."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(default)} END"


def translate(code: str, mapping: Mapping, default: str | int | None = None) -> str:
    """Look up ``code`` in ``mapping``, falling back to ``default``."""
    if not mapping:
        return literal(default)
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {code} {cases} ELSE {literal(default)} END"


def band_index(value: str, bands: Iterable[tuple[int, int]]) -> str:
    """Return the zero-based index of the inclusive range containing ``value``; null if there is none."""
    return classify(
        {
            index: f"{value} BETWEEN {low} AND {high}"
            for index, (low, high) in enumerate(bands)
        }
    )


def household_of(person_id: str) -> str:
    """Extract the household id from a person id. Integer arithmetic avoids precision loss beyond 53 bits."""
    return f"({person_id} DIV {MAX_MEMBERS} - int({person_id} % {MAX_MEMBERS} < 0))"


def member_number(person_id: str) -> str:
    """Extract the two-digit member number from a person id."""
    return f"int(pmod({person_id}, {MAX_MEMBERS}))"
