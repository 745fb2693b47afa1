"""Column expressions that several operators share. All of them run inside the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def words_of(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def sliding_windows(items: Column, width: int, at_least: int = 0) -> Column:
    """Return every window of ``width`` consecutive items as a struct with fields ``0``, ``1`` and so on.

    With ``at_least=1``, a non-empty array shorter than ``width`` yields one window padded with trailing nulls.
    """
    n_windows = greatest(size(items) - (width - 1), lit(at_least))
    return arrays_zip(
        *(F.slice(items, offset + 1, n_windows) for offset in range(width))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence[int] | Sequence[str], element_type: str) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bucket_index(
    key: Column, bounds: Sequence[int] | Sequence[str], key_type: str
) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, key_type)
    steps = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no column of ``df`` starts with."""
    prefix = "_work_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix
