"""Harmonise the monthly activity calendar for adults, whose variables and codes both changed in 2009."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthline.codebook import MONTH_LETTERS, PERSON_KEY
from hearthline.functions.columns import literal, alias_expressions
from hearthline.functions.recodes import switch_by_year, translate
from hearthline.operators.linking import merge_duplicates

WORK = ("wage_full", "wage_part", "self_full", "self_part")
INACTIVITY = ("retired", "other_inactive")
ACTIVITIES = (*WORK, "unem", *INACTIVITY)
MONTHS = [f"m{number:02d}" for number in range(1, 13)]
MAJORITY_MONTHS = 7


@dataclass(frozen=True)
class CalendarCoding:
    """A calendar coding scheme: the prefix of its twelve monthly variables and the codes for each activity."""

    stem: str
    codes: dict[str, list[int]]
    student: int

    @property
    def variables(self) -> list[str]:
        return [self.stem + letter for letter in MONTH_LETTERS]

    @property
    def work_codes(self) -> list[int]:
        return [code for name in WORK for code in self.codes[name]]

    def lookup(self, code: str, index_to_value: Callable[[int], int]) -> str:
        """Apply ``index_to_value`` to the code's index in ``ACTIVITIES``; null for null or unmapped codes."""
        mapping = {
            raw_code: index_to_value(ACTIVITIES.index(name))
            for name, raw_codes in self.codes.items()
            for raw_code in raw_codes
        }
        lookup_values = ", ".join(
            literal(mapping.get(raw_code)) for raw_code in range(max(mapping) + 1)
        )
        return f"get(array({lookup_values}), {code})"


_LABOUR_CODES = {
    "wage_full": [1],
    "wage_part": [2],
    "self_full": [3],
    "self_part": [4],
    "unem": [5],
}
_CODING_UNTIL_2008 = CalendarCoding(
    "pl210", _LABOUR_CODES | {"retired": [6], "other_inactive": [7, 8, 9]}, student=7
)
_CODING_SINCE_2009 = CalendarCoding(
    "pl211",
    _LABOUR_CODES | {"retired": [7], "other_inactive": [6, 8, 9, 10, 11]},
    student=6,
)

# A month count fits in four bits, so an adult's seven counts are packed into one integer to reduce shuffle size.
_MONTH_COUNT_BITS = 4


def switch_by_coding(year: str, build_expr: Callable[[CalendarCoding], str]) -> str:
    """Select the result of ``build_expr`` for the coding scheme used in ``year``."""
    return switch_by_year(
        year, build_expr(_CODING_UNTIL_2008), {2009: build_expr(_CODING_SINCE_2009)}
    )


def month_code(month: int) -> str:
    """Return the raw activity code for a zero-based month of an adult's interview record."""
    return switch_by_coding("pb010", lambda coding: coding.variables[month])


def month_activity(month: int) -> str:
    """Return the ``ACTIVITIES`` index for a zero-based month of an adult's interview record."""
    return switch_by_coding(
        "pb010", lambda coding: coding.lookup(coding.variables[month], int)
    )


def activity_index(year: str, code: str) -> str:
    """Map a raw code to its ``ACTIVITIES`` index using the coding scheme for ``year``."""
    return switch_by_coding(year, lambda coding: coding.lookup(code, int))


def activity_name(index: str) -> str:
    return translate(index, dict(enumerate(ACTIVITIES)))


def count_months(predicate: Callable[[CalendarCoding, str], str]) -> str:
    """Count the months in an interview record that satisfy ``predicate(coding, month_column)``."""
    return switch_by_coding(
        "pb010",
        lambda coding: " + ".join(
            f"IF({predicate(coding, column)}, 1, 0)" for column in coding.variables
        ),
    )


def pack_activity_months() -> str:
    """Pack an interview record's month counts per activity into one integer. See ``unpack_activity_months``."""

    def pack_counts(coding: CalendarCoding) -> str:
        increments = (
            coding.lookup(column, lambda index: 1 << _MONTH_COUNT_BITS * index)
            for column in coding.variables
        )
        return " + ".join(f"coalesce({increment}, 0)" for increment in increments)

    return switch_by_coding("pb010", pack_counts)


def unpack_activity_months(packed_counts: str) -> dict[str, str]:
    """Unpack the result of ``pack_activity_months`` into a month count per activity."""
    mask = (1 << _MONTH_COUNT_BITS) - 1
    return {
        name: f"(shiftright({packed_counts}, {_MONTH_COUNT_BITS * index}) & {mask})"
        for index, name in enumerate(ACTIVITIES)
    }


def build_activity_calendars(
    adult_detail_df: DataFrame, month: Callable[[int], str]
) -> DataFrame:
    """Return one row per adult, with ``adult_factor`` and ``m01`` to ``m12`` from ``month_code`` or ``month_activity``."""
    month_exprs = {name: month(index) for index, name in enumerate(MONTHS)}
    calendars_df = adult_detail_df.selectExpr(
        "pb010 AS survey_year",
        "pb030 AS indiv_id",
        "pb040 AS adult_factor",
        *alias_expressions(month_exprs),
    )
    return merge_duplicates(calendars_df, PERSON_KEY)
