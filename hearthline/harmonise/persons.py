"""Join the person register to the adult interviews, harmonising codes across survey waves.

Each record is projected to a few harmonised codes before the shuffle. The many 0/1 indicator columns
that analysts use are derived from those codes afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.codebook import (
    ADULT_DETAIL,
    EDUCATION_LEVELS,
    FEMALE,
    FLAG_NOT_APPLICABLE,
    PERSON_KEY,
    PERSON_REGISTER,
)
from hearthline.functions.columns import alias_expressions
from hearthline.functions.recodes import (
    switch_by_year,
    if_else_or_null,
    dummy,
    household_of,
    is_in,
    sentinel_to_null,
)
from hearthline.harmonise.activity import pack_activity_months
from hearthline.operators.linking import outer_join_deduplicated
from hearthline.sources.tables import RecordTables

# Birth country and nationality moved from the interview to the register in this wave.
_ORIGIN_IN_REGISTER_SINCE = 2021

_REGISTER_CODES = {
    "survey_year": "rb010",
    "indiv_id": "rb030",
    "registered": "true",
    "indiv_factor": "rb050",
    "birth_year": "rb080",
    "sex_code": "rb090",
    "low_job": sentinel_to_null("vrlowjob", 9),
    "eu2020": "vreu2020",
    "country": switch_by_year("rb010", "NULL", {_ORIGIN_IN_REGISTER_SINCE: "rb280"}),
    "nation": switch_by_year("rb010", "NULL", {_ORIGIN_IN_REGISTER_SINCE: "rb290"}),
}

_NEVER_WORKED = switch_by_year("pb010", "pl015 = 2", {2021: "pl016 = 1"})
_OCCUPATION = switch_by_year(
    "pb010", "pl050", {2011: "pl051", 2021: "coalesce(pl051a, pl051b)"}
)
_INTERVIEW_CODES = {
    "survey_year": "pb010",
    "indiv_id": "pb030",
    "interviewed": "true",
    "adult_factor": "pb040",
    "partner": dummy("pb190 = 2 OR pb200 IN (1, 2)"),
    "bad_health": dummy("ph010 IN (4, 5)"),
    "country": switch_by_year("pb010", "pb210", {_ORIGIN_IN_REGISTER_SINCE: "NULL"}),
    "nation": switch_by_year("pb010", "pb220a", {_ORIGIN_IN_REGISTER_SINCE: "NULL"}),
    "educ": switch_by_year(
        "pb010",
        f"IF(pe040_f = {FLAG_NOT_APPLICABLE}, 0, pe040)",
        {2014: "int(floor(pe040 / 100))", 2021: "int(floor(pe041 / 100))"},
    ),
    "never_worked": dummy(_NEVER_WORKED),
    "exper": if_else_or_null(_NEVER_WORKED, "0", "pl200"),
    "white_collar": dummy(f"{_OCCUPATION} BETWEEN 10 AND 39"),
    "tally": pack_activity_months(),
}


def origin_conditions(code: str) -> dict[str, str]:
    """Return a SQL predicate for each origin category of a birth country or nationality code."""
    return {"home": f"{code} = 1", "eu": f"{code} = 2", "other": f"{code} > 2"}


# Columns derived from the harmonised codes, grouped as they are published.
AGE = "(survey_year - birth_year)"
DEMOGRAPHICS = {
    "indiv_factor": "indiv_factor",
    "birth_year": "birth_year",
    "age": AGE,
    "female": dummy(f"sex_code = {FEMALE}"),
}
EXCLUSION = {"low_job": "low_job", "eu2020": "eu2020"}
ORIGIN_AND_FAMILY = {"partner": "partner", "bad_health": "bad_health"} | {
    f"{code}_{origin}": dummy(condition)
    for code in ("country", "nation")
    for origin, condition in origin_conditions(code).items()
}
EDUCATION = {
    f"educ_{group}": dummy(is_in("educ", levels))
    for group, levels in EDUCATION_LEVELS.items()
}
WORK_HISTORY = {
    "never_worked": "never_worked",
    "exper": "exper",
    "white_collar": "white_collar",
}


def select_register_codes(records: RecordTables, **extra_exprs: str) -> DataFrame:
    """Select the harmonised codes and any extra expressions from the person register, without deduplicating."""
    return records[PERSON_REGISTER].selectExpr(
        *alias_expressions(_REGISTER_CODES | extra_exprs)
    )


def select_register_origins(records: RecordTables) -> DataFrame:
    """Filter ``select_register_codes`` to the waves whose register includes birth country and nationality."""
    return select_register_codes(records).filter(
        f"survey_year >= {_ORIGIN_IN_REGISTER_SINCE}"
    )


def select_interview_codes(records: RecordTables, **extra_exprs: str) -> DataFrame:
    """Select the harmonised codes and any extra expressions from the adult interviews, without deduplicating."""
    return records[ADULT_DETAIL].selectExpr(
        *alias_expressions(_INTERVIEW_CODES | extra_exprs)
    )


def join_person_records(*dfs: DataFrame) -> DataFrame:
    """Outer join the inputs to one row per person and add ``hh_id``. Unused columns are pruned from the scan."""
    return outer_join_deduplicated(dfs, PERSON_KEY).selectExpr(
        "*", f"{household_of('indiv_id')} AS hh_id"
    )


def build_persons(records: RecordTables, *extra_dfs: DataFrame) -> DataFrame:
    """Outer join the register, interviews and ``extra_dfs``. ``registered`` and ``interviewed`` are true or null."""
    return join_person_records(
        select_register_codes(records), select_interview_codes(records), *extra_dfs
    )


def build_individual_table(records: RecordTables) -> DataFrame:
    """Build the table of registered people. ``child`` flags those without an adult interview, regardless of age."""
    attributes = DEMOGRAPHICS | EXCLUSION | {"child": dummy("interviewed IS NULL")}
    return (
        build_persons(records)
        .filter("registered")
        .selectExpr(*PERSON_KEY, "hh_id", *alias_expressions(attributes))
    )


def build_adult_table(records: RecordTables) -> DataFrame:
    """Build the table of interviewed adults. Register columns are null for adults missing from the register."""
    attributes = (
        DEMOGRAPHICS
        | EXCLUSION
        | ORIGIN_AND_FAMILY
        | {"educ": "educ"}
        | EDUCATION
        | WORK_HISTORY
    )
    return (
        build_persons(records)
        .filter("interviewed")
        .selectExpr(
            *PERSON_KEY, "hh_id", "adult_factor", *alias_expressions(attributes)
        )
    )
