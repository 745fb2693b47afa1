"""Jobs that publish one harmonised row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import PERSON_KEY
from hearthline.functions.columns import alias_expressions
from hearthline.harmonise.persons import (
    EDUCATION,
    ORIGIN_AND_FAMILY,
    WORK_HISTORY,
    build_adult_table,
    build_individual_table,
    select_interview_codes,
    join_person_records,
    select_register_codes,
    select_register_origins,
)
from hearthline.sources.tables import read_records


def individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered person's keys, weight, age, sex, exclusion flags and child flag.

    One row per person and wave. A child is anyone without an adult interview. Age is the survey year
    minus the birth year, with no adjustment.
    """
    return build_individual_table(read_records(spark, data_dir))


def children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered people with no adult interview, regardless of age, with their parents' ids.

    Their attributes are only available from the register or through their parents. Adults who were not
    interviewed are included.
    """
    records = read_records(spark, data_dir)
    people = join_person_records(
        select_register_codes(records, father_id="rb220", mother_id="rb230"),
        select_interview_codes(records),
    )
    return people.filter("interviewed IS NULL").select(
        *PERSON_KEY,
        "hh_id",
        "indiv_factor",
        "birth_year",
        "sex_code",
        "father_id",
        "mother_id",
    )


def adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join adult interviews to the register and harmonise them into 27 columns.

    Each wave is read using its own variable definitions, so the columns are comparable across years.
    Adults missing from the register are kept, with nulls in the register-derived columns.
    """
    return build_adult_table(read_records(spark, data_dir))


def adult_origin_and_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags for each adult's partnership, bad health, birth country and nationality.

    Origin comes from the interview until 2020 and from the person register afterwards. Each flag is 1,
    0, or null if it can't be determined from the responses.
    """
    records = read_records(spark, data_dir)
    people = join_person_records(
        select_register_origins(records), select_interview_codes(records)
    )
    return people.filter("interviewed").selectExpr(
        *PERSON_KEY, *alias_expressions(ORIGIN_AND_FAMILY)
    )


def adult_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise each adult's education across three coding schemes into a level and five flags.

    Levels were stored directly until 2013, then as the hundreds digit of a more detailed code, which
    moved to a different variable in 2021. A level outside 0 to 5 sets no flag.
    """
    people = join_person_records(select_interview_codes(read_records(spark, data_dir)))
    return people.selectExpr(*PERSON_KEY, "educ", *alias_expressions(EDUCATION))


def adult_work_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each adult ever worked, their years of experience and their white-collar status.

    Those who never worked have no years of experience. From 2021 the last job is used as a fallback
    when there is no current job.
    """
    return join_person_records(
        select_interview_codes(read_records(spark, data_dir))
    ).selectExpr(*PERSON_KEY, *alias_expressions(WORK_HISTORY))
