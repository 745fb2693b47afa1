"""Jobs on the monthly activity calendars. The twelve months stay in wide format until after the last shuffle."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import ADULT_DETAIL, PERSON_KEY, YEAR
from hearthline.functions.aggregates import share_of_total
from hearthline.functions.columns import columns, alias_expressions, explode_rows
from hearthline.functions.recodes import classify, is_in
from hearthline.harmonise import activity
from hearthline.harmonise.activity import (
    MONTHS,
    build_activity_calendars,
    month_activity,
    month_code,
    unpack_activity_months,
)
from hearthline.harmonise.members import PERSON_YEARS, aggregate_by_household
from hearthline.harmonise.persons import (
    AGE,
    select_interview_codes,
    join_person_records,
    select_register_codes,
)
from hearthline.sources.tables import read_records


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve rows per adult with each month's raw code and activity label, null where unknown.

    The long format supports analysis by month. Codes 6 and 7 swapped meanings in 2009, so compare
    waves by ``activity`` rather than by code.
    """
    calendars = build_activity_calendars(
        read_records(spark, data_dir)[ADULT_DETAIL], month_code
    )
    months = calendars.selectExpr(
        *PERSON_KEY, f"posexplode(array({', '.join(MONTHS)})) AS (place, activity_code)"
    )
    activity_label = activity.activity_name(
        activity.activity_index(YEAR, "activity_code")
    )
    return months.selectExpr(
        *PERSON_KEY,
        "place + 1 AS month_no",
        "activity_code",
        f"{activity_label} AS activity",
    )


def activity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months each adult spent in each of seven activities.

    Months with unknown codes are ignored, so the seven counts may sum to less than twelve.
    """
    people = join_person_records(select_interview_codes(read_records(spark, data_dir)))
    return people.selectExpr(
        *PERSON_KEY, *alias_expressions(unpack_activity_months("tally"))
    )


def household_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the person-years each household's adults spent in each of seven activities.

    Two adults who each worked half the year contribute one person-year, which makes households of
    different sizes comparable.
    """
    return aggregate_by_household(
        join_person_records(select_interview_codes(read_records(spark, data_dir))),
        PERSON_YEARS,
    )


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted month-to-month activity transitions, including self-transitions.

    ``probability`` is a transition's share of all transitions from the same activity in that wave. A
    transition requires a known activity in both months and a positive weight.
    """
    calendars = build_activity_calendars(
        read_records(spark, data_dir)[ADULT_DETAIL].filter("pb040 > 0"), month_activity
    )
    transitions = calendars.selectExpr(
        YEAR,
        "adult_factor",
        explode_rows(
            *(
                {"old": from_month, "new": to_month}
                for from_month, to_month in pairwise(MONTHS)
            )
        ),
    )
    aggregations = {"n_moves": "count(*)", "weighted_moves": "sum(adult_factor)"}
    transition_counts = transitions.groupBy(YEAR, "old", "new").agg(
        *columns(aggregations)
    )
    return transition_counts.filter("old IS NOT NULL AND new IS NOT NULL").selectExpr(
        YEAR,
        f"{activity.activity_name('old')} AS from_activity",
        f"{activity.activity_name('new')} AS to_activity",
        "n_moves",
        "weighted_moves",
        f"{share_of_total('weighted_moves', [YEAR, 'old'])} AS probability",
    )


def unemployment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell of consecutive unemployed months with its start month, duration and outcome.

    A spell that lasts into December is ``ongoing`` (right-censored), since waves can't be linked. A
    month with an unknown code ends a spell.
    """
    unemployed_index = activity.ACTIVITIES.index("unem")
    ever_unemployed = (
        activity.count_months(lambda coding, code: is_in(code, coding.codes["unem"]))
        + " > 0"
    )
    calendars = build_activity_calendars(
        read_records(spark, data_dir)[ADULT_DETAIL].filter(ever_unemployed),
        month_activity,
    )
    # Pad both ends of the year with false so that every spell has a start and an end.
    unemployment_flags = ", ".join(
        ["false", *(f"{month} <=> {unemployed_index}" for month in MONTHS), "false"]
    )
    spells = (
        calendars.selectExpr("*", f"array({unemployment_flags}) AS is_out")
        .selectExpr("*", "posexplode(is_out) AS (start_month, out_now)")
        .filter("out_now AND NOT get(is_out, start_month - 1)")
        .selectExpr(
            "*",
            "int(array_position(slice(is_out, start_month + 2, 12), false)) AS n_months",
        )
    )
    next_activity = activity.activity_name(
        f"get(array({', '.join(MONTHS)}), start_month + n_months - 1)"
    )
    outcomes = {
        "ongoing": "start_month + n_months > 12",
        "work": is_in(next_activity, activity.WORK),
        "inactive": is_in(next_activity, activity.INACTIVITY),
    }
    return spells.selectExpr(
        *PERSON_KEY,
        "start_month",
        "n_months",
        f"{classify(outcomes, 'unknown')} AS outcome",
    )


def household_work_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reported months worked by each household's working-age adults.

    Intensity below 20% is flagged as low. Working age is 18 to 59, excluding those under 25 who studied
    most of the year.
    """
    records = read_records(spark, data_dir)
    interviews = select_interview_codes(
        records,
        worked=activity.count_months(
            lambda coding, code: is_in(code, coding.work_codes)
        ),
        studied=activity.count_months(
            lambda coding, code: f"{code} = {coding.student}"
        ),
        reported=activity.count_months(lambda coding, code: f"{code} IS NOT NULL"),
    )
    working_age = join_person_records(
        select_register_codes(records), interviews
    ).filter(
        f"interviewed AND {AGE} BETWEEN 18 AND 59 AND NOT ({AGE} < 25 AND studied >= {activity.MAJORITY_MONTHS})"
    )
    aggregations = {
        "n_working_age": "count(*)",
        "months_worked": "sum(worked)",
        "months_possible": "sum(reported)",
    }
    return aggregate_by_household(working_age, aggregations).selectExpr(
        "*",
        "try_divide(months_worked, months_possible) AS intensity",
        "5 * months_worked < nullif(months_possible, 0) AS low_intensity",
    )
