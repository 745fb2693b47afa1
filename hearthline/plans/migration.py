"""Jobs that analyse poverty by migration background. A household's origin is its head's birthplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import YEAR
from hearthline.functions.aggregates import (
    share_of_total,
    strict,
    weighted_mean,
    weighted_share,
)
from hearthline.functions.columns import columns, alias_expressions
from hearthline.functions.recodes import dummy, household_of, translate
from hearthline.harmonise.activity import WORK
from hearthline.harmonise.households import HEAD_ORIGIN
from hearthline.harmonise.incomes import build_income_sample
from hearthline.harmonise.persons import (
    select_interview_codes,
    join_person_records,
    select_register_codes,
)
from hearthline.harmonise.stored import read_households, read_households_with_heads
from hearthline.operators.decomposition import (
    decompose_matched_gap,
    decompose_shift_share,
)
from hearthline.reports.poverty import with_yearly_poverty_terms
from hearthline.sources.tables import read_records

# Covariates for exact matching of households. Null is treated as a separate category.
_MATCHED_TRAITS = {
    "size_class": "IF(hh_size > 4, 4, hh_size)",
    "head_age_group": "int(head_age >= 45) + int(head_age >= 65)",
    "head_schooling": "head_educ_sec_hi + 2 * head_educ_sup",
    "any_unemployment": "hh_unem > 0",
}

# Hardship indicators used in addition to income poverty.
_HARDSHIP_INDICATORS = {
    "deprivation": "CASE hh_matdep WHEN 0 THEN 0 WHEN 1 THEN 1 END",
    "joblessness": dummy(
        " + ".join(f"hh_{activity}" for activity in (*WORK, "retired")) + " = 0"
    ),
    "low_education": dummy("hh_educ_sec_hi + hh_educ_sup = 0"),
    "bad_health": dummy("hh_bad_health > 0"),
}


def poverty_change_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each wave's change in poverty into within-origin and composition effects (shift-share)."""
    sample = with_yearly_poverty_terms(
        build_income_sample(
            read_households(spark, data_dir, with_origin=True), "origin"
        )
    )
    decomposition = decompose_shift_share(sample, "pov", "people", YEAR, "origin")
    return decomposition.withColumnsRenamed(
        {"prev_period": "prev_year", "rate": "pov", "prev_rate": "prev_pov"}
    )


def migrant_poverty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wave's poverty rate gap between foreign-born and native-born heads, before and after matching.

    Households are matched on size, unemployment, and the head's age and education. Unlike
    ``migrant_income_gap``, this is nonparametric and only compares households on the common support.
    """
    is_foreign_born = "CASE WHEN head_country_home = 1 THEN false WHEN head_country_eu + head_country_other = 1 THEN true END"
    sample = build_income_sample(
        read_households_with_heads(spark, data_dir),
        *alias_expressions(_MATCHED_TRAITS | {"abroad": is_foreign_born}),
    )
    gaps = decompose_matched_gap(
        with_yearly_poverty_terms(sample),
        "pov",
        "people",
        "abroad",
        list(_MATCHED_TRAITS),
        [YEAR],
    )
    return gaps.withColumnsRenamed(
        {"rate_focus": "pov_abroad", "rate_others": "pov_home"}
    )


def multidimensional_poverty(
    spark: SparkSession, data_dir: str, cutoff: int = 2
) -> DataFrame:
    """Compute multidimensional poverty by wave and origin, following Alkire and Foster (2011).

    A household is poor if it has at least ``cutoff`` of five hardships: income poverty, severe
    deprivation, no month of work or retirement, no adult with upper secondary education, and an adult
    in bad health. Households with any null indicator are excluded. ``intensity`` is the mean share of
    hardships among the poor, and ``adjusted`` is ``headcount`` times ``intensity``. The ``from_``
    columns break ``adjusted`` down by hardship.
    """
    households = read_households_with_heads(spark, data_dir)
    sample = build_income_sample(
        households, *alias_expressions(_HARDSHIP_INDICATORS | {"origin": HEAD_ORIGIN})
    )
    indicators = ["low_income", *_HARDSHIP_INDICATORS]
    complete_cases = (
        with_yearly_poverty_terms(sample)
        .withColumnRenamed("pov", "low_income")
        .dropna(subset=indicators)
    )
    flagged = complete_cases.selectExpr(
        "*", f"{' + '.join(indicators)} >= {cutoff} AS is_poor"
    )
    contributions = {
        f"from_{name}": weighted_mean(
            f"int(is_poor) * {name} / {len(indicators)}", "people"
        )
        for name in indicators
    }
    headcount = weighted_share("is_poor", "people")
    adjusted = " + ".join(contributions.values())
    summary = {
        "n_households": "count(*)",
        "headcount": headcount,
        "intensity": f"try_divide({adjusted}, {headcount})",
        "adjusted": adjusted,
    }
    return flagged.groupBy(YEAR, "origin").agg(*columns(summary | contributions))


def couples_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count couples by wave and number of foreign-born partners, with the share that have the same education level.

    A couple is two members of a household, both with a positive weight, who list each other as
    partner. Its weight is the mean of their weights. Both partners derive the same grouping key from
    their sorted ids, so an aggregation pairs them without a self-join.
    """
    records = read_records(spark, data_dir)
    partnered = select_register_codes(records, partner_id="rb240").filter(
        "indiv_factor > 0 AND partner_id IS NOT NULL"
    )
    people = join_person_records(partnered, select_interview_codes(records)).filter(
        f"{household_of('partner_id')} = hh_id"
    )
    with_couple_key = people.selectExpr(
        "*",
        "least(indiv_id, partner_id) AS one",
        "greatest(indiv_id, partner_id) AS other",
    )
    couple_aggregations = {
        "n_partners": "count(*)",
        "weight": "avg(indiv_factor)",
        "n_abroad": strict("sum", "IF(country >= 1, int(country > 1), NULL)"),
        "same_educ": f"{strict('min', 'educ')} = max(educ)",
    }
    couples = (
        with_couple_key.groupBy(YEAR, "one", "other")
        .agg(*columns(couple_aggregations))
        .filter("n_partners = 2")
    )
    origin = translate("n_abroad", {0: "home", 1: "mixed", 2: "abroad"}, "unknown")
    summary = {
        "n_couples": "count(*)",
        "couples": "sum(weight)",
        "same_educ": weighted_share("same_educ", "weight"),
    }
    totals = (
        couples.selectExpr("*", f"{origin} AS origin")
        .groupBy(YEAR, "origin")
        .agg(*columns(summary))
    )
    return totals.selectExpr(
        "*", f"{share_of_total('couples', [YEAR])} AS couples_share"
    )
