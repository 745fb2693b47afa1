"""Jobs that publish the household table and its components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hearthline.codebook import (
    AGE_BANDS,
    HH_DETAIL,
    HH_REGISTER,
    HOUSEHOLD_KEY,
    WAVES,
    YEAR,
)
from hearthline.functions.aggregates import count_null_values
from hearthline.functions.columns import columns, alias_expressions
from hearthline.harmonise import households, members
from hearthline.harmonise.families import assign_families
from hearthline.harmonise.persons import (
    join_person_records,
    build_persons,
    select_register_codes,
)
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import (
    read_household_table_if_fresh,
    publish_regions,
    get_published_household_table,
)
from hearthline.operators.linking import semi_join_deduplicated
from hearthline.operators.profiling import profile_columns
from hearthline.sources.extracts import YearlyExtracts
from hearthline.sources.published import resolve_output_folder
from hearthline.sources.scratch import stage
from hearthline.sources.tables import read_records, read_table


def household_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    skip_nulls: bool = False,
    transfer_flag: str = households.TRANSFER_FLAG,
) -> DataFrame:
    """Build the harmonised 68-column base table for all analysis, with one row per household and wave.

    If ``out`` is set, the table is written there partitioned by year, along with the region lookup table, so
    estimation jobs can use ``out`` as their ``data_dir``. With ``skip_nulls``, member counts ignore missing answers.
    ``transfer_flag_audit`` lists the households affected by the choice of ``transfer_flag``.
    """
    records = read_records(spark, data_dir)
    regions = read_regions(spark, data_dir)
    households_df = households.household_table(
        records, regions, skip_nulls, transfer_flag=transfer_flag
    )
    if out is None:
        return households_df
    publish_regions(read_table(spark, data_dir, "region_codes"), out)
    return get_published_household_table(spark, out).replace(households_df).read()


def household_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each variable by wave for the codebook: null and distinct counts, range, mean and dispersion.

    Mean and dispersion are weighted by ``hh_weight``, so they describe households rather than people.
    """
    households_df = _load_or_build_households(spark, data_dir)
    return profile_columns(
        households_df,
        households_df.drop(*HOUSEHOLD_KEY, "head_id").columns,
        "hh_weight",
        [YEAR],
    )


def transfer_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose total transfers depend on which income flag, if any, is checked.

    ``trp_default`` is the household table's ``hh_trp``, and ``trp_own`` is its value with
    ``transfer_flag="hy023_f"``. Only the few mismatched interviews are shuffled.
    """
    records = read_records(spark, data_dir)
    transfer_exprs = {
        "trp_plain": "hy020 - hy023",
        "trp_default": households.social_transfers("hy023"),
        "trp_own": households.social_transfers("hy023", households.OWN_TRANSFER_FLAG),
    }
    interviews_df = records[HH_DETAIL].selectExpr(
        "hb010 AS survey_year",
        "hb030 AS hh_id",
        "hy022_f",
        "hy023_f",
        *alias_expressions(transfer_exprs),
    )
    mismatched_df = stage(
        interviews_df.filter(
            "NOT (trp_plain <=> trp_default AND trp_plain <=> trp_own)"
        ).distinct()
    )
    register_keys_df = records[HH_REGISTER].selectExpr(
        "db010 AS survey_year", "db030 AS hh_id"
    )
    return mismatched_df.join(
        semi_join_deduplicated(register_keys_df, mismatched_df.select(*HOUSEHOLD_KEY)),
        HOUSEHOLD_KEY,
    )


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's region, area, size, type, income, social transfers and official flags.

    There is one row per household in the register, with nulls if it has no interview. ``hh_tr`` excludes
    pensions from the transfers and ``hh_trp`` includes them.
    """
    regions = read_regions(spark, data_dir)
    joined_df = households.join_household_records(
        read_records(spark, data_dir), regions=regions
    )
    return joined_df.selectExpr(
        *HOUSEHOLD_KEY, *alias_expressions(households.profile_columns(regions))
    )


def housing_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags for owned, rented, rent-free and mortgaged homes, harmonised across three questionnaires.

    Since 2011 the tenure question covers mortgages. In earlier waves, an owner is treated as having a mortgage
    if the mortgage arrears question applied.
    """
    return households.join_household_records(read_records(spark, data_dir)).select(
        *HOUSEHOLD_KEY, *households.TENURE
    )


def household_adult_counts(
    spark: SparkSession, data_dir: str, skip_nulls: bool = False
) -> DataFrame:
    """Count each household's interviewed adults by sex, education, health and work history.

    A missing answer from any adult makes the affected count null to avoid a silent undercount, unless
    ``skip_nulls`` is set.
    """
    adults_df = build_persons(read_records(spark, data_dir)).filter("interviewed")
    return members.aggregate_by_household(adults_df, members.adult_counts(skip_nulls))


def household_ages(
    spark: SparkSession, data_dir: str, skip_nulls: bool = False
) -> DataFrame:
    """Compute each household's mean age and its number of members aged under 5, 5 to 14, and 65 or over.

    A missing birth year for any member makes all four values null, unless ``skip_nulls`` is set.
    """
    persons_df = join_person_records(
        select_register_codes(read_records(spark, data_dir))
    )
    return members.aggregate_by_household(persons_df, members.age_structure(skip_nulls))


def household_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household with its head's attributes and the share of the year they spent in each activity.

    Attributes are populated only if the head is an interviewed member of the household. Activity shares are
    populated even if the head lives elsewhere.
    """
    return households.build_head_table(read_records(spark, data_dir))


def sex_age_composition(
    spark: SparkSession, data_dir: str, bands: Mapping[str, tuple[int, int]] = AGE_BANDS
) -> DataFrame:
    """Count each household's members by sex and age band (five bands by default).

    These counts are used to derive statistics by sex from household rows. A count is null if a member of
    unknown sex or age band might belong to it. ``bands`` maps each band to its inclusive age range.
    """
    return members.build_household_composition(read_records(spark, data_dir), bands)


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to a family within their household, using father, mother and partner links.

    A household may contain several families, such as lodgers and their hosts. A family is identified by its
    lowest person id, and links to people outside the household are ignored.
    """
    return assign_families(read_records(spark, data_dir))


def export_yearly_extracts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    years: Sequence[int] = WAVES,
) -> DataFrame:
    """Publish the household table as one CSV extract per year, then read each extract back and summarise it.

    The counts and sums are control totals to deliver with the files. A rerun overwrites the extracts
    for ``years`` at ``extracts/year=<year>`` and leaves other years unchanged.
    """
    extracts = YearlyExtracts(spark, f"{resolve_output_folder(spark, out)}/extracts")
    exported_df = extracts.replace_partitions(
        _load_or_build_households(spark, data_dir), years
    ).read(years)
    agg_exprs = {
        "n_rows": "count(*)",
        "n_null_cells": count_null_values(exported_df.columns),
        "total_weight": "sum(hh_weight)",
        "total_income": "sum(hh_inc)",
    }
    years_df = spark.range(1, numPartitions=1).select(
        explode(lit(sorted({*years}))).alias(YEAR)
    )
    control_totals_df = years_df.join(
        exported_df.groupBy(YEAR).agg(*columns(agg_exprs)), YEAR, "left"
    )
    return control_totals_df.fillna(0, ["n_rows", "n_null_cells"])


def _load_or_build_households(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_df = read_household_table_if_fresh(spark, data_dir)
    return household_table(spark, data_dir) if stored_df is None else stored_df
