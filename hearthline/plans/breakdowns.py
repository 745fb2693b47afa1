"""Jobs that break down poverty by subgroup. All groups are measured against their year's national poverty line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import (
    AGE_BANDS,
    AREA_NAMES,
    EDUCATION_LEVELS,
    FEMALE,
    HOUSEHOLD_KEY,
    MALE,
    PERSON_KEY,
    YEAR,
)
from hearthline.functions.aggregates import (
    share_of_total,
    weighted_mean,
    weighted_share,
)
from hearthline.functions.columns import columns, alias_expressions
from hearthline.functions.recodes import classify, is_in, translate
from hearthline.harmonise.activity import MAJORITY_MONTHS, WORK, unpack_activity_months
from hearthline.harmonise.households import (
    HOUSEHOLD_TYPE,
    TENURE_NAME,
    get_head_codes,
    join_household_records,
)
from hearthline.harmonise.incomes import build_income_design, build_income_sample
from hearthline.harmonise.persons import (
    AGE,
    select_interview_codes,
    join_person_records,
    build_persons,
    select_register_codes,
    select_register_origins,
)
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import read_households
from hearthline.operators.clusters import estimate_clustered_shares
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.operators.poverty import poverty_lines
from hearthline.operators.small_area import direct_rate_aggregates, shrink_rates
from hearthline.reports.poverty import (
    POVERTY_TERMS,
    with_yearly_poverty_terms,
    domain_poverty,
)
from hearthline.session import parallel_map
from hearthline.sources.scratch import stage
from hearthline.sources.tables import RecordTables, read_records

_SEX = translate("sex_code", {MALE: "M", FEMALE: "F"})
_AGE_BAND = classify(
    {
        name: f"{AGE} BETWEEN {min_age} AND {max_age}"
        for name, (min_age, max_age) in AGE_BANDS.items()
    }
)


def poverty_by_head_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the poverty rate and gap, with standard errors, by the household head's place of birth.

    The origin is ``home``, ``eu`` or ``other`` if the head is an interviewed member who reported it,
    and ``unknown`` otherwise.
    """
    design = build_income_design(
        read_households(spark, data_dir, with_origin=True), "origin"
    )
    estimates_df = domain_poverty(design, ["origin"])
    return estimates_df.select(
        YEAR, "origin", "n_households", "pov", "pov_gap", "se_pov", "se_pov_gap"
    )


def poverty_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's poverty rate against the national line (with standard error) and its regional line.

    The first rate reflects the region's income level. The second measures inequality at the bottom of
    its income distribution, regardless of local prices.
    """
    regions = read_regions(spark, data_dir)
    design = build_income_design(read_households(spark, data_dir, regions), "region_no")
    domain_cols = [YEAR, "region_no"]
    national_lines_df, regional_lines_df = parallel_map(
        spark,
        lambda group_cols: materialize_statistics(
            poverty_lines(design.units, "inc_cu", "people", group_cols)
        ),
        [[YEAR], domain_cols],
    )
    estimates_df = design.means(
        {"pov": POVERTY_TERMS["pov"]},
        domain_cols,
        where="inc_cu IS NOT NULL",
        given=join_group_statistics(
            regional_lines_df.selectExpr(*domain_cols, "pov_line AS own_line"),
            national_lines_df,
            [YEAR],
        ),
        centres={},
        own_line="max(own_line)",
        pov_own=weighted_share("inc_cu < own_line", "people"),
    ).selectExpr(
        *domain_cols, "n_rows AS n_households", "pov", "se_pov", "own_line", "pov_own"
    )
    return regions.labelled(estimates_df)


def poverty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poverty rates and shares of the poor by household type, tenure, area, and the head's sex and education.

    ``pov`` is a group's poverty rate and ``poor_share`` is its share of the poor population; the two often
    rank groups differently.
    """
    records = read_records(spark, data_dir)
    dimensions = {
        "type": f"coalesce({HOUSEHOLD_TYPE}, 'unknown')",
        "tenure": TENURE_NAME,
        "area": translate("area", AREA_NAMES, "unknown"),
        "head_sex": classify(
            {"female": f"sex_code = {FEMALE}", "male": "sex_code IS NOT NULL"},
            "unknown",
        ),
        "head_educ": classify(
            {name: is_in("educ", levels) for name, levels in EDUCATION_LEVELS.items()},
            "unknown",
        ),
    }
    sample_df = build_income_sample(
        join_household_records(records, get_head_codes(records)),
        *alias_expressions(dimensions),
    )
    totals_df = (
        with_yearly_poverty_terms(sample_df)
        .unpivot([YEAR, "people", "pov"], list(dimensions), "dimension", "category")
        .groupBy(YEAR, "dimension", "category")
        .agg(
            *columns(
                {
                    "n_households": "count(*)",
                    "everyone": "sum(people)",
                    "poor": "sum(people * pov)",
                }
            )
        )
    )
    return totals_df.selectExpr(
        "* EXCEPT (everyone, poor)",
        f"{share_of_total('everyone', [YEAR, 'dimension'])} AS people_share",
        "poor / everyone AS pov",
        f"{share_of_total('poor', [YEAR, 'dimension'])} AS poor_share",
    )


def poverty_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poverty rates by sex and age band using person weights. Unknown values are grouped under null."""
    records = read_records(spark, data_dir)
    persons_df = join_person_records(
        select_register_codes(records).filter("indiv_factor > 0")
    )
    return _person_poverty_rates(
        records,
        persons_df,
        "indiv_factor",
        {"sex": _SEX, "age_band": _AGE_BAND},
        "n_people",
    )


def poverty_design_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate poverty rates by age band, with standard errors clustered by household and stratified by region.

    Household members share a poverty status, so they carry less information than independently sampled people.
    ``design_effect`` is the factor by which clustering and unequal weights inflate the variance.
    """
    households_df = read_households(spark, data_dir, read_regions(spark, data_dir))
    households_df = with_yearly_poverty_terms(
        build_income_sample(households_df, "hh_id", "region_no")
    )
    persons_df = join_person_records(
        select_register_codes(read_records(spark, data_dir)).filter("indiv_factor > 0")
    )
    joined_df = persons_df.join(households_df, HOUSEHOLD_KEY).selectExpr(
        "*", f"{_AGE_BAND} AS age_band"
    )
    rates_df = estimate_clustered_shares(
        joined_df,
        "pov",
        "indiv_factor",
        [YEAR, "region_no"],
        "hh_id",
        [YEAR, "age_band"],
    )
    return rates_df.withColumnsRenamed(
        {"n_rows": "n_people", "n_clusters": "n_households", "share": "pov"}
    )


def in_work_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adult poverty rates by sex and main activity during the year, to measure in-work poverty.

    A main activity requires at least seven months; otherwise the year is ``mixed``. Rates use the adult
    weights, and each adult inherits their household's poverty status.
    """
    records = read_records(spark, data_dir)
    activity_months = unpack_activity_months("tally")
    activity_months = {
        "working": " + ".join(activity_months.pop(name) for name in WORK)
    } | activity_months
    group_exprs = {
        "main_activity": classify(
            {
                name: f"{n_months} >= {MAJORITY_MONTHS}"
                for name, n_months in activity_months.items()
            },
            "mixed",
        ),
        "sex": _SEX,
    }
    adults_df = build_persons(records).filter("adult_factor > 0")
    return _person_poverty_rates(
        records, adults_df, "adult_factor", group_exprs, "n_adults"
    )


def child_poverty_by_parent_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poverty rates for people under 18 by parental origin: native-born, foreign-born or mixed.

    Parents are matched by id across all households in the wave, and those of unknown origin are ignored.
    Rates use the children's person weights.
    """
    records = read_records(spark, data_dir)
    minors_df = select_register_codes(records, father_id="rb220", mother_id="rb230")
    minors_df = minors_df.filter(f"{AGE} BETWEEN 0 AND 17 AND indiv_factor > 0")
    explode_parents_expr = "explode(array(father_id, mother_id)) AS named_id"
    # Use the child's own id as the join key when the parent id is null, to avoid skew from null keys.
    parent_links_df = join_person_records(minors_df).selectExpr(
        "*", explode_parents_expr
    )
    parent_links_df = parent_links_df.selectExpr(
        "*", "coalesce(named_id, indiv_id) AS parent_id"
    )
    parent_flags_df = minors_df.selectExpr(YEAR, explode_parents_expr).selectExpr(
        YEAR, "named_id AS indiv_id", "true AS is_parent"
    )
    parents_df = join_person_records(
        select_register_origins(records),
        select_interview_codes(records),
        parent_flags_df,
    ).filter("is_parent")
    # Staging gives the parent side its own shuffle before the join, so AQE can split skewed partitions.
    parent_origins_df = stage(
        parents_df.filter("country >= 1").selectExpr(
            YEAR, "indiv_id AS parent_id", "country > 1 AS abroad"
        )
    )
    parent_abroad_expr = "IF(named_id IS NULL, NULL, abroad)"
    children_df = (
        parent_links_df.join(parent_origins_df, [YEAR, "parent_id"], "left")
        .groupBy(*PERSON_KEY, "hh_id", "indiv_factor")
        .agg(
            *columns(
                {
                    "any_abroad": f"max({parent_abroad_expr})",
                    "all_abroad": f"min({parent_abroad_expr})",
                }
            )
        )
    )
    origin_expr = classify(
        {"abroad": "all_abroad", "mixed": "any_abroad", "home": "NOT any_abroad"},
        "unknown",
    )
    return _person_poverty_rates(
        records,
        children_df,
        "indiv_factor",
        {"parent_origin": origin_expr},
        "n_children",
    )


def small_area_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute small-area shrinkage estimates of poverty rates, with errors, by year, region and head's origin.

    A direct estimate from a small sample has high variance. ``pov`` shrinks it towards
    ``pov_synthetic``, which is predicted from year, region and origin; ``direct_weight`` is the weight on
    the direct estimate and ``rmse`` is the error of the composite estimate.
    """
    regions = read_regions(spark, data_dir)
    households_df = read_households(spark, data_dir, regions, with_origin=True)
    sample_df = with_yearly_poverty_terms(
        build_income_sample(households_df, "region_no", "origin")
    )
    domains_df = sample_df.groupBy(YEAR, "region_no", "origin").agg(
        *columns({"n_households": "count(*)"} | direct_rate_aggregates("pov", "people"))
    )
    rates_df = regions.labelled(
        shrink_rates(domains_df, period=YEAR, place="region_no", kind="origin")
    )
    return rates_df.withColumnsRenamed(
        {"direct": "pov_direct", "synthetic": "pov_synthetic", "estimate": "pov"}
    )


def _person_poverty_rates(
    records: RecordTables,
    persons_df: DataFrame,
    weight_col: str,
    group_exprs: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Compute the weighted share of people in ``persons_df`` who live in a poor household, by year and group."""
    households_df = with_yearly_poverty_terms(
        build_income_sample(join_household_records(records), "hh_id")
    ).select(*HOUSEHOLD_KEY, "pov")
    joined_df = persons_df.join(households_df, HOUSEHOLD_KEY).selectExpr(
        YEAR, *alias_expressions(group_exprs), weight_col, "pov"
    )
    agg_exprs = {
        count_col: "count(*)",
        "people": f"sum({weight_col})",
        "pov": weighted_mean("pov", weight_col),
    }
    return joined_df.groupBy(YEAR, *group_exprs).agg(*columns(agg_exprs))
