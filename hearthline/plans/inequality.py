"""Jobs that describe how income is distributed in each wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import YEAR
from hearthline.functions.aggregates import share_of_total
from hearthline.functions.columns import (
    columns,
    literal,
    alias_expressions,
    explode_rows,
)
from hearthline.functions.income import equivalise_income
from hearthline.functions.recodes import classify
from hearthline.harmonise.incomes import build_income_sample, select_incomes
from hearthline.harmonise.regions import Regions, read_regions
from hearthline.harmonise.stored import read_households
from hearthline.operators.inequality import (
    concentration_indices,
    lorenz_ordinates,
    social_welfare,
    theil_decomposition,
)
from hearthline.operators.linking import materialize_statistics
from hearthline.operators.quantiles import weighted_quantiles
from hearthline.reports import inequality
from hearthline.sources.scratch import stage
from hearthline.sources.tables import read_records

# Lorenz ordinates within this tolerance are treated as equal.
_LORENZ_TOLERANCE = 1e-9


def wave_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's equivalised income, composition, region, and within-wave decile and quintile.

    Tied incomes share a decile, and an income on a boundary falls in the lower one. Households without
    a valid weight are excluded when computing the boundaries but are still assigned to a group.
    """
    regions = read_regions(spark, data_dir)
    households = stage(
        inequality.households_with_composition(read_records(spark, data_dir), regions)
    )
    return inequality.income_table(
        households, inequality.yearly_limits(select_incomes(households)), regions
    )


def income_decile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven exact decile boundaries per wave, treating fractional weights as frequencies.

    Boundaries 0 and 10 are the minimum and maximum. Boundaries repeat where many people have the same
    income.
    """
    limits = inequality.yearly_limits(
        build_income_sample(read_households(spark, data_dir))
    )
    return limits.selectExpr(YEAR, "posexplode(limits) AS (limit_no, income_limit)")


def income_and_poverty_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean income and poverty risk overall and by sex, using a common poverty line.

    Income is pooled within a household, so differences by sex reflect only household composition.
    The weight for each sex is the household weight times the number of members of that sex.
    """
    return inequality.by_sex(
        inequality.against_median_line(_read_sample_with_sex_weights(spark, data_dir))
    )


def sex_share_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all women, and of all men, in each income decile.

    Each column sums to 1 per wave, so a share above 0.1 shows where that sex is concentrated.
    """
    return inequality.sex_shares(
        inequality.in_deciles(_read_sample_with_sex_weights(spark, data_dir))
    )


def poverty_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean poverty gap and the inequality among the poor for each wave.

    The gap is averaged over the whole population, with 0 for those who aren't poor.
    """
    return inequality.depth(
        inequality.against_median_line(
            build_income_sample(read_households(spark, data_dir))
        )
    )


def gini_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact weighted Gini index for each wave.

    Zero and negative incomes are included, so the index can exceed 1. It is null when incomes sum to 0.
    """
    return inequality.yearly_gini(build_income_sample(read_households(spark, data_dir)))


def gini_by_income_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each wave's Gini index into market income, pensions and other benefits.

    Households with missing transfers are excluded. A source's ``contribution`` is its income share
    times its ``concentration`` index ranked by total income, and the three sum to the Gini index
    (Lerman and Yitzhaki, 1985). ``marginal_effect`` is the derivative of the index with respect to a
    uniform proportional increase in that source.
    """
    source_exprs = {
        "market": "hh_inc - hh_trp",
        "pensions": "hh_trp - hh_tr",
        "benefits": "hh_tr",
    }
    households = read_households(spark, data_dir).dropna(subset=["hh_tr", "hh_trp"])
    sample = build_income_sample(
        households,
        *alias_expressions(
            {
                name: equivalise_income(source_exprs[name], "hh_cunits")
                for name in source_exprs
            }
        ),
    )
    indices = concentration_indices(
        sample, "inc_cu", "people", {name: name for name in source_exprs}, [YEAR]
    )
    total_mean, total_concentration = (
        " + ".join(f"{measure}_{name}" for name in source_exprs)
        for measure in ("mean", "concentration")
    )
    source_rows = [
        {
            "source": literal(name),
            "inc_share": f"try_divide(mean_{name}, {total_mean})",
            "concentration": f"try_divide(concentration_{name}, mean_{name})",
            "contribution": f"try_divide(concentration_{name}, {total_mean})",
        }
        for name in source_exprs
    ]
    decomposition = indices.selectExpr(
        YEAR,
        explode_rows(*source_rows),
        f"try_divide({total_concentration}, {total_mean}) AS gini",
    )
    return decomposition.selectExpr(
        "*", "contribution - inc_share * gini AS marginal_effect"
    )


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's weighted rank and Lorenz curve point within its wave, breaking ties by id.

    ``pop_share`` is taken at the midpoint of the household's own weight, and ``inc_share`` includes its
    own income.
    """
    return inequality.lorenz(
        build_income_sample(read_households(spark, data_dir), "hh_id")
    )


def quantile_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population and mean income of each decile and quintile.

    Tied incomes stay in the same group, so groups differ in size and a group may be missing.
    """
    return inequality.group_means(
        inequality.in_deciles(build_income_sample(read_households(spark, data_dir)))
    )


def s80_s20_and_palma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the S80/S20 and Palma ratios for each wave.

    S80/S20 divides the mean of the top quintile by that of the bottom one. Palma divides the mean of
    the top decile by the sum of the four lowest decile means.
    """
    return inequality.ratios(
        inequality.in_deciles(build_income_sample(read_households(spark, data_dir)))
    )


def income_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the income shares of the bottom 20, 40 and 50% and the top 20, 10 and 1% in each wave.

    A household on a boundary is split, so the groups have exactly these sizes. Here ``s80_s20`` and
    ``palma`` are ratios of the shares, as statistical offices publish them, and are null unless the
    bottom share is positive. Waves with non-positive total income are excluded.
    """
    bottom_cutoffs = {f"bottom_{pct}": pct for pct in (20, 40, 50)}
    top_cutoffs = {f"top_{pct}": 100 - pct for pct in (20, 10, 1)}
    cutoffs = {name: pct / 100 for name, pct in (bottom_cutoffs | top_cutoffs).items()}
    sample = build_income_sample(read_households(spark, data_dir))
    ordinates = lorenz_ordinates(
        sample, "inc_cu", "people", list(cutoffs.values()), [YEAR]
    ).filter("total_income > 0")
    cumulative_shares = {
        name: f"max(IF(pop_share = {literal(cutoff)}, inc_share, NULL))"
        for name, cutoff in cutoffs.items()
    }
    shares = ordinates.groupBy(YEAR).agg(
        *columns(
            cumulative_shares
            | {name: f"1 - {cumulative_shares[name]}" for name in top_cutoffs}
        )
    )

    def ratio_expr(top: str, bottom: str) -> str:
        return f"IF({bottom} > {literal(_LORENZ_TOLERANCE)}, {top} / {bottom}, NULL)"

    ratios = {
        "s80_s20": ratio_expr("top_20", "bottom_20"),
        "palma": ratio_expr("top_10", "bottom_40"),
    }
    return shares.selectExpr("*", *alias_expressions(ratios))


def origin_share_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the population by household head's origin and income decile, with shares of each total."""
    sample = build_income_sample(
        read_households(spark, data_dir, with_origin=True), "origin"
    )
    grouped = (
        inequality.in_deciles(sample)
        .filter("decile IS NOT NULL")
        .groupBy(YEAR, "origin", "decile")
    )
    return grouped.agg(
        *columns({"n_households": "count(*)", "people": "sum(people)"})
    ).selectExpr(
        "*",
        f"{share_of_total('people', [YEAR, 'origin'])} AS share_of_origin",
        f"{share_of_total('people', [YEAR, 'decile'])} AS share_of_decile",
    )


def growth_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth incidence curve: income growth since the previous wave at every fifth percentile."""
    percentiles = range(5, 100, 5)
    sample = build_income_sample(read_households(spark, data_dir))
    quantiles = weighted_quantiles(
        sample,
        "inc_cu",
        "people",
        [percentile / 100 for percentile in percentiles],
        [YEAR],
    )
    window = "OVER (PARTITION BY place ORDER BY survey_year)"
    lagged = quantiles.selectExpr(
        YEAR, "posexplode(quantiles) AS (place, income)"
    ).selectExpr(
        YEAR,
        f"{percentiles.start} + {percentiles.step} * place AS pct",
        f"lag(survey_year) {window} AS prev_year",
        "income",
        f"lag(income) {window} AS prev_income",
    )
    growth = "IF(prev_income > 0, income / prev_income - 1, NULL)"
    return lagged.filter("prev_year IS NOT NULL").selectExpr("*", f"{growth} AS growth")


def gini_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted Gini index per region and wave, numbered in report order.

    Ranks are computed within each region. Unknown region codes are grouped into a null region, sorted last.
    """
    households, regions = _read_households_and_regions(spark, data_dir)
    return inequality.regional_gini(
        build_income_sample(households, "region_no"), regions
    )


def bottom_decile_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's population in the national bottom income decile.

    The boundary is national, so a share above 0.1 means low incomes are overrepresented in the region.
    """
    households, regions = _read_households_and_regions(spark, data_dir)
    return inequality.bottom_decile(
        inequality.in_deciles(build_income_sample(households, "region_no")), regions
    )


def regional_inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each wave's Theil index of positive incomes into within- and between-region components.

    Across a wave's rows, ``within_part`` and ``between_part`` sum to its index. Equalising regional
    means would remove only the between-region component.
    """
    households, regions = _read_households_and_regions(spark, data_dir)
    decomposition = theil_decomposition(
        select_incomes(households, "region_no"), "inc_cu", "people", "region_no", [YEAR]
    )
    return regions.labelled(decomposition)


def social_welfare_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean positive income and inequality-adjusted welfare measures.

    Each measure is an equally distributed equivalent income: Sen's, and Atkinson's at three levels of
    inequality aversion.
    """
    households, regions = _read_households_and_regions(spark, data_dir)
    welfare = social_welfare(
        build_income_sample(households, "region_no"),
        "inc_cu",
        "people",
        [YEAR, "region_no"],
    )
    return regions.labelled(welfare.withColumnRenamed("mean", "inc_mean"))


def regional_lorenz_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pair of regions for Lorenz dominance or crossing curves at the nine inner deciles.

    Each region is aggregated to nine points before the self-join, so the join size depends on the
    number of regions rather than the number of households.
    """
    households, regions = _read_households_and_regions(spark, data_dir)
    sample = build_income_sample(
        households.filter("region_no IS NOT NULL"), "region_no"
    )
    ordinates = lorenz_ordinates(
        sample,
        "inc_cu",
        "people",
        [decile / 10 for decile in range(1, 10)],
        [YEAR, "region_no"],
    )
    curves = materialize_statistics(
        regions.labelled(ordinates.filter("total_income > 0"))
    )
    curves_a, curves_b = (
        curves.selectExpr(
            YEAR, "pop_share", f"region AS region_{side}", f"inc_share AS {side}"
        )
        for side in "ab"
    )
    aggregations = {
        "n_a_above": f"int(count_if(a - b > {literal(_LORENZ_TOLERANCE)}))",
        "n_b_above": f"int(count_if(b - a > {literal(_LORENZ_TOLERANCE)}))",
        "distance": "max(abs(a - b))",
    }
    pairs = curves_a.join(curves_b, [YEAR, "pop_share"]).filter("region_a < region_b")
    comparisons = pairs.groupBy(YEAR, "region_a", "region_b").agg(
        *columns(aggregations)
    )
    dominance_conditions = {
        "cross": "n_a_above > 0 AND n_b_above > 0",
        "a": "n_a_above > 0",
        "b": "n_b_above > 0",
    }
    return comparisons.selectExpr(
        "* EXCEPT (distance)",
        f"{classify(dominance_conditions, 'equal')} AS verdict",
        "IF(n_a_above + n_b_above > 0, distance, 0D) AS max_distance",
    )


def _read_households_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Regions]:
    regions = read_regions(spark, data_dir)
    return read_households(spark, data_dir, regions), regions


def _read_sample_with_sex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_income_sample(
        inequality.households_with_composition(read_records(spark, data_dir)),
        *inequality.SEX_WEIGHTS,
    )
