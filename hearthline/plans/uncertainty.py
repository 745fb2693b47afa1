"""Jobs that estimate sampling error, and check and calibrate the survey weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import HOUSEHOLD_KEY, YEAR
from hearthline.functions.aggregates import share_of_total, strict
from hearthline.functions.columns import columns, literal, alias_expressions
from hearthline.functions.income import equivalise_income
from hearthline.functions.student import NORMAL_95
from hearthline.harmonise.households import join_household_records
from hearthline.harmonise.incomes import (
    INCOME_PER_PERSON,
    build_income_design,
    build_income_sample,
)
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import read_households
from hearthline.operators.linearisation import (
    gini_standard_error,
    poverty_rate_standard_error,
)
from hearthline.operators.linking import union_by_name
from hearthline.operators.raking import rake_to_pooled_margins
from hearthline.operators.replication import (
    FULL_SAMPLE_REPLICATE,
    GroupJackknife,
    PoissonBootstrap,
    ReplicationScheme,
    replicate_indicators,
)
from hearthline.session import parallel_map, run_in_parallel
from hearthline.sources.scratch import stage
from hearthline.sources.tables import read_records

_LARGEST_SIZE_CLASS = 5
_EQUIVALISED_AMOUNTS = {
    f"{amount}_cu": equivalise_income(f"hh_{amount}", "hh_cunits")
    for amount in ("inc", "tr", "trp")
}


def domain_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean income and its design-based standard error by year, region and area type.

    Domains are estimated from the full design rather than a filtered sample, because their sample sizes
    are themselves random.
    """
    regions = read_regions(spark, data_dir)
    design = build_income_design(
        join_household_records(read_records(spark, data_dir), regions=regions),
        "region_no",
        "area",
    )
    means_df = design.means(
        {"inc_mean": "inc_cu"}, [YEAR, "region_no", "area"], where="inc_cu IS NOT NULL"
    )
    return regions.labelled(means_df.withColumnRenamed("n_rows", "n_households"))


def joint_survey_means(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = (*_EQUIVALISED_AMOUNTS, "hh_arope", "hh_matdep"),
) -> DataFrame:
    """Estimate the yearly means of several variables and their pairwise covariances, using complete cases.

    The covariances give the standard error of a difference or ratio of those means. Each variable is a household
    column, or ``inc_cu``, ``tr_cu`` or ``trp_cu`` for income or transfers per consumption unit.
    """
    value_exprs = {name: _EQUIVALISED_AMOUNTS.get(name, name) for name in variables}
    design = build_income_design(
        read_households(spark, data_dir),
        *(f"{expr} AS value_{name}" for name, expr in value_exprs.items()),
    )
    covariances_df = design.covariances(
        {name: f"value_{name}" for name in value_exprs}, [YEAR]
    )
    return covariances_df.withColumnRenamed("n_rows", "n_households")


def quantile_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate design-based standard errors of each year's median income and per-person deciles.

    Uses Woodruff's method. The standard error is null when the sample is too small for a confidence
    interval around the quantile.
    """
    design = build_income_design(
        read_households(spark, data_dir), f"{INCOME_PER_PERSON} AS inc_pc"
    )
    percentiles = {"inc_cu": [50], "inc_pc": range(10, 100, 10)}

    def compute_standard_errors(measure: str) -> DataFrame:
        errors_df = design.quantile_errors(
            measure, [percent / 100 for percent in percentiles[measure]], [YEAR]
        )
        label_exprs = {
            "measure": literal(measure),
            "pct": "int(rint(100 * probability))",
        }
        return errors_df.selectExpr(
            YEAR, *alias_expressions(label_exprs), "estimate", "se"
        )

    return union_by_name(parallel_map(spark, compute_standard_errors, percentiles))


def linearised_indicator_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate linearised standard errors of each wave's poverty rate and Gini index.

    Accounts for the poverty line being estimated, and requires no replicates.
    """
    design = build_income_design(read_households(spark, data_dir), "hh_id")
    error_dfs = run_in_parallel(
        spark,
        lambda: poverty_rate_standard_error(design, "inc_cu", [YEAR]).selectExpr(
            "*", "'pov' AS indicator"
        ),
        lambda: gini_standard_error(design, "inc_cu", "hh_id", [YEAR]).selectExpr(
            "*", "'gini' AS indicator"
        ),
    )
    return union_by_name(error_dfs).select(YEAR, "indicator", "estimate", "se")


def jackknife_indicator_errors(
    spark: SparkSession, data_dir: str, n_groups: int = 20
) -> DataFrame:
    """Estimate delete-a-group jackknife standard errors of each wave's poverty rate and Gini index.

    Groups are assigned by household id. Each replicate drops one group and recomputes the poverty line.
    The method is deterministic, so the results are reproducible.
    """
    replicates_df = _compute_replicate_estimates(
        spark, data_dir, "hh_id", GroupJackknife(n_groups)
    )
    has_dropped_rows = "n_rows < n_full"
    agg_exprs = {
        # Dropping a wave's only group leaves no rows, so there is no replicate to count.
        "n_groups": f"int(greatest(count_if({has_dropped_rows}), 1))",
        "estimate": "max(estimate)",
        "squares": strict("sum", "pow(value - estimate, 2)", where=has_dropped_rows),
    }
    totals_df = replicates_df.groupBy(YEAR, "indicator").agg(*columns(agg_exprs))
    return totals_df.selectExpr(
        "* EXCEPT (squares)", "sqrt((n_groups - 1) / n_groups * squares) AS se"
    )


def bootstrap_indicator_intervals(
    spark: SparkSession, data_dir: str, n_replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate bootstrap standard errors and 95% confidence intervals of each wave's poverty rate and Gini index.

    Each replicate recomputes the poverty line. Each household is drawn a Poisson(1) number of times, which
    needs no coordination between tasks and gives the same errors as fixed-size resampling except in very
    small waves. Draws are reproducible for a given ``seed``.
    """
    replicates_df = _compute_replicate_estimates(
        spark,
        data_dir,
        "xxhash64(survey_year, hh_id)",
        PoissonBootstrap(n_replicates, seed),
    )
    stddev_expr = f"coalesce(stddev(value) FILTER (WHERE replicate <> {FULL_SAMPLE_REPLICATE}), 0D)"
    errors_df = replicates_df.groupBy(YEAR, "indicator").agg(
        *columns(
            {
                "estimate": "max(estimate)",
                "se": f"IF(max(estimate) IS NULL, NULL, {stddev_expr})",
            }
        )
    )
    margin = f"{literal(NORMAL_95)} * se"
    return errors_df.selectExpr(
        "*", f"estimate - {margin} AS ci_low", f"estimate + {margin} AS ci_high"
    )


def regional_sample_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure oversampling and the precision lost to unequal weights, by wave and region.

    ``oversampling`` is the region's sample share divided by its share of all households; unweighted
    estimates are misleading when it is far from 1. ``weighting_effect`` is Kish's design effect for a regional
    mean, and ``heaviest_share`` is the largest household weight as a share of the region's total weight.
    """
    regions = read_regions(spark, data_dir)
    weighted_df = read_households(spark, data_dir, regions).filter("hh_weight > 0")
    agg_exprs = {
        "n_households": "count(*)",
        "population": "sum(hh_weight)",
        "heaviest_share": "max(hh_weight) / sum(hh_weight)",
        "weighting_effect": "count(*) * sum(hh_weight * hh_weight) / pow(sum(hh_weight), 2)",
    }
    sample_share, population_share = (
        share_of_total(col_name, [YEAR]) for col_name in ("n_households", "population")
    )
    share_exprs = {
        "sample_share": sample_share,
        "population_share": population_share,
        "oversampling": f"{sample_share} / {population_share}",
    }
    regional_df = regions.labelled(
        weighted_df.groupBy(YEAR, "region_no").agg(*columns(agg_exprs))
    )
    return regional_df.selectExpr(
        YEAR,
        "region",
        "n_households",
        *alias_expressions(share_exprs),
        "heaviest_share",
        "weighting_effect",
    )


def raked_weights(
    spark: SparkSession, data_dir: str, n_iterations: int = 10
) -> DataFrame:
    """Rake household weights to common region, area and size margins so that waves are comparable.

    The target margins are pooled across all waves, and each wave keeps its total weight. Remaining
    differences between waves are not due to these three variables.
    """
    households_df = join_household_records(
        read_records(spark, data_dir), regions=read_regions(spark, data_dir)
    )
    base_weights_df = households_df.filter("hh_weight > 0 AND hh_size > 0").selectExpr(
        *HOUSEHOLD_KEY,
        "hh_weight AS base_weight",
        "region_no",
        "area",
        f"least(hh_size, {_LARGEST_SIZE_CLASS}) AS size_class",
    )
    raked_df = rake_to_pooled_margins(
        stage(base_weights_df),
        "base_weight",
        ["region_no", "area", "size_class"],
        [YEAR],
        n_iterations,
    )
    return raked_df.select(*HOUSEHOLD_KEY, "base_weight", "raked_weight")


def _compute_replicate_estimates(
    spark: SparkSession, data_dir: str, row_id: str, scheme: ReplicationScheme
) -> DataFrame:
    """Return ``value`` by year, ``indicator`` and replicate, with the full-sample ``estimate`` and ``n_full``."""
    sample_df = build_income_sample(read_households(spark, data_dir), "hh_id")
    replicates_df = replicate_indicators(
        sample_df, "inc_cu", "people", row_id, scheme, [YEAR]
    )
    long_df = replicates_df.unpivot(
        [YEAR, "replicate", "n_rows"], ["pov", "gini"], "indicator", "value"
    )
    full_sample_first_window = (
        "OVER (PARTITION BY survey_year, indicator ORDER BY replicate)"
    )
    return long_df.selectExpr(
        "*",
        f"first(value) {full_sample_first_window} AS estimate",
        f"first(n_rows) {full_sample_first_window} AS n_full",
    )
