"""Jobs that estimate national income and poverty by year.

``data_dir`` contains either the household register and interviews, or only a stored household table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import HOUSEHOLD_KEY, YEAR
from hearthline.functions.aggregates import weighted_mean, weighted_share
from hearthline.functions.columns import (
    columns,
    literal,
    alias_expressions,
    explode_rows,
)
from hearthline.functions.income import equivalise_income, poverty_terms
from hearthline.harmonise.households import TENURE_NAME, join_household_records
from hearthline.harmonise.incomes import (
    INCOME_PER_PERSON,
    HAS_USABLE_INCOME,
    build_income_design,
    build_income_sample,
    select_incomes,
)
from hearthline.harmonise.stored import read_households
from hearthline.operators.inequality import approximate_gini, gini
from hearthline.operators.linking import (
    join_group_statistics,
    materialize_statistics,
    union_by_name,
)
from hearthline.operators.poverty import poverty_lines
from hearthline.operators.quantiles import (
    QuantileRule,
    weighted_median,
    weighted_quantiles,
)
from hearthline.reports import poverty
from hearthline.session import parallel_map
from hearthline.sources.published import resolve_output_folder
from hearthline.sources.scratch import stage
from hearthline.sources.tables import read_records

_INCOME_PER_PERSON_EXPR = f"{INCOME_PER_PERSON} AS inc_pc"


def yearly_poverty_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish yearly mean income, poverty line, and poverty headcount, gap and severity, with standard errors.

    Also publishes the report in long format, the per-person deciles and the counts of excluded households.
    """
    return poverty.publish_poverty_tables(
        read_households(spark, data_dir), resolve_output_folder(spark, out)
    )


def unweighted_poverty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean and median income, poverty line and household poverty rate by year.

    The result describes the sample rather than the population, so it is a quick check on the effect of
    the weights.
    """
    return poverty.unweighted_report(read_households(spark, data_dir))


def poverty_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly poverty headcount, gap and severity in long format for charting.

    There are three rows per year, with the same values as ``yearly_poverty_report``.
    """
    return poverty.indicator_series(
        poverty.yearly_report(build_income_design(read_households(spark, data_dir)))
    )


def yearly_poverty_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean income and the poverty measures changed significantly between consecutive waves.

    Waves are independent samples, so the variance of a difference is the sum of the two variances.
    ``significant`` is the result of a two-sided test at the 5% level.
    """
    return poverty.yearly_changes(
        poverty.yearly_report(build_income_design(read_households(spark, data_dir)))
    )


def per_person_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted deciles of income per household member in wide format, with one row per year.

    Every value is an observed household income; ``q0`` is the minimum and ``q100`` the maximum.
    """
    return poverty.decile_table(
        build_income_design(read_households(spark, data_dir), _INCOME_PER_PERSON_EXPR),
        "inc_pc",
    )


def household_poverty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's equivalised income, yearly poverty line and poverty terms.

    Households without a usable weight are included. Weighted means of ``pov``, ``pov_gap`` and
    ``pov_gap_sq`` over any group of these rows give its headcount, gap and severity.
    """
    incomes_df = stage(
        select_incomes(
            read_households(spark, data_dir), "hh_id", _INCOME_PER_PERSON_EXPR
        )
    )
    return poverty.with_yearly_poverty_terms(incomes_df).select(
        *HOUSEHOLD_KEY,
        "inc_cu",
        "inc_pc",
        "inc_med",
        "pov_line",
        *poverty.POVERTY_TERMS,
    )


def survey_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wave's sample size, estimated population and Kish's effective sample size.

    The effective size is that of an equally weighted sample with the same precision. A drop in it, or a
    jump in the population, suggests a problem with the weights.
    """

    def build_sum_expr(value_expr: str) -> str:
        return f"sum({value_expr}) FILTER (WHERE people > 0)"

    agg_exprs = {
        "n_sampled": "count(*)",
        "n_weighted": "count_if(people > 0)",
        "n_with_income": f"count_if({HAS_USABLE_INCOME})",
        "est_households": build_sum_expr("hh_weight"),
        "est_people": build_sum_expr("people"),
        "effective_n": f"try_divide(pow({build_sum_expr('people')}, 2), {build_sum_expr('people * people')})",
    }
    return (
        select_incomes(read_households(spark, data_dir), "hh_weight")
        .groupBy(YEAR)
        .agg(*columns(agg_exprs))
    )


def poverty_lines_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's poverty line and rate across definitions of the median.

    The yearly tables, the inequality study and the unweighted report each use a different median. This
    job reconciles their results.
    """
    sample_df = build_income_sample(read_households(spark, data_dir))
    median_definitions = {
        "frequency": ("people", QuantileRule.FREQUENCY),
        "step": ("people", QuantileRule.STEP),
        "unweighted": ("1", QuantileRule.FREQUENCY),
    }

    def compute_lines(name: str) -> DataFrame:
        weight, rule = median_definitions[name]
        return materialize_statistics(
            poverty_lines(sample_df, "inc_cu", weight, [YEAR], rule).selectExpr(
                "*", f"'{name}' AS median_rule"
            )
        )

    with_lines_df = join_group_statistics(
        sample_df,
        union_by_name(parallel_map(spark, compute_lines, median_definitions)),
        [YEAR],
    )
    agg_exprs = {"pov_rate": weighted_share("inc_cu < pov_line", "people")}
    return with_lines_df.groupBy(YEAR, "median_rule", "inc_med", "pov_line").agg(
        *columns(agg_exprs)
    )


def poverty_line_sensitivity(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (40, 50, 60, 70)
) -> DataFrame:
    """Estimate yearly poverty rates and standard errors for poverty lines at several percentages of the median.

    The 60% threshold is a convention. A trend that holds at every threshold is robust to that choice.
    """
    design = build_income_design(read_households(spark, data_dir))
    line_exprs = [
        {"line_pct": literal(pct), "pov_line": f"{literal(pct / 100)} * inc_med"}
        for pct in percents
    ]
    rates_df = design.means(
        {"pov": poverty.POVERTY_TERMS["pov"]},
        [YEAR, "line_pct", "pov_line"],
        where="inc_cu IS NOT NULL",
        given=poverty.yearly_lines(design.units).selectExpr(
            YEAR, explode_rows(*line_exprs)
        ),
        centres={},
    )
    return rates_df.drop("n_rows")


def median_poverty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative median poverty gap by year. Unlike the mean gap, it is robust to large losses."""
    sample_df = build_income_sample(read_households(spark, data_dir))
    lines_df = materialize_statistics(poverty.yearly_lines(sample_df).drop("inc_med"))
    poor_df = join_group_statistics(sample_df, lines_df, [YEAR]).filter(
        "inc_cu < pov_line"
    )
    medians_df = weighted_median(poor_df, "inc_cu", "people", [YEAR], QuantileRule.STEP)
    return lines_df.join(medians_df, YEAR, "left").selectExpr(
        YEAR,
        "pov_line",
        "median AS poor_inc_med",
        "try_divide(pov_line - median, pov_line) AS median_gap",
    )


def transfer_effect_on_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income, poverty and inequality before and after social transfers, using the standard poverty line.

    Returns three rows per year: disposable income, income before benefits other than pensions, and income
    before all transfers. Households with unknown transfers are excluded from the measures but still
    contribute to the poverty line.
    """
    transfer_cols = {"before_benefits": "hh_tr", "before_all_transfers": "hh_trp"}
    pre_transfer_exprs = [
        f"{equivalise_income(f'hh_inc - {transfer_col}', 'hh_cunits')} AS {name}"
        for name, transfer_col in transfer_cols.items()
    ]
    sample_df = build_income_sample(
        read_households(spark, data_dir), *pre_transfer_exprs
    )
    incomes_df = (
        sample_df.dropna(subset=list(transfer_cols))
        .withColumnRenamed("inc_cu", "disposable")
        .unpivot(
            [YEAR, "people"], ["disposable", *transfer_cols], "income_concept", "income"
        )
    )
    group_cols = [YEAR, "income_concept"]
    terms = poverty_terms("income", "pov_line")
    value_exprs = {
        "inc_mean": "income",
        "pov": terms["pov"],
        "pov_gap": terms["pov_gap"],
    }
    agg_exprs = {"n_households": "count(*)"} | {
        name: weighted_mean(expr, "people") for name, expr in value_exprs.items()
    }
    means_df = (
        join_group_statistics(incomes_df, poverty.yearly_lines(sample_df), [YEAR])
        .groupBy(*group_cols)
        .agg(*columns(agg_exprs))
    )
    return means_df.join(
        gini(incomes_df, "income", "people", group_cols).drop("n_rows"), group_cols
    )


def imputed_rent_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how including imputed rent in income changes poverty status, by year and tenure.

    Cash income ignores the rent that owners save relative to tenants. Each income concept has its own
    poverty line, and waves without imputed rent produce no rows.
    """
    households_df = join_household_records(read_records(spark, data_dir)).filter(
        "hh_inc_rent IS NOT NULL"
    )
    extra_exprs = {
        "with_rent": equivalise_income("hh_inc_rent", "hh_cunits"),
        "tenure": TENURE_NAME,
    }
    sample_df = build_income_sample(households_df, *alias_expressions(extra_exprs))
    income_by_line = {"line_cash": "inc_cu", "line_rent": "with_rent"}
    incomes_df = sample_df.selectExpr(
        YEAR,
        "people",
        explode_rows(
            *(
                {"line": literal(line), "income": income}
                for line, income in income_by_line.items()
            )
        ),
    )
    lines_df = poverty_lines(incomes_df, "income", "people", [YEAR, "line"])
    lines_df = lines_df.groupBy(YEAR).agg(
        *columns(
            {
                name: f"max(IF(line = '{name}', pov_line, NULL))"
                for name in income_by_line
            }
        )
    )
    is_cash_poor, is_poor_with_rent = (
        f"{income} < {line}" for line, income in income_by_line.items()
    )
    share_conditions = {
        "pov_cash": is_cash_poor,
        "pov_rent": is_poor_with_rent,
        "leaving": f"{is_cash_poor} AND NOT {is_poor_with_rent}",
        "entering": f"{is_poor_with_rent} AND NOT {is_cash_poor}",
    }
    agg_exprs = {"n_households": "count(*)"} | {
        line: f"max({line})" for line in income_by_line
    }
    agg_exprs |= {
        name: weighted_share(condition, "people")
        for name, condition in share_conditions.items()
    }
    return (
        join_group_statistics(sample_df, lines_df, [YEAR])
        .groupBy(YEAR, "tenure")
        .agg(*columns(agg_exprs))
    )


def approx_income_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Approximate each wave's 99 weighted income percentiles to within ``rank_error`` of their population rank.

    With this tolerance a single histogram is usually enough, whereas exact percentiles need another scan.
    """
    sample_df = build_income_sample(read_households(spark, data_dir))
    probabilities = [percent / 100 for percent in range(1, 100)]
    quantiles_df = weighted_quantiles(
        sample_df, "inc_cu", "people", probabilities, [YEAR], rank_error=rank_error
    )
    # Adjacent approximate percentiles may be out of order. Sorting makes them monotonic and preserves the error bound.
    percentiles_df = quantiles_df.selectExpr(
        YEAR, "n_rows", "posexplode(sort_array(quantiles)) AS (place, income)"
    )
    return percentiles_df.selectExpr(
        YEAR, "place + 1 AS pct", "n_rows AS n_households", "income"
    )


def approx_poverty_and_gini(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.002,
    gini_error: float = 0.005,
) -> DataFrame:
    """Compute preliminary poverty and inequality estimates from histograms.

    The median is accurate to within ``rank_error`` and the Gini index to within ``gini_error``.
    The poverty rate is exact for the reported poverty line.
    """
    sample_df = build_income_sample(read_households(spark, data_dir))
    lines_df = poverty_lines(
        sample_df, "inc_cu", "people", [YEAR], rank_error=rank_error
    )
    agg_exprs = {
        "n_households": "count(*)",
        "inc_med": "max(inc_med)",
        "pov_line": "max(pov_line)",
        "pov": weighted_share("inc_cu < pov_line", "people"),
    }
    gini_df = approximate_gini(sample_df, "inc_cu", "people", [YEAR], gini_error).drop(
        "n_rows"
    )
    return (
        join_group_statistics(sample_df, lines_df, [YEAR])
        .groupBy(YEAR)
        .agg(*columns(agg_exprs))
        .join(gini_df, YEAR)
    )
