"""Build and publish the yearly poverty tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.codebook import YEAR
from hearthline.functions.columns import (
    columns,
    literal,
    alias_expressions,
    explode_rows,
)
from hearthline.functions.income import poverty_terms
from hearthline.functions.recodes import classify
from hearthline.functions.student import NORMAL_95
from hearthline.harmonise.incomes import (
    INCOME_PER_PERSON,
    INCOME_PER_UNIT,
    build_income_design,
)
from hearthline.operators.design import SurveyDesign
from hearthline.operators.inequality import DECILE_PROBABILITIES
from hearthline.operators.poverty import poverty_lines, with_poverty_terms
from hearthline.operators.quantiles import QuantileRule
from hearthline.session import run_in_parallel
from hearthline.sources.published import publish
from hearthline.sources.scratch import stage

POVERTY_TERMS = poverty_terms("inc_cu", "pov_line")


def yearly_lines(
    sample_df: DataFrame, rule: QuantileRule = QuantileRule.STEP
) -> DataFrame:
    """Compute each year's person-weighted ``inc_med`` and ``pov_line`` from ``select_incomes`` rows."""
    return poverty_lines(sample_df, "inc_cu", "people", [YEAR], rule)


def with_yearly_poverty_terms(sample_df: DataFrame) -> DataFrame:
    """Add the yearly poverty line and poverty terms to staged ``select_incomes`` rows."""
    return with_poverty_terms(sample_df, "inc_cu", yearly_lines(sample_df), [YEAR])


def domain_poverty(design: SurveyDesign, domain_cols: Sequence[str] = ()) -> DataFrame:
    """Estimate mean income and the three poverty measures by year and domain, with standard errors.

    All domains use the year's overall poverty line.
    """
    return design.means(
        {"inc_mean": "inc_cu"} | POVERTY_TERMS,
        [YEAR, *domain_cols],
        where="inc_cu IS NOT NULL",
        given=yearly_lines(design.units),
        centres={"inc_mean": "inc_med"},
        inc_med="max(inc_med)",
        pov_line="max(pov_line)",
    ).withColumnRenamed("n_rows", "n_households")


def yearly_report(design: SurveyDesign) -> DataFrame:
    """Return yearly mean and median income, poverty line, and headcount, gap and severity with standard errors."""
    measure_cols = [*POVERTY_TERMS, *(f"se_{name}" for name in POVERTY_TERMS)]
    return domain_poverty(design).select(
        YEAR, "inc_mean", "se_inc_mean", "inc_med", "pov_line", *measure_cols
    )


def indicator_series(report_df: DataFrame) -> DataFrame:
    """Unpivot the three poverty measures of a ``yearly_report`` to long format."""
    return report_df.unpivot(YEAR, list(POVERTY_TERMS), "measure", "estimate")


def yearly_changes(report_df: DataFrame) -> DataFrame:
    """Compute and z-test each measure's change since the previous year of a ``yearly_report``.

    The years are treated as independent samples.
    """
    measure_names = ["inc_mean", *POVERTY_TERMS]
    measure_exprs = [
        {"measure": literal(name), "estimate": name, "se": f"se_{name}"}
        for name in measure_names
    ]
    window = "OVER (PARTITION BY measure ORDER BY survey_year)"
    changes_df = report_df.selectExpr(YEAR, explode_rows(*measure_exprs)).selectExpr(
        YEAR,
        "measure",
        f"lag(survey_year) {window} AS prev_year",
        "estimate",
        f"estimate - lag(estimate) {window} AS difference",
        f"hypot(se, lag(se) {window}) AS se_difference",
    )
    z_scores_df = changes_df.filter("prev_year IS NOT NULL").selectExpr(
        "*", "try_divide(difference, se_difference) AS z"
    )
    return z_scores_df.selectExpr("*", f"abs(z) > {literal(NORMAL_95)} AS significant")


def decile_table(design: SurveyDesign, income_col: str) -> DataFrame:
    """Return income deciles as columns ``q0`` to ``q100``, with one row per year."""
    decile_exprs = {
        f"q{10 * index}": f"quantiles[{index}]"
        for index in range(len(DECILE_PROBABILITIES))
    }
    return design.quantiles(income_col, DECILE_PROBABILITIES, [YEAR]).selectExpr(
        YEAR, *alias_expressions(decile_exprs)
    )


def count_excluded_households(design: SurveyDesign) -> DataFrame:
    """Count the households excluded from the estimates, by year and ``reason``."""
    reason_expr = classify(
        {
            "missing_weight": "people IS NULL",
            "no_weight": "people <= 0",
            "no_income": "inc_cu IS NULL",
        }
    )
    excluded_df = design.units.selectExpr(YEAR, f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )
    return excluded_df.groupBy(YEAR, "reason").agg(
        *columns({"n_households": "count(*)"})
    )


def publish_poverty_tables(households_df: DataFrame, out: str) -> DataFrame:
    """Publish the yearly report, its long-format series, the per-person deciles and the excluded household counts.

    Returns the report as read back from storage.
    """
    design = build_income_design(households_df, f"{INCOME_PER_PERSON} AS inc_pc")

    def publish_report_and_series() -> DataFrame:
        report_df = publish(yearly_report(design), out, "yearly_poverty_report")
        publish(indicator_series(report_df), out, "poverty_indicator_series")
        return report_df

    report_df, _, _ = run_in_parallel(
        households_df.sparkSession,
        publish_report_and_series,
        lambda: publish(decile_table(design, "inc_pc"), out, "per_person_deciles"),
        lambda: publish(count_excluded_households(design), out, "households_left_out"),
    )
    return report_df


def unweighted_report(households_df: DataFrame) -> DataFrame:
    """Compute yearly mean and median income, poverty line and poverty rate, without survey or household size weights."""
    sample_df = stage(households_df.selectExpr(YEAR, f"{INCOME_PER_UNIT} AS inc_cu"))
    lines_df = poverty_lines(sample_df, "inc_cu", "1", [YEAR], QuantileRule.FREQUENCY)
    agg_exprs = {
        "n_households": "count(inc_cu)",
        "mean_inc": "avg(inc_cu)",
        "median_inc": "max(inc_med)",
        "pov_line": "max(pov_line)",
        "pov_rate": "avg(pov)",
    }
    return (
        with_poverty_terms(sample_df, "inc_cu", lines_df, [YEAR])
        .groupBy(YEAR)
        .agg(*columns(agg_exprs))
    )
