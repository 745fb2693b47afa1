"""Jobs that measure anchored poverty and simulate a minimum income transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.codebook import ANCHOR_WAVE, HOUSEHOLD_KEY, YEAR
from hearthline.functions.aggregates import weighted_mean, weighted_share
from hearthline.functions.columns import columns, literal, alias_expressions
from hearthline.functions.recodes import translate
from hearthline.harmonise.incomes import build_income_design, build_income_sample
from hearthline.harmonise.stored import read_households
from hearthline.operators.inequality import ranked_gini_expr
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.operators.ranking import running_totals
from hearthline.reports.poverty import yearly_lines
from hearthline.session import run_in_parallel
from hearthline.sources.published import publish
from hearthline.sources.scratch import stage
from hearthline.sources.tables import collect_metadata_rows, read_table


def anchored_poverty(
    spark: SparkSession, data_dir: str, base_wave: int = ANCHOR_WAVE
) -> DataFrame:
    """Compute each wave's poverty rate against the CPI-adjusted ``base_wave`` line, alongside the relative rate.

    The relative line falls with the median in a recession, which can mask declining incomes. Each wave
    uses the previous year's prices, since that is its income reference year. The anchored figures are
    null if those prices or the base wave's poverty line are missing.
    """
    design = build_income_design(read_households(spark, data_dir))
    line_cols = ["pov_line", "price_factor", "anchored_line"]
    rates = design.means(
        {
            "pov": "int(inc_cu < pov_line)",
            "pov_anchored": "int(inc_cu < anchored_line)",
        },
        [YEAR, *line_cols],
        where="inc_cu IS NOT NULL",
        given=_compute_anchored_lines(
            design.units, read_table(spark, data_dir, "price_index"), base_wave
        ),
        centres={},
    )
    return rates.selectExpr(
        YEAR,
        "n_rows AS n_households",
        *line_cols,
        "pov",
        "pov_anchored",
        "se_pov_anchored",
    )


def poverty_growth_redistribution(
    spark: SparkSession, data_dir: str, base_wave: int = ANCHOR_WAVE
) -> DataFrame:
    """Compute real income growth per wave and decompose the anchored poverty change into growth and redistribution.

    The growth component is the effect on poverty of rescaling one wave's incomes to the other's mean,
    averaged over both directions so there is no residual (the Shapley form of Datt and Ravallion, 1992).
    """
    sample = build_income_sample(read_households(spark, data_dir))
    poverty_lines = _compute_anchored_lines(
        sample, read_table(spark, data_dir, "price_index"), base_wave
    )
    real_incomes = join_group_statistics(
        sample, poverty_lines.filter("anchored_line IS NOT NULL"), [YEAR], "inner"
    ).withColumn("real_income", F.expr("inc_cu / price_factor"))
    means = real_incomes.groupBy(YEAR).agg(
        *columns({"real_mean": weighted_mean("real_income", "people")})
    )
    means = means.filter("real_mean > 0")
    lag_lead_exprs = {
        "prev_year": "lag(survey_year)",
        "prev_mean": "lag(real_mean)",
        "next_mean": "lead(real_mean)",
    }
    window = "OVER (ORDER BY survey_year)"
    means = means.selectExpr(
        "*",
        *alias_expressions(
            {name: f"{expr} {window}" for name, expr in lag_lead_exprs.items()}
        ),
    )

    is_poor = "int(real_income < base_line)"
    effects = {"pov": weighted_mean(is_poor, "people")} | {
        f"at_{mean}": weighted_mean(
            f"int(real_income * ({mean} / real_mean) < base_line) - {is_poor}", "people"
        )
        for mean in ("prev_mean", "next_mean")
    }
    yearly_effects = (
        join_group_statistics(real_incomes, means, [YEAR], "inner")
        .groupBy(*means.columns)
        .agg(*columns(effects))
    )
    changes = yearly_effects.selectExpr(
        YEAR,
        "prev_year",
        "real_mean",
        "real_mean / prev_mean - 1 AS real_growth",
        f"pov - lag(pov) {window} AS pov_change",
        f"(lag(at_next_mean) {window} - at_prev_mean) / 2 AS growth_part",
    )
    return changes.filter("prev_year IS NOT NULL").selectExpr(
        "*", "pov_change - growth_part AS redistribution_part"
    )


def minimum_income_simulation(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    budget_share: float = 0.01,
) -> DataFrame:
    """Simulate an income floor funded by a share of each wave's income, and its effect on poverty and inequality.

    Households below the ``guarantee`` are topped up to that amount per consumption unit. Their payments
    are published as ``minimum_income_payments``. The poverty line is held fixed, and a non-positive
    budget produces no payments.

    Equalising any number of the lowest incomes with the budget gives an upper bound on the guarantee,
    which is the minimum of those bounds. A floor preserves income order, so one ranking is reused throughout.
    """
    households = read_households(spark, data_dir).filter(
        "hh_weight > 0 AND hh_cunits > 0"
    )
    sample = build_income_sample(
        households, "hh_id", "hh_weight", "hh_cunits", "hh_inc"
    )
    amounts = {
        "people": "people",
        "units": "hh_weight * hh_cunits",
        "income": "hh_weight * hh_inc",
    }
    ranked, poverty_lines = run_in_parallel(
        spark,
        lambda: stage(running_totals(sample, amounts, "inc_cu", "hh_id", [YEAR])),
        lambda: materialize_statistics(yearly_lines(sample)),
    )
    budget = f"{literal(float(budget_share))} * total_income"
    guarantee_exprs = {
        "budget": f"max({budget})",
        "guarantee": f"min(IF({budget} > 0, ({budget} + cum_income) / cum_units, NULL))",
    }
    guarantees = materialize_statistics(
        ranked.groupBy(YEAR).agg(*columns(guarantee_exprs)).join(poverty_lines, YEAR)
    )
    with_guarantee = join_group_statistics(ranked, guarantees, [YEAR])
    payment = "hh_cunits * (guarantee - inc_cu) AS payment"
    publish(
        with_guarantee.filter("inc_cu < guarantee").selectExpr(*HOUSEHOLD_KEY, payment),
        out,
        "minimum_income_payments",
    )

    measures = {
        "pov": lambda income: weighted_share(f"{income} < pov_line", "people"),
        "gap": lambda income: weighted_mean(
            f"try_divide(greatest(pov_line - {income}, 0D), pov_line)", "people"
        ),
        "gini": lambda income: ranked_gini_expr(income, "people", "cum_people"),
    }
    scenarios = {"before": "inc_cu", "after": "greatest(inc_cu, guarantee)"}
    aggregations = {
        "n_recipients": "count_if(inc_cu < guarantee)",
        "pov_line": "max(pov_line)",
    } | {
        f"{name}_{scenario}": measure(income)
        for name, measure in measures.items()
        for scenario, income in scenarios.items()
    }
    return with_guarantee.groupBy(YEAR, *guarantee_exprs).agg(*columns(aggregations))


def _compute_anchored_lines(
    sample: DataFrame, price_index: DataFrame, base_wave: int
) -> DataFrame:
    """Return ``yearly_lines`` with each wave's ``price_factor``, ``base_line`` and their product, ``anchored_line``."""
    cpi_by_wave = {
        year + 1: cpi
        for year, cpi in collect_metadata_rows(
            price_index.filter("cpi > 0"), "years of prices"
        )
    }
    price_factors = (
        {wave: cpi / cpi_by_wave[base_wave] for wave, cpi in cpi_by_wave.items()}
        if base_wave in cpi_by_wave
        else {}
    )
    poverty_lines = yearly_lines(sample).selectExpr(
        "*",
        f"double({translate(YEAR, price_factors)}) AS price_factor",
        f"max(IF(survey_year = {int(base_wave)}, pov_line, NULL)) OVER () AS base_line",
    )
    return poverty_lines.selectExpr("*", "base_line * price_factor AS anchored_line")
