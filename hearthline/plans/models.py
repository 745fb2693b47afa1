"""Jobs that fit models to the household table, pooled across waves, and impute missing incomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from hearthline.codebook import HOUSEHOLD_KEY, WAVES, YEAR
from hearthline.functions.columns import alias_expressions
from hearthline.functions.recodes import classify
from hearthline.harmonise.households import TENURE_NAME
from hearthline.harmonise.incomes import INCOME_PER_UNIT, POPULATION_WEIGHT
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import (
    read_households,
    read_households_with_adults,
    read_households_with_heads,
)
from hearthline.operators.donors import sample_donors
from hearthline.operators.learning import (
    evaluate_classifier,
    fit_linear_regression,
    fit_logistic_regression,
)
from hearthline.operators.linking import join_group_statistics
from hearthline.operators.regression import fit_least_squares, sandwich_standard_errors
from hearthline.session import parallel_map
from hearthline.sources.scratch import stage

_TREND = f"survey_year - {WAVES[0]}"
_TIME_TERMS = {"trend": _TREND, "intercept": "1"}
_INCOME_TRAITS = (
    "head_country_eu head_country_other head_female head_age head_educ_sec_hi head_educ_sup hh_size hh_urb_hi hh_unem"
).split()
_GAP_TRAITS = "head_female head_age head_educ_sup hh_size hh_urb_hi hh_unem".split()

# Inputs to the predictive models. Columns derived from income are excluded to avoid target leakage.
_NON_INCOME_TRAITS = (
    "hh_size hh_cunits hh_urb_hi hh_urb_lo hh_matdep hh_house_rent hh_mortgage hh_educ_prim hh_educ_sec_lo "
    "hh_educ_sec_hi hh_educ_sup hh_white_collar hh_wage_full hh_wage_part hh_self_full hh_self_part hh_unem "
    "hh_retired hh_other_inactive"
).split()

# Fill null features with 0 and add a missing-value indicator for each source that can be missing.
_FEATURES = [
    _TREND,
    *(f"coalesce({name}, 0)" for name in ("region_level", *_NON_INCOME_TRAITS)),
    *(
        f"int({name} IS NULL)"
        for name in ("hh_cunits", "hh_educ_sup", "hh_white_collar", "hh_wage_full")
    ),
]

# Households whose id is divisible by this value are held out as the test set.
_TEST_SPLIT_MODULUS = 5


def income_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log income on the head's origin and other covariates using weighted least squares.

    Standard errors are design-based. A coefficient approximates the relative difference in income,
    holding other covariates constant. Households need a positive income and no null covariates. If the
    solution isn't unique, all estimates are null.
    """
    terms = {name: name for name in _INCOME_TRAITS} | _TIME_TERMS
    sample = _build_log_income_sample(spark, data_dir, terms)
    model_args = (sample, "log_income", list(terms), "people")
    fit = fit_least_squares(*model_args)
    estimates = _build_term_table(
        spark,
        list(terms),
        {
            "coefficient": fit.coefficients,
            "se": sandwich_standard_errors(*model_args, fit),
        },
    )
    return estimates.selectExpr("*", f"{fit.n_rows}L AS n_households")


def migrant_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Oaxaca-Blinder decomposition of the log-income gap between native-born and foreign-born heads.

    ``explained`` is due to differences in covariate means, evaluated at the native-born coefficients.
    ``unexplained`` is due to differences in coefficients.
    """
    terms = {name: name for name in _GAP_TRAITS} | _TIME_TERMS
    groups = {
        "home": "head_country_home = 1",
        "abroad": "head_country_eu = 1 OR head_country_other = 1",
    }
    sample = _build_log_income_sample(
        spark, data_dir, terms | {"born": classify(groups)}
    )
    samples = [sample.filter(f"born = '{origin}'") for origin in groups]
    fits = parallel_map(
        spark,
        lambda df: fit_least_squares(df, "log_income", list(terms), "people"),
        samples,
    )
    # The intercept comes last, so the last row of the cross products holds the weighted totals.
    means = {
        f"mean_{origin}": (
            fit.cross_products[-1] / fit.cross_products[-1, -1] if fit.n_rows else None
        )
        for origin, fit in zip(groups, fits)
    }
    coefficients = {
        f"coef_{origin}": fit.coefficients for origin, fit in zip(groups, fits)
    }
    return _build_term_table(spark, list(terms), means | coefficients).selectExpr(
        "*",
        "(mean_home - mean_abroad) * coef_home AS explained",
        "mean_abroad * (coef_home - coef_abroad) AS unexplained",
    )


def poverty_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each household's risk of being officially poor using logistic regression on non-income features.

    The score can rank households whose income or poverty flag is missing. Every fifth id is held out as
    ``test`` for evaluation by ``poverty_risk_validation``.
    """
    households = _build_feature_table(
        spark, data_dir, "IF(hh_arope IN (0, 1), hh_arope, NULL)", "unlabelled"
    )
    risk_expr = fit_logistic_regression(
        households.filter("role = 'train'"), "label", _FEATURES
    )
    return households.selectExpr(
        *HOUSEHOLD_KEY, "role", "label", f"{risk_expr} AS risk"
    )


def poverty_risk_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk model's ranking and predictions on each wave's test set to detect model drift."""
    test_predictions = stage(
        poverty_risk_model(spark, data_dir)
        .filter("role = 'test'")
        .select(YEAR, "label", "risk")
    )
    metrics = evaluate_classifier(test_predictions, "risk", "label", [YEAR])
    return metrics.withColumnsRenamed(
        {"n_rows": "n_households", "mean_probability": "mean_risk"}
    )


def income_imputation(
    spark: SparkSession, data_dir: str, tail_share: float = 0.01
) -> DataFrame:
    """Predict each household's income with linear regression and use the prediction to impute missing values.

    Every fifth id is held out as ``test``. Predictions have lower variance than observed incomes, so
    prefer ``hot_deck_incomes`` for poverty and inequality analysis. Training incomes are winsorised by
    ``tail_share`` in each tail; 0 disables this.
    """
    households = _build_feature_table(spark, data_dir, "hh_inc", "missing")
    # Earnings and pensions grow over time, so interact these features with the trend.
    interaction_cols = ("hh_cunits", "hh_wage_full", "hh_self_full", "hh_retired")
    features = [
        *_FEATURES,
        *(f"coalesce({name}, 0) * ({_TREND})" for name in interaction_cols),
    ]
    prediction_expr = fit_linear_regression(
        households.filter("role = 'train'"), "label", features, tail_share
    )
    scored = households.selectExpr(
        *HOUSEHOLD_KEY, "role", "label AS hh_inc", f"{prediction_expr} AS inc_predicted"
    )
    return scored.selectExpr("*", "coalesce(hh_inc, inc_predicted) AS inc_final")


def hot_deck_incomes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Impute each missing household income from a donor in the same wave, using seeded random sampling.

    Donors are matched on size, tenure and region, in that priority, falling back to fewer variables if
    there is no match. Variables that are null for the recipient are skipped.
    """
    tenure = f"nullif({TENURE_NAME}, 'unknown')"
    match_keys = {
        "size_class": "IF(hh_size > 5, 5, hh_size)",
        "tenure": tenure,
        "region_no": "region_no",
    }
    households = read_households(spark, data_dir, read_regions(spark, data_dir))
    with_match_keys = stage(
        households.selectExpr(*HOUSEHOLD_KEY, "hh_inc", *alias_expressions(match_keys))
    )
    return sample_donors(
        with_match_keys, "hh_inc", "hh_id", list(match_keys), [YEAR], seed
    )


def _build_log_income_sample(
    spark: SparkSession, data_dir: str, terms: Mapping[str, str]
) -> DataFrame:
    """Stage the households that have a positive income and weight and no null terms."""
    valid_households = read_households_with_heads(spark, data_dir).filter(
        f"{INCOME_PER_UNIT} > 0 AND {POPULATION_WEIGHT} > 0"
    )
    base_exprs = {"log_income": f"ln({INCOME_PER_UNIT})", "people": POPULATION_WEIGHT}
    return stage(
        valid_households.selectExpr(*alias_expressions(base_exprs | terms)).dropna()
    )


def _build_term_table(
    spark: SparkSession, terms: Sequence[str], results: Mapping[str, np.ndarray | None]
) -> DataFrame:
    """Build a DataFrame of model results with one row per term. A ``None`` result becomes an all-null column."""
    nulls = pa.nulls(len(terms), pa.float64())
    values = {
        name: nulls if result is None else result for name, result in results.items()
    }
    return spark.createDataFrame(pa.table({"term": terms} | values))


def _build_feature_table(
    spark: SparkSession, data_dir: str, label_expr: str, unlabelled_role: str
) -> DataFrame:
    """Return households with their ``label``, ``role`` and features.

    Region is target-encoded as ``region_level``, the mean label of its training households.
    """
    role = classify(
        {
            unlabelled_role: f"{label_expr} IS NULL",
            "test": f"hh_id % {_TEST_SPLIT_MODULUS} = 0",
        },
        "train",
    )
    households = read_households_with_adults(
        spark, data_dir, read_regions(spark, data_dir)
    )
    labelled = stage(
        households.selectExpr(
            *HOUSEHOLD_KEY,
            f"{label_expr} AS label",
            f"{role} AS role",
            "hh_region",
            *_NON_INCOME_TRAITS,
        )
    )
    region_means = (
        labelled.filter("role = 'train'")
        .groupBy("hh_region")
        .agg(avg("label").alias("region_level"))
    )
    return join_group_statistics(labelled, region_means, ["hh_region"])
