"""Household inputs for the estimators: equivalised income and population weight."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.codebook import YEAR
from hearthline.functions.income import equivalise_income
from hearthline.operators.design import SurveyDesign
from hearthline.sources.published import is_published
from hearthline.sources.scratch import stage

INCOME_PER_UNIT = equivalise_income("hh_inc", "hh_cunits")
INCOME_PER_PERSON = equivalise_income("hh_inc", "hh_size")

# Rows are households but statistics describe people, so the survey weight is multiplied by household size.
POPULATION_WEIGHT = "(hh_weight * hh_size)"

# Filter for the households included in income statistics.
HAS_USABLE_INCOME = "people > 0 AND inc_cu IS NOT NULL"


def select_incomes(households: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the year, ``inc_cu``, ``people`` and any extra expressions for every household.

    ``households`` may be freshly joined records or the stored household table; both use the same column names.
    """
    return households.selectExpr(
        YEAR,
        f"{INCOME_PER_UNIT} AS inc_cu",
        f"{POPULATION_WEIGHT} AS people",
        *extra_exprs,
    )


def build_income_sample(households: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the usable rows of ``select_incomes``, staged for estimators that make several passes."""
    return _stage_unless_published(
        select_incomes(households, *extra_exprs).filter(HAS_USABLE_INCOME), households
    )


def build_income_design(households: DataFrame, *extra_exprs: str) -> SurveyDesign:
    """Return all rows of ``select_incomes``, staged as a survey design for estimates with standard errors."""
    return SurveyDesign(
        _stage_unless_published(select_incomes(households, *extra_exprs), households),
        "people",
    )


def _stage_unless_published(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Stage ``df`` unless its source is a published table, where a column-pruned scan is as fast as a staged copy."""
    return df if is_published(source_df) else stage(df)
