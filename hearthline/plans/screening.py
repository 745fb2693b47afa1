"""Jobs that screen the data for code drift, income outliers and disclosure risk before a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import HOUSEHOLD_KEY, RECORD_TYPES, YEAR, RecordType
from hearthline.functions.aggregates import weighted_mean
from hearthline.functions.columns import columns, literal, alias_expressions
from hearthline.harmonise.households import HEAD_ORIGIN
from hearthline.harmonise.incomes import build_income_sample
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import read_households, read_households_with_heads
from hearthline.operators.linking import (
    join_group_statistics,
    merge_duplicates,
    union_by_name,
)
from hearthline.operators.periods import distribution_drift
from hearthline.operators.quantiles import weighted_quantiles
from hearthline.sources.tables import read_records

# Integer variables that hold counts or dates. All other integer and string variables are categorical codes.
_QUANTITATIVE_VARIABLES = ("hx040", "rb080", "pl200")

# Attributes that an outsider could know and use to re-identify a household in the extracts.
_QUASI_IDENTIFIERS = {
    "region": "hh_region",
    "dense_area": "hh_urb_hi",
    "hh_size": "hh_size",
    "head_female": "head_female",
    "head_decade": "int(floor(head_age / 10))",
    "origin": HEAD_ORIGIN,
}


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each variable's code distribution since the previous wave to detect questionnaire changes.

    Headers can't reveal a variable that is recoded under the same name. Check the codebook if
    drift spikes in a year that the harmonisation doesn't treat as the start of a coding era.
    Covers all coded variables and flags. For income flags, only the basis and method digits are compared.
    """
    records = read_records(spark, data_dir)

    def unpivot_codes(record_type: RecordType) -> DataFrame:
        code_exprs = _coded_variable_exprs(record_type)
        deduplicated_df = merge_duplicates(
            records[record_type].selectExpr(
                *record_type.key, *alias_expressions(code_exprs)
            ),
            record_type.key,
        )
        return deduplicated_df.withColumnRenamed(record_type.key[0], YEAR).unpivot(
            YEAR, list(code_exprs), "variable", "code"
        )

    drift_df = distribution_drift(
        union_by_name(map(unpivot_codes, RECORD_TYPES)), "code", YEAR, ["variable"]
    )
    return drift_df.withColumnsRenamed(
        {"prev_period": "prev_year", "n_rows": "n_records"}
    )


def income_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find households whose income is an outlier for their wave, with each one's effect on the mean.

    Uses Tukey's fences on a log scale, ``iqr_multiplier`` interquartile ranges beyond the quartiles of the
    positive incomes. Zero and negative incomes are therefore always flagged if the wave has any positive income.
    """
    sample_df = build_income_sample(read_households(spark, data_dir), "hh_id")
    quartiles_df = weighted_quantiles(
        sample_df.filter("inc_cu > 0"), "inc_cu", "people", [0.25, 0.75], [YEAR]
    )
    fence_factor = f"pow(quantiles[1] / quantiles[0], {literal(float(iqr_multiplier))})"
    fence_exprs = {
        "low_fence": f"quantiles[0] / {fence_factor}",
        "high_fence": f"quantiles[1] * {fence_factor}",
    }
    means_df = sample_df.groupBy(YEAR).agg(
        *columns({"everyone": "sum(people)", "mean": weighted_mean("inc_cu", "people")})
    )
    with_fences_df = join_group_statistics(
        sample_df,
        quartiles_df.selectExpr(YEAR, *alias_expressions(fence_exprs)).join(
            means_df, YEAR
        ),
        [YEAR],
    )
    return with_fences_df.filter(
        "inc_cu NOT BETWEEN low_fence AND high_fence"
    ).selectExpr(
        *HOUSEHOLD_KEY,
        "inc_cu",
        *fence_exprs,
        "try_divide(people * (inc_cu - mean), everyone - people) AS effect_on_mean",
    )


def disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the re-identification risk of households that share their quasi-identifiers with at most one other.

    ``risk`` is the probability that someone who knows such a household identifies it correctly, given the
    weighted estimate of matching households in the population (Benedetti and Franconi, 1998).
    """
    households_df = read_households_with_heads(
        spark, data_dir, read_regions(spark, data_dir)
    )
    # A rare group has at most two members, so its min and max ids cover it without joining back to the households.
    agg_exprs = {
        "n_sampled": "count(*)",
        # Floor the weight at 1, since a household always represents at least itself.
        "est_households": "sum(greatest(hh_weight, 1D))",
        "members": "array_distinct(array(min(hh_id), max(hh_id)))",
    }
    quasi_identifiers_df = households_df.selectExpr(
        *HOUSEHOLD_KEY, "hh_weight", *alias_expressions(_QUASI_IDENTIFIERS)
    )
    rare_groups_df = (
        quasi_identifiers_df.groupBy(YEAR, *_QUASI_IDENTIFIERS)
        .agg(*columns(agg_exprs))
        .filter("n_sampled <= 2")
    )
    unsampled_ratio = "(est_households / n_sampled - 1)"
    sample_unique_risk = f"log1p({unsampled_ratio}) / {unsampled_ratio}"
    risk_expr = f"""
        CASE WHEN {unsampled_ratio} = 0 THEN 1 / n_sampled
             WHEN n_sampled = 1 THEN {sample_unique_risk}
             ELSE (1 - {sample_unique_risk}) / {unsampled_ratio} END"""
    return rare_groups_df.selectExpr(
        YEAR,
        "explode(members) AS hh_id",
        *_QUASI_IDENTIFIERS,
        "n_sampled",
        "est_households",
        f"{risk_expr} AS risk",
    )


def _coded_variable_exprs(record_type: RecordType) -> dict[str, str]:
    """Return integer expressions for a record type's coded variables.

    Strings are hashed, since codes are only compared for equality.
    """
    types = {
        name: data_type
        for name, data_type in record_type.column_types.items()
        if name not in (*record_type.key, *_QUANTITATIVE_VARIABLES)
    }
    string_exprs = {
        name: f"left({name}, 2)" if name.endswith("_f") else name
        for name in types
        if types[name] == "string"
    }
    return {name: name for name in types if types[name] == "int"} | {
        name: f"xxhash64({expr})" for name, expr in string_exprs.items()
    }
