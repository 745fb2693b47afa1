"""Build the yearly poverty series before and after corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.codebook import HOUSEHOLD_KEY, YEAR
from hearthline.functions.aggregates import weighted_share
from hearthline.functions.columns import columns, alias_expressions
from hearthline.harmonise.incomes import HAS_USABLE_INCOME, select_incomes
from hearthline.operators.linking import join_group_statistics
from hearthline.reports.poverty import yearly_lines
from hearthline.sources.scratch import stage

_METRIC_AGGREGATES = {
    "n": "count(*)",
    "line": "max(pov_line)",
    "pov": weighted_share("inc_cu < pov_line", "people"),
}
_OUTPUT_COLUMNS = [
    YEAR,
    *(
        f"{name}_{version}"
        for name in _METRIC_AGGREGATES
        for version in ("before", "after")
    ),
    "n_reclassified",
]


def unrevised_series(sample_df: DataFrame) -> DataFrame:
    """Build the initial series from a staged sample, with identical before and after metrics."""
    after_exprs = {f"{name}_after": f"{name}_before" for name in _METRIC_AGGREGATES}
    return (
        _compute_version_metrics(sample_df, "before")
        .selectExpr("*", *alias_expressions(after_exprs), "0L AS n_reclassified")
        .select(_OUTPUT_COLUMNS)
    )


def revised_series(
    published_df: DataFrame, sample_df: DataFrame, corrected_df: DataFrame
) -> DataFrame:
    """Return the ``published_df`` rows with their after metrics recomputed from the corrected sample.

    ``sample_df`` must include ``hh_id``. ``corrected_df`` holds the ledger rows that come from a correction.
    """
    before_df = join_group_statistics(sample_df, published_df, [YEAR]).selectExpr(
        *sample_df.columns, "inc_cu < line_before AS was_poor"
    )
    changes_df = select_incomes(corrected_df, "hh_id", "withdrawn")
    changes_df = changes_df.withColumnsRenamed(
        {"inc_cu": "new_inc_cu", "people": "new_people"}
    )
    current_value_exprs = {
        name: f"IF(withdrawn IS NULL, {name}, new_{name})"
        for name in ("inc_cu", "people")
    }
    after_df = (
        before_df.join(changes_df, HOUSEHOLD_KEY, "full")
        .filter("withdrawn IS NOT TRUE")
        .selectExpr(YEAR, "was_poor", *alias_expressions(current_value_exprs))
        .filter(HAS_USABLE_INCOME)
    )
    revised_df = _compute_version_metrics(
        stage(after_df),
        "after",
        n_reclassified="count_if(was_poor <> (inc_cu < pov_line))",
    )
    comparison_df = published_df.select(
        YEAR, *(f"{name}_before" for name in _METRIC_AGGREGATES)
    ).join(revised_df, YEAR, "full")
    return comparison_df.fillna(0, ["n_before", "n_after", "n_reclassified"]).select(
        _OUTPUT_COLUMNS
    )


def _compute_version_metrics(
    sample_df: DataFrame, version: str, **extra_exprs: str
) -> DataFrame:
    agg_exprs = {f"{name}_{version}": expr for name, expr in _METRIC_AGGREGATES.items()}
    return (
        join_group_statistics(sample_df, yearly_lines(sample_df), [YEAR])
        .groupBy(YEAR)
        .agg(*columns(agg_exprs | extra_exprs))
    )
