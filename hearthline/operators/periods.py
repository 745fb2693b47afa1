"""Compare each period's responses with those of the previous available period, even across a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.columns import columns, partition_by
from hearthline.operators.linking import join_group_statistics
from hearthline.sources.scratch import stage


def distribution_drift(
    df: DataFrame, code: str, period: str, by: Sequence[str]
) -> DataFrame:
    """Measure drift in each group's code distribution since ``prev_period``. Null is treated as its own code.

    ``distance`` is the total variation distance: the fraction of ``n_rows`` that would have to change
    code to restore the previous distribution. ``n_new`` and ``n_gone`` count added and removed codes.
    """
    code_counts = stage(
        df.groupBy(*by, period, code).agg(*columns({"n_with_code": "count(*)"}))
    )
    group_window = f"OVER ({partition_by(by)} ORDER BY {period})"
    period_totals = code_counts.groupBy(*by, period).agg(
        *columns({"n_rows": "sum(n_with_code)", "n_codes": "count(*)"})
    )
    period_totals = period_totals.selectExpr(
        "*",
        f"lag({period}) {group_window} AS prev_period",
        f"lag(n_codes) {group_window} AS prev_codes",
    )

    share = "n_with_code / n_rows"
    code_window = f"OVER ({partition_by([*by, code])} ORDER BY {period})"
    overlap_expr = f"IF(lag({period}) {code_window} = prev_period, least({share}, lag({share}) {code_window}), NULL)"
    overlaps = (
        join_group_statistics(code_counts, period_totals, [*by, period])
        .selectExpr("*", f"{overlap_expr} AS kept")
        .filter("prev_period IS NOT NULL")
    )
    drift_aggs = {
        "distance": "greatest(1 - coalesce(sum(kept), 0D), 0D)",
        "n_new": "count(*) - count(kept)",
        "n_gone": "max(prev_codes) - count(kept)",
    }
    return overlaps.groupBy(period, *by, "prev_period", "n_rows").agg(
        *columns(drift_aggs)
    )
