"""Estimate proportions from a stratified cluster sample, such as people sampled by household."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.columns import columns, partition_by


def estimate_clustered_shares(
    df: DataFrame,
    outcome: str,
    weight: str,
    strata: Sequence[str],
    cluster: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the weighted ``share`` of a 0/1 outcome per domain.

    Also returns ``n_rows``, ``n_clusters``, ``se`` and ``design_effect``. The standard error uses Taylor
    linearisation and assumes clusters are sampled with replacement within each stratum. All clusters in
    a stratum count, including those with no member in the domain, and a single-cluster stratum adds no
    variance. The design effect is relative to a simple random sample with the same number of rows; it
    is null when all outcomes are equal.
    """
    cell_keys = list(dict.fromkeys([*by, *strata]))
    totals = {
        "n_rows": "count(*)",
        "size": f"sum({weight})",
        "cases": f"sum({weight} * ({outcome}))",
    }
    valid_df = df.filter(f"{weight} > 0 AND ({outcome}) IS NOT NULL")
    # A cluster has one row per domain it appears in. Flag only the first so that the cluster is counted once.
    row_number = f"row_number() OVER ({partition_by([*strata, cluster])} ORDER BY {', '.join([*by, cluster])})"
    clusters = (
        valid_df.groupBy(*cell_keys, cluster)
        .agg(*columns(totals))
        .selectExpr("*", f"int({row_number} = 1) AS marked")
    )

    sums = {name: f"sum({name})" for name in (*totals, "marked")}
    moments = {
        "cases_sq": "sum(cases * cases)",
        "mixed": "sum(cases * size)",
        "size_sq": "sum(size * size)",
    }
    cells = clusters.groupBy(*cell_keys).agg(
        *columns(sums | moments | {"n_clusters": "count(*)"})
    )
    cells = cells.selectExpr(
        "*",
        f"sum(marked) OVER ({partition_by(strata)}) AS n_drawn",
        f"sum(cases) OVER ({partition_by(by)}) / sum(size) OVER ({partition_by(by)}) AS share",
    )

    sum_of_squares = "cases_sq - 2 * share * mixed + share * share * size_sq - pow(cases - share * size, 2) / n_drawn"
    variance_numerator = (
        f"sum(IF(n_drawn > 1, n_drawn / (n_drawn - 1) * ({sum_of_squares}), 0D))"
    )
    summary = {
        "n_rows": "sum(n_rows)",
        "n_clusters": "sum(n_clusters)",
        "share": "max(share)",
        # If all clusters have the same share, only floating-point error remains, which the square root would magnify.
        "se": f"IF({variance_numerator} > 1e-14 * sum(cases_sq), sqrt({variance_numerator}) / sum(size), 0D)",
    }
    estimates = cells.groupBy(*by).agg(*columns(summary))
    return estimates.selectExpr(
        "*", "try_divide(se * se * (n_rows - 1), share * (1 - share)) AS design_effect"
    )
