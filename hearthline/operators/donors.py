"""Hot-deck imputation: fill each missing value from a similar donor row.

Unlike model predictions, donor values preserve the spread of the observed data, which poverty and
inequality measures depend on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.columns import columns, alias_expressions, partition_by
from hearthline.operators.linking import join_group_statistics, null_safe_join
from hearthline.operators.ranking import running_totals


def sample_donors(
    df: DataFrame,
    value: str,
    row_id: str,
    covariates: Sequence[str],
    by: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Return the ``donor_id`` and value of a random donor from the same group for each row with a null ``value``.

    Donors match all of the recipient's non-null ``covariates`` where possible. Otherwise covariates are dropped
    from last to first. ``n_shared_traits`` is the number matched, and ``n_donors`` is the donor pool size. All of
    these outputs are null in a group without donors. Sampling is deterministic given the seed and the ids.

    Donors are indexed in covariate order, so each pool is a contiguous index range. Each recipient
    samples an index and joins to that donor only, never to the whole pool. Recipients are grouped by
    missingness pattern, and the same covariates are masked on that group's donors.
    """
    not_null_bitmask = " + ".join(
        f"IF({covariate} IS NULL, 0, {1 << i})"
        for i, covariate in enumerate(covariates)
    )
    recipients = df.filter(f"{value} IS NULL").selectExpr(
        "*", f"{not_null_bitmask} AS known_traits"
    )
    donors = join_group_statistics(
        df.filter(f"{value} IS NOT NULL"),
        recipients.select(*by, "known_traits").distinct(),
        by,
        "inner",
    )
    masked_covariates = {
        covariate: f"IF(getbit(known_traits, {i}) = 1, {covariate}, NULL)"
        for i, covariate in enumerate(covariates)
    }
    combined = recipients.unionByName(donors).selectExpr(
        *by, "known_traits", row_id, value, *alias_expressions(masked_covariates)
    )
    assignments = _assign_donors(
        combined, value, row_id, covariates, [*by, "known_traits"], seed
    )
    n_matched = expr("bit_count(known_traits & (shiftleft(1, n_shared_traits) - 1))")
    return assignments.withColumn("n_shared_traits", n_matched).drop("known_traits")


def _assign_donors(
    df: DataFrame,
    value: str,
    row_id: str,
    covariates: Sequence[str],
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    with_pools = join_group_statistics(
        df, _build_donor_pools(df, value, covariates, by), [*by, *covariates]
    )
    row_hash = f"xxhash64({', '.join([str(seed), *by, row_id])})"
    # Hash each cell's donors across its index range to avoid skew: even the largest cell can be indexed in many blocks.
    position_expr = f"cell_start + pmod({row_hash}, cell_size) AS place"
    donors = with_pools.filter(f"{value} IS NOT NULL").selectExpr(
        *by, f"{row_id} AS donor_id", value, position_expr
    )
    indexed_donors = running_totals(donors, {"donors": "1L"}, "place", "donor_id", by)
    recipients = with_pools.filter(f"{value} IS NULL").selectExpr(
        *by,
        row_id,
        "n_shared_traits",
        "n_donors",
        f"start + pmod({row_hash}, n_donors) AS donor_no",
    )
    donor_lookup = indexed_donors.selectExpr(
        *by, "cum_donors - 1 AS donor_no", "donor_id", value
    )
    return null_safe_join(recipients, donor_lookup, [*by, "donor_no"]).drop("donor_no")


def _build_donor_pools(
    df: DataFrame, value: str, covariates: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the donor index ranges of each covariate cell and of the pool it samples from."""
    cells = df.groupBy(*by, *covariates).agg(*columns({"cell_size": f"count({value})"}))
    window_spec = f"{partition_by(by)} ORDER BY {', '.join(covariates)}"
    cells = cells.selectExpr(
        "*", f"sum(cell_size) OVER ({window_spec}) - cell_size AS cell_start"
    )

    def pool_expr(n_covariates: int) -> str:
        pool_window = f"OVER ({partition_by([*by, *covariates[:n_covariates]])})"
        size = f"sum(cell_size) {pool_window}"
        start = f"min(cell_start) {pool_window}"
        return f"IF({size} > 0, struct({n_covariates} AS n_shared_traits, {size} AS n_donors, {start} AS start), NULL)"

    closest_pool = (
        f"coalesce({', '.join(map(pool_expr, range(len(covariates), -1, -1)))})"
    )
    return cells.selectExpr("*", f"{closest_pool} AS pool").select(
        *cells.columns, "pool.*"
    )
