"""Streaming jobs for the correction feed. They take the same arguments as the record streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthline.codebook import HOUSEHOLD_KEY, YEAR
from hearthline.functions.columns import columns, alias_expressions
from hearthline.harmonise.corrections import (
    CORRECTABLE_COLUMNS,
    PRECEDENCE_COLUMNS,
    get_latest_corrections,
)
from hearthline.harmonise.incomes import (
    HAS_USABLE_INCOME,
    build_income_sample,
    select_incomes,
)
from hearthline.harmonise.stored import read_households
from hearthline.operators.linking import (
    join_group_statistics,
    materialize_statistics,
    semi_join,
    union_by_name,
)
from hearthline.operators.versions import get_latest_records
from hearthline.reports.poverty import yearly_lines
from hearthline.sources.published import PublishedTable, resolve_output_folder
from hearthline.sources.scratch import stage
from hearthline.sources.tables import stream_table
from hearthline.sources.yearly import year_partition_expr
from hearthline.streaming.incremental import (
    join_first_arrivals,
    merge_batch_totals,
    is_batch_committed,
    run_batches,
    upsert_batch,
)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 24 * 3600 * _MICROS_PER_SECOND
_RATE_TOTAL_COLUMNS = ("n_households", "n_poor", "people", "poor_people")


def stream_daily_corrections(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate correction counts and delays by UTC issue date and wave. Late arrivals update their issue date's row."""
    out = resolve_output_folder(spark, out)
    daily_table = PublishedTable(spark, f"{out}/daily_corrections")
    delay_expr = "(unix_micros(received_at) - unix_micros(issued_at))"
    select_exprs = {
        "issue_day": f"date_from_unix_date(int({_floor_div_expr('unix_micros(issued_at)', _MICROS_PER_DAY)}))",
        "survey_year": YEAR,
        "n_corrections": "1",
        "n_withdrawals": "int(withdrawn)",
        "n_late": f"int({delay_expr} > {_MICROS_PER_DAY})",
        "max_delay_seconds": _floor_div_expr(delay_expr, _MICROS_PER_SECOND),
    }

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})"
            for name in ("n_corrections", "n_withdrawals", "n_late")
        }
        return df.groupBy("issue_day", YEAR).agg(
            *columns(sum_exprs | {"max_delay_seconds": "max(max_delay_seconds)"})
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            daily_table,
            aggregate_totals(batch_df.selectExpr(*alias_expressions(select_exprs))),
            batch_id,
            aggregate_totals,
        )

    run_batches(
        _stream_deduplicated_corrections(spark, data_dir, files_per_batch),
        process_batch,
        "daily_corrections",
        out,
        every,
    )
    return daily_table.read()


def stream_latest_corrections(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    buckets: int = 4,
) -> DataFrame:
    """Maintain the latest correction and the correction count for each corrected household.

    ``latest_corrections`` has one row per household after every batch. It is partitioned by year and ID
    hash bucket, with ``buckets`` fixed by the first run. Each batch rewrites only the affected partitions.
    """
    out = resolve_output_folder(spark, out)
    table = PublishedTable(spark, f"{out}/latest_corrections", _bucket_expr(buckets))
    output_columns = [
        *HOUSEHOLD_KEY,
        "correction_id",
        "issued_at",
        "withdrawn",
        *CORRECTABLE_COLUMNS.values(),
    ]

    def merge_corrections(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, HOUSEHOLD_KEY, PRECEDENCE_COLUMNS, n_corrections="sum(n_corrections)"
        ).select(*df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            table,
            batch_df.selectExpr(*output_columns, "1L AS n_corrections"),
            batch_id,
            merge_corrections,
        )

    run_batches(
        _stream_deduplicated_corrections(spark, data_dir, files_per_batch),
        process_batch,
        "latest_corrections",
        out,
        every,
    )
    return table.read()


def stream_poverty_rates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    households_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Incrementally update each year's poverty rate against its published poverty line, which stays fixed.

    The first run snapshots the poverty lines and the sample, partitioned by year and ID hash bucket. Each
    batch then retracts its households' previous contributions to the yearly totals and adds their new
    ones. It reads only those households' buckets from the sample and the stored corrections.
    """
    out = resolve_output_folder(spark, out)
    base_table, rates_table = (
        PublishedTable(spark, f"{out}/poverty_{name}") for name in ("base", "rates")
    )
    if not rates_table.exists():
        sample_df = build_income_sample(read_households(spark, data_dir), "hh_id")
        totals_df = materialize_statistics(
            _aggregate_rates(
                _compute_rate_contributions(
                    sample_df.selectExpr("*", "1 AS sign"), yearly_lines(sample_df)
                )
            )
        )
        n_buckets = (
            totals_df.selectExpr("max(n_households)").first()[0] or 0
        ) // households_per_bucket + 1
        bucketed_df = (
            sample_df.withColumn("bucket", expr(_bucket_expr(n_buckets)))
            .hint("rebalance", "bucket")
            .drop("bucket")
        )
        PublishedTable(spark, base_table.folder.path, _bucket_expr(n_buckets)).replace(
            bucketed_df, tag=n_buckets
        )
        rates_table.replace(totals_df)
    corrections_table = PublishedTable(
        spark, f"{out}/poverty_corrections", _bucket_expr(base_table.tag())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = stage(
            select_incomes(
                get_latest_corrections(batch_df),
                "hh_id",
                *PRECEDENCE_COLUMNS,
                "withdrawn",
            )
        )
        # Update the rates first, while the corrections table still holds its pre-batch state.
        if not is_batch_committed(rates_table, batch_id):
            affected_partitions = base_table.partitions_of(updates_df)
            current_rates_df = rates_table.read()
            existing_df = union_by_name(
                table.read(affected_partitions)
                for table in (base_table, corrections_table)
                if table.exists()
            )
            contributions_df = _compute_rate_contributions(
                _build_signed_changelog(existing_df, updates_df), current_rates_df
            )
            rates_table.replace(
                _aggregate_rates(union_by_name([current_rates_df, contributions_df])),
                batch_id,
            )
        upsert_batch(
            corrections_table,
            updates_df,
            batch_id,
            lambda df: get_latest_records(df, HOUSEHOLD_KEY, PRECEDENCE_COLUMNS),
        )

    run_batches(
        stream_table(spark, data_dir, "hh_corrections", files_per_batch),
        process_batch,
        "poverty_rates",
        out,
        every,
    )
    return rates_table.read().select(YEAR, "pov_line", "n_households", "people", "pov")


def _bucket_expr(n_buckets: int) -> str:
    """Return a SQL expression for a household's partition, with ``n_buckets`` hash buckets per year."""
    return f"{year_partition_expr(YEAR)} * {n_buckets}L + pmod(xxhash64(hh_id), {n_buckets})"


def _stream_deduplicated_corrections(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    corrections_df = stream_table(spark, data_dir, "hh_corrections", files_per_batch)
    return join_first_arrivals([corrections_df.drop("remark")], ["correction_id"])


def _floor_div_expr(micros_expr: str, divisor: int) -> str:
    """Return a SQL expression for floor division, which rounds negative values down too."""
    return f"(({micros_expr} - pmod({micros_expr}, {divisor})) DIV {divisor})"


def _build_signed_changelog(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each updated household's effective version before the batch (``sign`` -1) and after it (``sign`` 1)."""
    history_df = union_by_name(
        [
            semi_join(existing_df, updates_df.select(*HOUSEHOLD_KEY)),
            updates_df.selectExpr("*", "true AS is_new"),
        ]
    )
    # The base sample row has a null issue timestamp, so every correction takes precedence over it.
    version_expr = f"struct({', '.join(PRECEDENCE_COLUMNS)}, withdrawn, inc_cu, people)"
    versions_df = history_df.groupBy(*HOUSEHOLD_KEY).agg(
        *columns(
            {
                "old": f"max(IF(is_new, NULL, {version_expr}))",
                "new": f"max({version_expr})",
            }
        )
    )
    changelog_df = versions_df.filter("NOT (old <=> new)").selectExpr(
        YEAR, "stack(2, -1, old, 1, new) AS (sign, version)"
    )
    return changelog_df.select(YEAR, "sign", "version.*").filter(
        f"withdrawn IS NOT TRUE AND {HAS_USABLE_INCOME}"
    )


def _compute_rate_contributions(
    households_df: DataFrame, poverty_lines_df: DataFrame
) -> DataFrame:
    """Compute each household's signed contribution to the yearly totals, for years that have a poverty line."""
    is_poor_expr = "int(inc_cu < pov_line)"
    contribution_exprs = dict(
        zip(
            _RATE_TOTAL_COLUMNS,
            [
                "sign",
                f"sign * {is_poor_expr}",
                "sign * people",
                f"sign * people * {is_poor_expr}",
            ],
        )
    )
    joined_df = join_group_statistics(
        households_df, poverty_lines_df.select(YEAR, "pov_line"), [YEAR], "inner"
    )
    return joined_df.selectExpr(
        YEAR, "pov_line", *alias_expressions(contribution_exprs)
    )


def _aggregate_rates(contributions_df: DataFrame) -> DataFrame:
    # Reset a weighted total when its exact count reaches zero, to remove floating-point residue from retractions.
    agg_exprs = {
        "n_households": "sum(n_households)",
        "n_poor": "sum(n_poor)",
        "people": "IF(sum(n_households) = 0, 0D, sum(people))",
        "poor_people": "IF(sum(n_poor) = 0, 0D, sum(poor_people))",
    }
    yearly_totals_df = contributions_df.groupBy(YEAR, "pov_line").agg(
        *columns(agg_exprs)
    )
    return yearly_totals_df.selectExpr("*", "try_divide(poor_people, people) AS pov")
