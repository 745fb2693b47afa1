"""Streaming jobs for raw lines and stored records.

Like all streaming jobs, these process the files available in ``data_dir``, at most
``files_per_batch`` at a time, and return the state of their tables. When rerun with the same ``out``,
they resume from their checkpoint. Given a trigger interval (``every``), they keep running instead of returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import (
    HH_DETAIL,
    HH_REGISTER,
    HOUSEHOLD_KEY,
    RECORD_TYPES,
    YEAR,
    RecordType,
)
from hearthline.functions.aggregates import count_non_null_values
from hearthline.functions.columns import columns, literal
from hearthline.harmonise.incomes import HAS_USABLE_INCOME, select_incomes
from hearthline.operators.linking import union_by_name
from hearthline.operators.versions import has_complete_key
from hearthline.session import parallel_map
from hearthline.sources.delivery import open_delivery
from hearthline.sources.published import PublishedTable, resolve_output_folder
from hearthline.sources.tables import stream_table
from hearthline.streaming.incremental import (
    join_first_arrivals,
    merge_batch_totals,
    append_batch,
    run_batches,
)


def stream_wave_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming raw lines, append each to its record type's table exactly once, and return summary statistics."""
    out = resolve_output_folder(spark, out)
    raw_waves = open_delivery(spark, data_dir)
    tables = {
        record_type: PublishedTable(spark, f"{out}/streamed/{record_type.table}")
        for record_type in RECORD_TYPES
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_waves = raw_waves.with_lines(batch_df.persist())
        try:
            parallel_map(
                spark,
                lambda record_type: append_batch(
                    tables[record_type],
                    batch_waves.records(record_type.letter, YEAR),
                    batch_id,
                ),
                tables,
            )
        finally:
            batch_df.unpersist()

    run_batches(
        stream_table(spark, data_dir, "wave_lines", files_per_batch),
        process_batch,
        "wave_ingest",
        out,
        every,
    )

    def summarize_table(record_type: RecordType) -> DataFrame:
        records_df = tables[record_type].read()
        summary_exprs = {
            "rec_type": literal(record_type.letter),
            "n_rows": "count(*)",
            "n_keyless": f"count_if(NOT ({has_complete_key(record_type.key)}))",
            "n_filled": count_non_null_values(records_df.drop(YEAR).columns),
            "total": f"sum({record_type.control_total})",
        }
        return records_df.groupBy(YEAR).agg(*columns(summary_exprs))

    return union_by_name(map(summarize_table, RECORD_TYPES))


def stream_mean_income(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each wave's mean income. A household is included once both its register and interview records arrive."""
    out = resolve_output_folder(spark, out)
    register_df = stream_table(
        spark, data_dir, HH_REGISTER.table, files_per_batch
    ).selectExpr("db010 AS survey_year", "db030 AS hh_id", "db090 AS hh_weight")
    detail_df = stream_table(
        spark, data_dir, HH_DETAIL.table, files_per_batch
    ).selectExpr(
        "hb010 AS survey_year",
        "hb030 AS hh_id",
        "hx040 AS hh_size",
        "hx240 AS hh_cunits",
        "vhrentaa AS hh_inc",
    )
    totals_table = PublishedTable(spark, f"{out}/mean_income")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" for name in ("n_households", "people", "income")
        }
        return df.groupBy(YEAR).agg(
            *columns(sum_exprs | {"inc_mean": "sum(income) / sum(people)"})
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        contributions_df = (
            select_incomes(batch_df)
            .filter(HAS_USABLE_INCOME)
            .selectExpr("*", "1 AS n_households", "people * inc_cu AS income")
        )
        merge_batch_totals(
            totals_table, aggregate_totals(contributions_df), batch_id, aggregate_totals
        )

    run_batches(
        join_first_arrivals([register_df, detail_df], HOUSEHOLD_KEY),
        process_batch,
        "mean_income",
        out,
        every,
    )
    return totals_table.read().drop("income")
