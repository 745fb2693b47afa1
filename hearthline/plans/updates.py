"""Jobs that incrementally update stored tables. Each is safe to interrupt and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hearthline.codebook import (
    HH_REGISTER,
    HOUSEHOLD_KEY,
    RECORD_TYPES,
    YEAR,
    RecordType,
)
from hearthline.functions.aggregates import count_null_values
from hearthline.functions.columns import columns, literal
from hearthline.harmonise.corrections import (
    CORRECTABLE_COLUMNS,
    apply_corrections,
    get_active_households,
    init_ledger,
)
from hearthline.harmonise.households import household_table
from hearthline.harmonise.incomes import build_income_sample
from hearthline.harmonise.regions import read_regions
from hearthline.harmonise.stored import (
    get_household_lineage,
    households_of_years,
    read_households,
    find_stale_households,
    publish_regions,
    get_published_household_table,
)
from hearthline.operators.linking import semi_join_deduplicated, union_by_name
from hearthline.operators.versions import differences
from hearthline.reports.revisions import revised_series, unrevised_series
from hearthline.session import parallel_map, run_in_parallel
from hearthline.sources.archives import (
    ingest_archives,
    late_records_ledger,
    merge_records_for_write,
)
from hearthline.sources.extracts import YearlyExtracts
from hearthline.sources.published import PublishedTable, resolve_output_folder
from hearthline.sources.scratch import stage
from hearthline.sources.tables import has_table, read_records, read_table
from hearthline.sources.yearly import (
    LATE,
    OTHER_YEARS,
    rebalance_by_year,
    year_partition_filter,
    record_table,
    yearly_table,
)

# Amounts within this tolerance are treated as equal, since floating-point sums depend on summation order.
_ROUNDING_TOLERANCE = 1e-6


def append_new_wave(
    spark: SparkSession, data_dir: str, out: str | None = None, reload: bool = True
) -> DataFrame:
    """Load the latest wave into the stored household table and return a yearly summary of the table.

    Missing earlier waves are backfilled, and existing ones are left unchanged.
    The new wave is built from its own records and overwrites any previous load of it. With
    ``reload`` it is written a second time, so the summary also shows that the load is idempotent.
    """
    records = read_records(spark, data_dir)
    regions = read_regions(spark, data_dir)
    table = get_published_household_table(spark, resolve_output_folder(spark, out))
    register_years_df = records[HH_REGISTER].selectExpr("db010 AS survey_year")
    max_year_by_partition = dict(
        register_years_df.groupBy(expr(table.partition_by)).agg(F.max(YEAR)).collect()
    )
    latest_year = max(max_year_by_partition.values(), default=None)
    latest_partitions = [
        partition
        for partition, year in max_year_by_partition.items()
        if year == latest_year
    ]
    missing_partitions = sorted(
        {*max_year_by_partition} - {*table.versions(), *latest_partitions}
    )

    def build_waves(years: list[int]) -> DataFrame:
        return household_table(
            records.in_waves(lambda year: year_partition_filter(year, years)), regions
        )

    def backfill_missing_waves() -> None:
        if missing_partitions:
            table.replace_partitions(
                build_waves(missing_partitions), missing_partitions
            )

    _, latest_wave_df = run_in_parallel(
        spark, backfill_missing_waves, lambda: stage(build_waves(latest_partitions))
    )
    for _ in range(2 if reload else 1):
        table.replace_partitions(latest_wave_df, latest_partitions)
    agg_exprs = {
        "is_new": f"survey_year = {literal(latest_year)}",
        "n_rows": "count(*)",
        "n_null_cells": count_null_values(latest_wave_df.columns),
        "total_income": "sum(hh_inc)",
    }
    return table.read().groupBy(YEAR).agg(*columns(agg_exprs))


def apply_household_corrections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the correction feed's updates, inserts and withdrawals into the stored household incomes.

    The first run initialises the ledger from the sample. Later runs on the same ``out`` treat the feed as
    an incremental batch and rewrite only the affected year partitions.
    """
    ledger = _apply_corrections_to_ledger(
        spark, data_dir, resolve_output_folder(spark, out)
    )
    return get_active_households(ledger.read()).withColumnsRenamed(CORRECTABLE_COLUMNS)


def revised_poverty_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish yearly poverty lines and rates before and after corrections, with counts of reclassified households.

    The series is first published from the uncorrected sample. The feed is merged into the same ledger as in
    ``apply_household_corrections``, so batches can be applied through either job. Only years with new
    corrections are then recomputed and rewritten.
    """
    out = resolve_output_folder(spark, out)
    households_df = read_households(spark, data_dir)
    series_table = yearly_table(spark, f"{out}/poverty_series")

    def publish_unrevised() -> None:
        if not series_table.exists():
            series_table.replace(unrevised_series(build_income_sample(households_df)))

    ledger, _ = run_in_parallel(
        spark,
        lambda: _apply_corrections_to_ledger(spark, data_dir, out),
        publish_unrevised,
    )
    lineage = {"ledger": ledger.versions()}
    corrected_df = ledger.read(series_table.outdated(lineage)).filter(
        "correction_id IS NOT NULL"
    )
    years = series_table.partitions_of(corrected_df)
    sample_df = build_income_sample(
        households_df.filter(year_partition_filter(col(YEAR), years)), "hh_id"
    )
    return series_table.replace_partitions(
        revised_series(series_table.read(years), sample_df, corrected_df),
        years,
        lineage,
    ).read()


def merge_late_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert late-arriving archives into the four record tables, and count the kept, replaced and inserted rows.

    The latest delivery of a record replaces the entire stored row. Unreadable archives and records
    without a key are written to ``quarantine/``.

    Tables missing from ``out`` are initialised from ``data_dir``. After that, only new archives are extracted and
    only the affected year partitions are rewritten. Archives may arrive in batches, in any order. The counts
    compare all archives ingested so far with the records in ``data_dir``, or in ``out`` if ``data_dir`` has none.
    """
    out = resolve_output_folder(spark, out)
    records_folder = _resolve_records_folder(spark, data_dir, out)
    base_dfs = {
        record_type: read_table(spark, records_folder, record_type.table)
        for record_type in RECORD_TYPES
    }
    _ingest_archives(spark, data_dir, out)
    _merge_archives(spark, data_dir, out)

    def compute_merge_metrics(record_type: RecordType) -> DataFrame:
        late_keys_df = (
            late_records_ledger(spark, out, record_type).read().select(*record_type.key)
        )
        flagged_dfs = [
            record_table(spark, out, record_type)
            .read()
            .selectExpr(record_type.key[0], "1 AS merged", record_type.control_total),
            late_keys_df.selectExpr(record_type.key[0], "1 AS late"),
            semi_join_deduplicated(
                base_dfs[record_type].select(*record_type.key), late_keys_df
            ).selectExpr(record_type.key[0], "1 AS replaced"),
        ]
        agg_exprs = {
            "n_kept": "count(merged) - count(late)",
            "n_replaced": "count(replaced)",
            "n_inserted": "count(late) - count(replaced)",
            "total": f"sum({record_type.control_total})",
        }
        grouped_by_year = union_by_name(flagged_dfs).groupBy(
            lit(record_type.letter).alias("rec_type"),
            col(record_type.key[0]).alias(YEAR),
        )
        return grouped_by_year.agg(*columns(agg_exprs))

    return union_by_name(parallel_map(spark, compute_merge_metrics, RECORD_TYPES))


def refresh_household_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Propagate late-arriving archives to the stored household table and its extracts, and log the changes.

    If ``out`` has no household table, it is first built from the pre-merge records. The archives are
    then merged as in ``merge_late_archives``, and only the affected year partitions are rewritten. Unless
    other inputs have also changed, only the households that late records can affect are rebuilt. The change log,
    stored as ``household_changes``, lists each household that the latest refresh inserted or updated,
    with its changed columns and its income before and after.
    """
    out = resolve_output_folder(spark, out)
    regions = publish_regions(read_table(spark, data_dir, "region_codes"), out)
    table = get_published_household_table(spark, out)
    change_log = PublishedTable(spark, f"{out}/household_changes")

    def create_table_if_missing() -> None:
        if table.exists():
            return
        records_folder = _resolve_records_folder(spark, data_dir, out)
        initial_lineage = get_household_lineage(spark, records_folder, regions.version)
        # Records already in ``out`` may not have originated from ``records_folder``.
        if records_folder != out and any(
            record_table(spark, out, record_type).exists()
            for record_type in RECORD_TYPES
        ):
            initial_lineage["other_records"] = str(records_folder)
        table.replace(
            rebalance_by_year(
                household_table(read_records(spark, records_folder), regions)
            ),
            initial_lineage,
        )

    run_in_parallel(
        spark, create_table_if_missing, lambda: _ingest_archives(spark, data_dir, out)
    )
    _merge_archives(spark, data_dir, out)

    lineage = get_household_lineage(spark, out, regions.version)
    years = table.outdated(lineage)
    if years or not change_log.exists():
        stale = find_stale_households(spark, out, lineage, years)
        after_df = stage(households_of_years(spark, out, regions, years, only=stale))
        before_df, unaffected_df = (
            stale.split(table.read(years))
            if stale
            else (table.read(years), after_df.limit(0))
        )
        changes_df = differences(
            before_df, after_df, HOUSEHOLD_KEY, _ROUNDING_TOLERANCE
        ).selectExpr(
            *HOUSEHOLD_KEY,
            "IF(changed IS NULL, 'inserted', 'updated') AS status",
            "array_size(changed) AS n_changed",
            "array_join(changed, ',') AS changed_columns",
            "before.hh_inc AS inc_before",
            "after.hh_inc AS inc_after",
        )
        # Write the log first. Until the table is updated, a restart finds the same years and writes the same log.
        change_log.replace(changes_df)
        table.replace_partitions(
            unaffected_df.unionByName(rebalance_by_year(after_df)), years, lineage
        )
    YearlyExtracts(spark, f"{out}/extracts").follow(
        table, sorted({*table.versions()} - {OTHER_YEARS})
    )
    return change_log.read()


def _apply_corrections_to_ledger(
    spark: SparkSession, data_dir: str, out: str
) -> PublishedTable:
    corrections_df = read_table(spark, data_dir, "hh_corrections")
    ledger = yearly_table(spark, f"{out}/household_incomes")
    if not ledger.exists():
        return ledger.replace(
            apply_corrections(
                init_ledger(read_households(spark, data_dir)), corrections_df
            )
        )
    years = ledger.partitions_of(corrections_df)
    return ledger.replace_partitions(
        apply_corrections(ledger.read(years), corrections_df), years
    )


def _resolve_records_folder(spark: SparkSession, data_dir: str, out: str) -> str:
    return data_dir if has_table(spark, data_dir, HH_REGISTER.table) else out


def _ingest_archives(spark: SparkSession, data_dir: str, out: str) -> None:
    ingest_archives(
        *(
            read_table(spark, data_dir, name)
            for name in ("wave_archives", "dictionary_lines")
        ),
        out,
    )


def _merge_archives(spark: SparkSession, data_dir: str, out: str) -> None:
    def upsert_late_records(record_type: RecordType) -> None:
        table = record_table(spark, out, record_type)
        ledger = late_records_ledger(spark, out, record_type)
        ledger_versions = ledger.versions()
        if table.exists():
            table.refresh(
                {LATE: ledger_versions},
                lambda years: merge_records_for_write(
                    table.read(years), ledger, record_type, years
                ),
            )
        else:
            base_df = read_table(spark, data_dir, record_type.table)
            table.replace(
                merge_records_for_write(
                    base_df, ledger, record_type, list(ledger_versions), has_copies=True
                ),
                {LATE: ledger_versions},
            )

    parallel_map(spark, upsert_late_records, RECORD_TYPES)
