"""End-to-end jobs that build reports from raw yearly files. See ``sources.delivery`` for the input layout."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.codebook import (
    HH_DETAIL,
    HH_REGISTER,
    PERSON_REGISTER,
    RECORD_TYPES,
    STUDY_WAVE,
    YEAR,
    RecordType,
)
from hearthline.functions.columns import columns, alias_expressions
from hearthline.harmonise.regions import Regions
from hearthline.harmonise.stored import (
    get_household_lineage,
    households_of_years,
    publish_regions,
    get_published_household_table,
)
from hearthline.operators.versions import (
    ReconciliationResult,
    reconcile,
    get_conflict_free_records,
)
from hearthline.reports.inequality import publish_inequality_study
from hearthline.reports.poverty import publish_poverty_tables
from hearthline.session import parallel_map, run_in_parallel
from hearthline.sources.archives import late_records_ledger, upsert_late_records
from hearthline.sources.delivery import (
    open_delivery,
    read_region_codes,
    get_wave_versions,
)
from hearthline.sources.extracts import YearlyExtracts
from hearthline.sources.parsing import storage_cast_exprs
from hearthline.sources.published import PublishedTable, resolve_output_folder
from hearthline.sources.tables import RecordTables
from hearthline.sources.yearly import LATE, PARSED, record_table, year_partition_expr

_LOG = logging.getLogger(__name__)

# The partition id of parsed records is the wave followed by the four-digit year found in the records.
_YEAR_MULTIPLIER = 10_000


class DeliveryRejectedError(ValueError):
    """Raised when too many of a delivery's records are quarantined for the rest to give reliable estimates."""


def raw_waves_to_poverty_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    years: Sequence[int] | None = None,
    max_rejected_share: float | None = None,
) -> DataFrame:
    """Build the record tables, household table, extracts and poverty report for the listed waves, or for ``years``.

    Records with a missing key, and all records of a key with conflicting values, are written to ``quarantine/``.
    If they exceed ``max_rejected_share`` for any record type, the run fails and leaves the
    household table, extracts and reports unchanged. After a successful run, other jobs can use
    ``out`` as their ``data_dir``.

    Tables are partitioned by year, with lineage tracked per partition, so a restart resumes where the
    last run stopped. When files are added or redelivered, only their waves are parsed and only the
    affected years are rewritten. The report is fully recomputed because its standard errors depend on all
    years. Late-arriving archives already merged into ``out`` still apply.
    """
    out = resolve_output_folder(spark, out)
    wave_versions = get_wave_versions(spark, data_dir, years)
    parallel_map(
        spark,
        lambda record_type: _store_records(
            spark, data_dir, out, record_type, wave_versions, max_rejected_share
        ),
        RECORD_TYPES,
    )
    regions = publish_regions(read_region_codes(spark, data_dir), out)
    household_table = get_published_household_table(spark, out).refresh(
        get_household_lineage(spark, out, regions.version),
        partial(households_of_years, spark, out, regions),
    )

    def refresh_report() -> DataFrame:
        summary_table = PublishedTable(spark, f"{out}/poverty_summary")
        households_df = household_table.read()
        version_tag = sorted(
            f"{year} {version}" for year, version in household_table.versions().items()
        )
        if summary_table.tag() != version_tag:
            counts_df = households_df.groupBy(YEAR).agg(
                *columns({"n_households": "count(*)"})
            )
            summary_table.replace(
                counts_df.join(publish_poverty_tables(households_df, out), YEAR),
                version_tag,
            )
        return summary_table.read()

    extracts = YearlyExtracts(spark, f"{out}/extracts")
    return run_in_parallel(
        spark,
        refresh_report,
        lambda: extracts.follow(
            household_table, list(wave_versions) if years is None else years
        ),
    )[0]


def wave_inequality_report(
    spark: SparkSession, data_dir: str, out: str | None = None, year: int = STUDY_WAVE
) -> DataFrame:
    """Compute income and poverty by sex, poverty depth, Gini, S80/S20 and Palma from one wave's raw files.

    Also publishes the wave's income table, Lorenz curve, and tables by decile and region. Every
    record's year is overwritten with ``year``. Ids with conflicting records are excluded.
    """
    delivery = open_delivery(
        spark,
        data_dir,
        [year],
        [
            record_type.letter
            for record_type in (HH_REGISTER, HH_DETAIL, PERSON_REGISTER)
        ],
    )

    def read_wave_records(record_type: RecordType) -> DataFrame:
        parsed_df = delivery.records(record_type.letter).withColumn(
            record_type.key[0], lit(year)
        )
        return get_conflict_free_records(parsed_df, record_type.key).selectExpr(
            *alias_expressions(
                storage_cast_exprs(delivery.variables[record_type.letter], record_type)
            )
        )

    regions = Regions.from_table(read_region_codes(spark, data_dir))
    return publish_inequality_study(
        RecordTables(read_wave_records), regions, resolve_output_folder(spark, out)
    )


def _store_records(
    spark: SparkSession,
    data_dir: str,
    out: str,
    record_type: RecordType,
    wave_versions: Mapping[int, str],
    max_rejected_share: float | None,
) -> None:
    """Incrementally refresh a record table and its quarantine table to match ``wave_versions``."""
    parsed_table = _parse_changed_waves(
        spark, data_dir, out, record_type, wave_versions
    )
    partition_versions = {
        partition_id: version
        for partition_id, version in sorted(parsed_table.versions().items())
        if partition_id // _YEAR_MULTIPLIER in wave_versions
    }
    lineage_by_year = defaultdict(str)
    for partition_id, version in partition_versions.items():
        lineage_by_year[partition_id % _YEAR_MULTIPLIER] += f"{partition_id} {version} "

    @cache
    def reconcile_years(*years: int) -> ReconciliationResult:
        parsed_df = parsed_table.read(
            partition_id
            for partition_id in partition_versions
            if partition_id % _YEAR_MULTIPLIER in years
        )
        return reconcile(parsed_df, record_type.key, provenance=["line_id", YEAR])

    ledger = late_records_ledger(spark, out, record_type)
    record_table(spark, out, record_type).refresh(
        {PARSED: lineage_by_year, LATE: ledger.versions()},
        lambda years: upsert_late_records(
            reconcile_years(*years).accepted, ledger, record_type, years
        ),
    )
    quarantine_table = record_table(spark, f"{out}/quarantine", record_type)
    quarantine_table.refresh(
        {PARSED: lineage_by_year},
        lambda years: reconcile_years(*years).rejected.hint(
            "rebalance", record_type.key[0]
        ),
    )
    if max_rejected_share is not None:
        n_rejected = quarantine_table.read().count()
        n_records = parsed_table.read(partition_versions).count()
        if n_rejected > max_rejected_share * n_records:
            raise DeliveryRejectedError(
                f"{n_rejected} of {n_records} records went to {quarantine_table.folder.path}"
            )


def _parse_changed_waves(
    spark: SparkSession,
    data_dir: str,
    out: str,
    record_type: RecordType,
    wave_versions: Mapping[int, str],
) -> PublishedTable:
    """Parse new or changed waves and return the table of parsed records, partitioned by wave and record year."""
    parsed_table = PublishedTable(
        spark,
        f"{out}/{PARSED}/{record_type.table}",
        f"{YEAR} * {_YEAR_MULTIPLIER}L + {year_partition_expr(record_type.key[0])}",
    )
    stored_versions = parsed_table.sources()
    changed_waves = {
        str(wave): version
        for wave, version in wave_versions.items()
        if stored_versions.get(str(wave)) != version
    }
    if changed_waves or not parsed_table.exists():
        _LOG.info(
            "Parsing %s of the waves %s", record_type.table, ", ".join(changed_waves)
        )
        delivery = open_delivery(
            spark, data_dir, list(map(int, changed_waves)), [record_type.letter]
        )
        records_df = delivery.stored_records(record_type, "line_id", YEAR)
        partition_ids = (
            int(wave) * _YEAR_MULTIPLIER + year
            for wave in changed_waves
            for year in range(_YEAR_MULTIPLIER)
        )
        parsed_table.replace_partitions(
            records_df, partition_ids, stored_versions | changed_waves
        )
    return parsed_table
