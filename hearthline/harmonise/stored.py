"""Read households from the stored table if it is up to date, otherwise rebuild them from the source records.

Scanning the stored table needs no shuffle, so materialising it once makes every later estimate cheaper.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthline.codebook import HH_REGISTER, RECORD_TYPES
from hearthline.harmonise.households import (
    HEAD_ORIGIN,
    HOUSEHOLD_TABLE,
    find_affected_households,
    get_head_origins,
    household_table,
    build_households_with_adults,
    join_household_records,
    filter_records_by_household,
)
from hearthline.harmonise.regions import NO_REGIONS, Regions
from hearthline.operators.sieve import BloomFilter
from hearthline.sources.archives import late_records_ledger
from hearthline.sources.published import PublishedTable
from hearthline.sources.tables import RecordTables, has_table, read_records, read_table
from hearthline.sources.yearly import LATE, PARSED, record_table, yearly_table

_LOG = logging.getLogger(__name__)


def read_households(
    spark: SparkSession,
    data_dir: str,
    regions: Regions | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Read every household's weight, size, incomes, official flags and tenure.

    Passing ``regions`` adds ``region_no``, and ``with_origin`` adds the household head's ``origin``.
    """
    households = read_household_table_if_fresh(spark, data_dir)
    if households is None:
        records = read_records(spark, data_dir)
        head_origins = [get_head_origins(records)] if with_origin else []
        households = join_household_records(records, *head_origins, regions=regions)
    elif regions:
        households = households.withColumn(
            "region_no", expr(regions.number_of_label("hh_region"))
        )
    return (
        households.withColumn("origin", expr(HEAD_ORIGIN))
        if with_origin
        else households
    )


def read_households_with_heads(
    spark: SparkSession, data_dir: str, regions: Regions = NO_REGIONS
) -> DataFrame:
    """Read or rebuild the household table.

    The head's activity over the year may be absent, and ``hh_region`` is only guaranteed when ``regions`` is given.
    """
    stored_df = read_household_table_if_fresh(spark, data_dir)
    return (
        household_table(read_records(spark, data_dir), regions, head_activity=False)
        if stored_df is None
        else stored_df
    )


def read_households_with_adults(
    spark: SparkSession, data_dir: str, regions: Regions = NO_REGIONS
) -> DataFrame:
    """Read households with at least the columns of ``build_households_with_adults``."""
    stored_df = read_household_table_if_fresh(spark, data_dir)
    return (
        build_households_with_adults(read_records(spark, data_dir), regions)
        if stored_df is None
        else stored_df
    )


def read_household_table_if_fresh(
    spark: SparkSession, data_dir: str
) -> DataFrame | None:
    """Return the stored household table if its lineage is current or the folder has no records, otherwise None."""
    if not has_table(spark, data_dir, HOUSEHOLD_TABLE):
        return None
    if has_table(spark, data_dir, HH_REGISTER.table):
        lineage = get_household_lineage(
            spark, data_dir, PublishedTable(spark, f"{data_dir}/region_codes").tag()
        )
        has_lineage = all(
            record_table(spark, data_dir, record_type).sources()
            for record_type in RECORD_TYPES
        )
        if (
            not has_lineage
            or get_published_household_table(spark, data_dir).sources() != lineage
        ):
            _LOG.info(
                "The household table in %s may be older than the records, which are linked anew",
                data_dir,
            )
            return None
    return read_table(spark, data_dir, HOUSEHOLD_TABLE)


def get_published_household_table(spark: SparkSession, folder: str) -> PublishedTable:
    return yearly_table(spark, f"{folder}/{HOUSEHOLD_TABLE}")


def get_household_lineage(
    spark: SparkSession, folder: str, regions_version: str
) -> dict:
    """Return the versions of the household table's inputs: the region lookup and each record table by year."""
    return {"regions": regions_version} | {
        f"{source}/{record_type.table}": record_table(spark, folder, record_type)
        .sources()
        .get(source, {})
        for record_type in RECORD_TYPES
        for source in (PARSED, LATE)
    }


def publish_regions(region_codes: DataFrame, output_dir: str) -> Regions:
    """Publish the region lookup to ``output_dir``, unless the same version is already there."""
    regions = Regions.from_table(region_codes)
    table = PublishedTable(region_codes.sparkSession, f"{output_dir}/region_codes")
    if table.tag() != regions.version:
        table.replace(region_codes, regions.version)
    return regions


def households_of_years(
    spark: SparkSession,
    folder: str,
    regions: Regions,
    years: Sequence[int],
    only: BloomFilter | None = None,
) -> DataFrame:
    """Build the household table for ``years`` from stored records, limited to matches of ``only`` if given."""
    records = _read_records_for_years(spark, folder, years)
    return household_table(
        filter_records_by_household(records, only) if only else records, regions
    )


def find_stale_households(
    spark: SparkSession, folder: str, lineage: dict, years: Sequence[int]
) -> BloomFilter | None:
    """Return a Bloom filter of households in ``years`` that late records may have changed since the table was stored.

    Return None if the stored lineage differs from ``lineage`` in more than late records, as any household may be stale.
    """

    def drop_late_sources(versions: dict) -> dict:
        return {
            name: version
            for name, version in versions.items()
            if not name.startswith(f"{LATE}/")
        }

    if drop_late_sources(
        get_published_household_table(spark, folder).sources()
    ) != drop_late_sources(lineage):
        return None
    late_records = RecordTables(
        lambda record_type: late_records_ledger(spark, folder, record_type).read(years)
    )
    return BloomFilter(
        find_affected_households(
            _read_records_for_years(spark, folder, years), late_records
        )
    )


def _read_records_for_years(
    spark: SparkSession, folder: str, years: Sequence[int]
) -> RecordTables:
    return RecordTables(
        lambda record_type: record_table(spark, folder, record_type).read(years)
    )
