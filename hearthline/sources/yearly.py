"""Tables partitioned by year, so that an update rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from hearthline.codebook import YEAR, RecordType
from hearthline.sources.published import PublishedTable

# A record's year is parsed from its raw line and may be any value. Out-of-range years share one partition.
_FIRST_YEAR = 1900
_LAST_YEAR = 2199
OTHER_YEARS = 0

# Sources of a stored record table: the parsed files of a delivery, and the ledger of late-arriving archives.
PARSED, LATE = "parsed", "late"


def year_partition_expr(year_column: str) -> str:
    """Return a SQL expression that maps a year to its partition value."""
    return f"IF({year_column} BETWEEN {_FIRST_YEAR} AND {_LAST_YEAR}, {year_column}, {OTHER_YEARS})"


def year_partition_filter(year_column: Column, partitions: Sequence[int]) -> Column:
    """Return a predicate matching non-null years in ``partitions``, in a form that supports pushdown."""
    in_partitions = year_column.isin(list(partitions))
    return (
        in_partitions | ~year_column.between(_FIRST_YEAR, _LAST_YEAR)
        if OTHER_YEARS in partitions
        else in_partitions
    )


def rebalance_by_year(df: DataFrame, year_column: str = YEAR) -> DataFrame:
    """Rebalance shuffled rows by year to avoid writing one file per task per year. Large years are split."""
    return df.hint("rebalance", year_column)


def yearly_table(
    spark: SparkSession, path: str, year_column: str = YEAR
) -> PublishedTable:
    return PublishedTable(spark, path, year_partition_expr(year_column))


def record_table(
    spark: SparkSession, base_dir: str, record_type: RecordType
) -> PublishedTable:
    """Return the table for ``record_type`` under ``base_dir``, partitioned by the records' own year column."""
    return yearly_table(spark, f"{base_dir}/{record_type.table}", record_type.key[0])
