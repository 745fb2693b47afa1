"""Read the input tables of a data directory with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from hearthline.codebook import RECORD_TYPES, YEAR, RecordType
from hearthline.sources.files import Folder
from hearthline.sources.published import PublishedTable

SCHEMAS = {record_type.table: record_type.schema for record_type in RECORD_TYPES} | {
    "region_codes": "region_code string, region_label string, sort_order int",
    "price_index": "price_year bigint, cpi double",
    "wave_files": "survey_year int, rec_type string, filename string, header_line string",
    "dictionary_lines": "rec_type string, line_no int, line_text string",
    "wave_lines": "line_id bigint, survey_year int, filename string, line_text string",
    "wave_archives": """
        archive_id bigint, survey_year int, rec_type string, filename string, received_at timestamp,
        payload binary""",
    "hh_corrections": """
        correction_id bigint, survey_year int, hh_id bigint, withdrawn boolean, issued_at timestamp,
        received_at timestamp, db090 double, hx040 int, hx240 double, vhrentaa double, remark string""",
}

# Code lists, data dictionaries and wave lists are maintained manually and don't grow with the sample.
MAX_METADATA_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the latest version published at ``<name>``, falling back to plain Parquet at ``<name>.parquet``."""
    published_table = PublishedTable(spark, f"{data_dir}/{name}")
    if published_table.exists():
        return published_table.read()
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        Folder(spark, data_dir).exists(f"{name}.parquet")
        or PublishedTable(spark, f"{data_dir}/{name}").exists()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``<name>.parquet`` as a stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def ensure_parallelism(df: DataFrame, partition_expr: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits. Use before work far costlier than the read."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, expr(partition_expr))


def collect_metadata_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata needed to build a query plan, such as a schema. Raise if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(f"Expected at most {MAX_METADATA_ROWS} {description}")
    return rows


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct survey years in ``df``, in ascending order."""
    return sorted(
        row[YEAR] for row in collect_metadata_rows(df.select(YEAR).distinct(), "waves")
    )


class RecordTables:
    """The four record tables, keyed by record type. Rows that share a table's key are exact duplicates.

    Tables are loaded lazily, so a job requires only the tables that it reads.
    """

    def __init__(self, load_table: Callable[[RecordType], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, record_type: RecordType) -> DataFrame:
        return self._open_table(record_type)

    def in_waves(self, year_predicate: Callable[[Column], Column]) -> RecordTables:
        """Return the tables filtered by year. The predicate is pushed down to the scans."""
        return RecordTables(
            lambda record_type: self[record_type].filter(
                year_predicate(col(record_type.key[0]))
            )
        )


def read_records(spark: SparkSession, data_dir: str) -> RecordTables:
    """Return the record tables in ``data_dir``."""
    return RecordTables(
        lambda record_type: read_table(spark, data_dir, record_type.table)
    )
