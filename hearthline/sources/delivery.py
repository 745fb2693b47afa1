"""Discover the raw files of a delivery. Two directory layouts are supported.

Raw files: gzip, xz or plain CSV files at ``<year>/<filename>``. ``manifest.csv`` lists their
year, type and filename, ``dictionaries/<type>.csv`` the variables to load, and ``regions.csv`` the
region codes and labels in report order. Each list starts with a header. Each data file is decompressed by
one task, so very large files should be split into parts, each with its own header and manifest entry.

Pre-extracted tables: ``wave_files``, ``dictionary_lines``, ``wave_lines`` and ``region_codes``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from hearthline.codebook import YEAR
from hearthline.functions.columns import columns, literal
from hearthline.functions.fields import field_at, is_non_blank, split_fields
from hearthline.operators.linking import materialize_statistics
from hearthline.sources.compressed import explode_block_lines, count_lines, unpack_files
from hearthline.sources.files import Folder
from hearthline.sources.raw import FILE_KEY, WAVE_KEY, RawWaves, filter_lines_by_files
from hearthline.sources.tables import (
    collect_metadata_rows,
    read_table,
    get_distinct_years,
)

_MANIFEST_FILE = "manifest.csv"
_DICTIONARIES_DIR = "dictionaries"
_REGIONS_FILE = "regions.csv"
_RAW_TABLES = ("wave_files", "dictionary_lines", "wave_lines")

# A line id is the file's position in the manifest, followed by an 11-digit line number.
_LINE_ID_EXPR = f"file_no * {10**11} + line_no"
_TASKS_PER_CORE = 4


def open_delivery(
    spark: SparkSession,
    root: str,
    years: Sequence[int] | None = None,
    rec_types: Sequence[str] | None = None,
) -> RawWaves:
    """Open the delivery at ``root``, optionally filtered by year and record type."""
    year_filter = _optional_isin(YEAR, years)
    file_filter = year_filter & _optional_isin("rec_type", rec_types)
    if Folder(spark, root).exists(_MANIFEST_FILE):
        return _open_raw_files(
            spark, root, _read_manifest(spark, root).filter(file_filter)
        )
    return RawWaves(
        files=lambda: read_table(spark, root, "wave_files").filter(file_filter),
        dictionary_lines=lambda: read_table(spark, root, "dictionary_lines"),
        lines_of=lambda files: filter_lines_by_files(
            read_table(spark, root, "wave_lines").filter(year_filter), files
        ),
    )


def list_waves(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct ``survey_year`` and ``rec_type`` pairs in the file list, without reading data files."""
    return _read_listed_files(spark, root).select(*WAVE_KEY).distinct()


def build_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return all files listed or found in a year folder: ``survey_year``, ``filename``, ``rec_type``, ``n_lines``.

    ``rec_type`` is null for unlisted files. ``n_lines`` is 0 for missing files and null for unreadable ones.
    """
    if Folder(spark, root).exists(_MANIFEST_FILE):
        line_counts = count_lines(
            _distribute_files(
                materialize_statistics(_list_year_files(spark, root).select(*FILE_KEY)),
                root,
            )
        )
    else:
        line_counts = (
            read_table(spark, root, "wave_lines")
            .groupBy(*FILE_KEY)
            .agg(*columns({"n_lines": "count(*)"}))
        )
    inventory = _read_listed_files(spark, root).join(
        line_counts.withColumn("is_found", lit(True)), FILE_KEY, "full"
    )
    return inventory.selectExpr(
        *FILE_KEY, "rec_type", "IF(is_found, n_lines, 0) AS n_lines"
    )


def read_region_codes(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivery's region lookup table in the ``region_codes`` schema."""
    if not Folder(spark, root).exists(_REGIONS_FILE):
        return read_table(spark, root, "region_codes")
    data_lines = _read_numbered_lines(spark, f"{root}/{_REGIONS_FILE}").filter(
        f"line_no > 1 AND {is_non_blank('line_text')}"
    )
    fields = split_fields("line_text")
    return data_lines.selectExpr(
        f"{field_at(fields, 0)} AS region_code",
        f"{field_at(fields, 1)} AS region_label",
        "line_no - 1 AS sort_order",
    )


def get_wave_versions(
    spark: SparkSession, root: str, years: Sequence[int] | None = None
) -> dict[int, str]:
    """Return a fingerprint per listed wave that changes with the size or modification time of any of its inputs."""
    folder = Folder(spark, root)
    if not folder.exists(_MANIFEST_FILE):
        listed_years = get_distinct_years(
            read_table(spark, root, "wave_files").filter(_optional_isin(YEAR, years))
        )
        return dict.fromkeys(
            listed_years,
            _compute_fingerprint(folder, [f"{table}.parquet" for table in _RAW_TABLES]),
        )
    dictionary_hash = _compute_fingerprint(
        folder,
        [f"{_DICTIONARIES_DIR}/{name}" for name in folder.names(_DICTIONARIES_DIR)],
    )
    files = (
        _read_manifest(spark, root)
        .filter(_optional_isin(YEAR, years))
        .join(_list_year_files(spark, root, years), FILE_KEY, "left")
    )
    checksums = files.groupBy(YEAR).agg(
        expr("sum(CAST(xxhash64(rec_type, filename, stamp) AS decimal(38)))")
    )
    return {
        year: _compute_fingerprint(folder, [], dictionary_hash, checksum)
        for year, checksum in sorted(collect_metadata_rows(checksums, "waves"))
    }


def _compute_fingerprint(
    folder: Folder, names: Iterable[str], *extra_values: object
) -> str:
    hash_input = (
        folder.uri,
        [(name, folder.stamp(name)) for name in names],
        extra_values,
    )
    return hashlib.sha256(repr(hash_input).encode()).hexdigest()[:16]


def _open_raw_files(spark: SparkSession, root: str, manifest: DataFrame) -> RawWaves:
    def read_file_headers() -> DataFrame:
        return materialize_statistics(
            unpack_files(
                _distribute_files(materialize_statistics(manifest), root),
                headers_only=True,
            ).select(*manifest.columns, "header_line")
        )

    def read_dictionary_lines() -> DataFrame:
        lines = _read_numbered_lines(spark, f"{root}/{_DICTIONARIES_DIR}")
        return lines.selectExpr(
            "substring_index(file_name, '.', 1) AS rec_type", "line_no", "line_text"
        )

    def read_data_lines(selected_files: DataFrame) -> DataFrame:
        # gzip and xz aren't splittable, so rebalance the blocks to parse even a single large file in parallel.
        blocks = unpack_files(
            _distribute_files(selected_files.select(*FILE_KEY, "file_no"), root)
        )
        lines = explode_block_lines(
            blocks.hint("rebalance", "file_no", "first_line_no"), *FILE_KEY, "file_no"
        )
        return lines.selectExpr(f"{_LINE_ID_EXPR} AS line_id", *FILE_KEY, "line_text")

    return RawWaves(read_file_headers, read_dictionary_lines, read_data_lines)


def _optional_isin(column: str, values: Sequence | None) -> Column:
    return lit(True) if values is None else col(column).isin(list(values))


def _read_listed_files(spark: SparkSession, root: str) -> DataFrame:
    return (
        _read_manifest(spark, root)
        if Folder(spark, root).exists(_MANIFEST_FILE)
        else read_table(spark, root, "wave_files")
    )


def _read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest as one split and number its files in order, so line ids don't depend on the year filter."""
    reader = spark.read.options(
        header=True,
        multiLine=True,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    manifest = reader.csv(
        f"{root}/{_MANIFEST_FILE}",
        "year int, type string, filename string",
        mode="FAILFAST",
    )
    return manifest.toDF(YEAR, "rec_type", "filename").withColumn(
        "file_no", monotonically_increasing_id() + 1
    )


def _list_year_files(
    spark: SparkSession, root: str, years: Sequence[int] | None = None
) -> DataFrame:
    """List non-empty, non-hidden files in the year folders, with their size and modification time as ``stamp``."""
    folder = Folder(spark, root)
    year_folders = [
        name
        for name in folder.names("")
        if name.isdecimal() and (years is None or int(name) in years)
    ]
    files = spark.read.load(
        [f"{root}/{name}" for name in year_folders],
        "binaryFile",
        recursiveFileLookup=True,
    )
    path_parts = f"split(substring(path, {len(folder.qualified) + 2}), '/', 2)"
    return files.selectExpr(
        f"int({path_parts}[0]) AS survey_year",
        f"{path_parts}[1] AS filename",
        "struct(length, modificationTime) AS stamp",
    )


def _distribute_files(files: DataFrame, root: str) -> DataFrame:
    """Add each file's ``uri`` and repartition the file list so reads are spread across the cluster."""
    spark = files.sparkSession
    num_partitions = min(
        max(files.count(), 1), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    uri_expr = f"concat_ws('/', {literal(Folder(spark, root).uri)}, survey_year, replace(url_encode(filename), '+', '%20'))"
    return files.selectExpr("*", f"{uri_expr} AS uri").repartition(num_partitions)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read small, manually maintained files where order matters as ``file_name``, ``line_no`` and ``line_text``."""
    lines = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").selectExpr(
        "_metadata.file_name",
        r"posexplode(split(value, '\r?\n')) AS (place, line_text)",
    )
    return lines.selectExpr("file_name", "place + 1 AS line_no", "line_text")
