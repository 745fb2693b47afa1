"""Yearly CSV extracts for spreadsheet users."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from hearthline.codebook import YEAR
from hearthline.sources.published import PublishedTable

# The worksheet limit of 2**20 rows, minus one for the header.
ROWS_PER_SHEET = 2**20 - 1

_PART_FILE_PATTERN = re.compile(r"\.?part-\d+-[-0-9a-f]{36}\.c\d+\.csv(\.crc)?")


class YearlyExtracts(PublishedTable):
    """CSV extracts at stable ``year=<year>`` paths that external tools can read directly.

    Each file has a header and every column, and fits in a worksheet. An empty year gets a header-only
    file. Rewriting a year replaces its folder using Spark's dynamic partition overwrite. The write
    fails if the folder contains user-added files.
    """

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    partition_label = "year"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=YEAR)

    def follow(self, households: PublishedTable, years: Sequence[int]) -> None:
        """Export the ``years`` whose partitions in ``households`` have changed since their last export."""
        versions = households.versions()
        self.refresh(
            {"households": {year: versions.get(year, "none") for year in years}},
            households.read,
        )

    def _write(
        self, df: DataFrame, release_name: str, partitions: Sequence[int] | None
    ) -> list[str]:
        if partitions is None:
            raise ValueError("Extracts are written for named years")
        year_folders = {year: f"{self.partition_label}={year}" for year in partitions}
        existing_files = {
            year: self.folder.names(name) for year, name in year_folders.items()
        }
        if unexpected_files := [
            name
            for names in existing_files.values()
            for name in names
            if not _PART_FILE_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"Move {', '.join(unexpected_files)} out of {self.folder.path} before exporting again"
            )
        self._overwrite(
            df.filter(col(YEAR).isin(*year_folders)).withColumn(
                self.partition_label, col(YEAR)
            ),
            True,
        )
        if empty_years := [
            year
            for year, name in year_folders.items()
            if self.folder.names(name) == existing_files[year]
        ]:
            header_cols = (lit(name).alias(name) for name in df.columns)
            self._overwrite(
                self.spark.range(1).select(
                    *header_cols, explode(lit(empty_years)).alias("year")
                ),
                False,
            )
        return list(year_folders.values())

    def _overwrite(self, df: DataFrame, header: bool) -> None:
        writer = df.hint("rebalance", self.partition_label).write.partitionBy(
            self.partition_label
        )
        writer = writer.options(
            **self.options,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=ROWS_PER_SHEET,
        )
        writer.csv(self.folder.path, mode="overwrite", header=header)
