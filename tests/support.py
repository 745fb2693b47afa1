"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import gzip
import io
import lzma
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.files import Folder
from hearthline.sources.published import PublishedTable
from hearthline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or mappings by column name. Omitted columns are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records)
    return pa.Table.from_pylist(records, arrow_schema)


def append_input_file(
    folder: Path, name: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> None:
    """Append one Parquet file to the input table ``name``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[name], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def create_data_folder(
    folder: Path, **tables: Iterable[Mapping | tuple] | pa.Table
) -> str:
    """Write every input table to ``folder`` and return its path. Tables that aren't provided are empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def read_input_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, comparing float columns last so rounding errors don't affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        list(zip(*result.to_pydict().values()))
        if isinstance(result, pa.Table)
        else [tuple(row) for row in result]
    )
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    sort_indices = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order. If both inputs are tables, also compare column names and types."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _describe_columns(actual) == _describe_columns(
            expected
        ), f"{_describe_columns(actual)} instead of {_describe_columns(expected)}"
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def create_raw_folder(folder: Path, data_dir: str, years: Iterable[int]) -> str:
    """Export the given survey years from ``data_dir`` as a raw delivery: compressed files, manifest and dictionaries."""
    lines_by_file = defaultdict(list)
    for line in read_input_table(data_dir, "wave_lines").sort_by("line_id").to_pylist():
        lines_by_file[line["survey_year"], line["filename"]].append(line["line_text"])
    files = [
        file
        for file in read_input_table(data_dir, "wave_files").to_pylist()
        if file["survey_year"] in years
    ]
    contents = {"manifest.csv": ["year,type,filename"], "regions.csv": ["code,label"]}
    for file in files:
        year, name = file["survey_year"], file["filename"]
        contents[f"{year}/{name}"] = [file["header_line"], *lines_by_file[year, name]]
        contents["manifest.csv"].append(f"{year},{file['rec_type']},{name}")
    for entry in (
        read_input_table(data_dir, "dictionary_lines").sort_by("line_no").to_pylist()
    ):
        contents.setdefault(f"dictionaries/{entry['rec_type']}.csv", []).append(
            entry["line_text"]
        )
    for region in (
        read_input_table(data_dir, "region_codes").sort_by("sort_order").to_pylist()
    ):
        contents["regions.csv"].append(
            f"{region['region_code']},{region['region_label']}"
        )
    for name, lines in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        compress = {".gz": gzip.compress, ".xz": lzma.compress}.get(path.suffix, bytes)
        path.write_bytes(compress("".join(f"{text}\n" for text in lines).encode()))
    return str(folder)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_published_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    return PublishedTable(spark, f"{output_dir}/{name}").read()


def get_changed_partitions(
    old_versions: Mapping[int, str], table: PublishedTable
) -> list[int]:
    """Return the partitions written or dropped since ``old_versions``, an earlier snapshot of ``table.versions()``."""
    new_versions = table.versions()
    return sorted(
        partition
        for partition in {*old_versions, *new_versions}
        if old_versions.get(partition) != new_versions.get(partition)
    )


@contextmanager
def stop_while_publishing(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a job failure once the data for ``table`` is written, just before or just after its commit."""
    create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path.endswith(f"/{table}")
        if after_commit or not is_target:
            create_text(folder, name, text)
        if is_target:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {str(field.type).partition('[')[0]}" for field in table.schema
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b
