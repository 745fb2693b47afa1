"""Decompress gzip and xz files on the executors.

Spark has no xz codec and silently reads such files as garbage. Neither format is splittable, so one
task streams each file through the standard library. It emits blocks of complete lines, which Spark
then distributes across the cluster for downstream processing.
"""

from __future__ import annotations

import codecs
import gzip
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Leading bytes that identify each compression format.
_MAGIC_BYTES = {"gz": b"\x1f\x8b", "xz": b"\xfd7zXZ\x00"}
_OPENERS = {"gz": gzip.open, "xz": lzma.open}
_CORRUPTION_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    UnicodeDecodeError,
)

BLOCK_BYTES = 1 << 20
_BATCH_CHARACTERS = 8 << 20

_BLOCK_SCHEMA = "codec string, header_line string, first_line_no bigint, text string"


class CorruptFileError(OSError):
    """Raised when a file is truncated, corrupt or not valid UTF-8."""


def unpack_payloads(archives: DataFrame) -> DataFrame:
    """Decompress the binary ``payload`` column into one row per text block, keeping the other columns.

    Each block has the file's ``codec`` and ``header_line``, and the ``text`` of consecutive data lines
    starting at ``first_line_no``. Each payload is read once. If it is null, truncated, corrupt or not
    UTF-8, its last row has a null ``header_line`` and all of its earlier blocks must be discarded.
    """
    return _flat_map_blocks(archives, "payload", _read_payload_blocks)


def unpack_files(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Replace the ``uri`` column with one row per text block. Files may be uncompressed and of any size.

    A missing or corrupt file fails the job, so a partially loaded wave is never treated as complete.
    """
    return _flat_map_blocks(
        files,
        "uri",
        lambda uri: islice(_read_file_blocks(uri), 1 if headers_only else None),
    )


def count_lines(files: DataFrame) -> DataFrame:
    """Replace the ``uri`` column with ``n_lines``: the line count excluding the header, or null for a corrupt file."""

    def count_file_lines(uri: str) -> Iterator[dict]:
        try:
            yield {
                "n_lines": sum(
                    block["text"].count("\n") + 1
                    for block in _read_file_blocks(uri)
                    if block["text"] is not None
                )
            }
        except CorruptFileError:
            yield {}

    return _flat_map_blocks(files, "uri", count_file_lines, "n_lines bigint")


def explode_block_lines(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode blocks into one row per data line, with ``line_no``, ``line_text`` and the passthrough columns."""
    lines = blocks.selectExpr(
        *passthrough_cols,
        "first_line_no",
        r"posexplode(split(text, '\n')) AS (place, line_text)",
    )
    return lines.selectExpr(
        *passthrough_cols, "first_line_no + place AS line_no", "line_text"
    )


def _flat_map_blocks(
    df: DataFrame,
    source: str,
    read_blocks: Callable[..., Iterator[dict]],
    block_schema: str = _BLOCK_SCHEMA,
) -> DataFrame:
    schema = StructType([*df.drop(source).schema, *StructType.fromDDL(block_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for block in read_blocks(row.pop(source)):
                buffered_rows.append(row | block)
                buffered_chars += len(block.get("text") or "") + len(
                    block.get("header_line") or ""
                )
                if buffered_chars > _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _read_payload_blocks(payload: bytes | None) -> Iterator[dict]:
    codec = _detect_codec(payload or b"")
    try:
        yield from _blocks(io.BytesIO(payload), codec) if codec else [{}]
    except _CORRUPTION_ERRORS:
        yield {"codec": codec}


def _read_file_blocks(uri: str) -> Iterator[dict]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    file_system, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    with file_system.open_input_file(path) as stream:
        codec = _detect_codec(stream.read(max(map(len, _MAGIC_BYTES.values()))))
        stream.seek(0)
        try:
            yield from _blocks(stream, codec)
        except _CORRUPTION_ERRORS as error:
            raise CorruptFileError(f"{uri} is damaged: {error}") from error


def _detect_codec(start: bytes) -> str | None:
    return next(
        (
            codec
            for codec, signature in _MAGIC_BYTES.items()
            if start.startswith(signature)
        ),
        None,
    )


def _blocks(stream: BinaryIO, codec: str | None) -> Iterator[dict]:
    """Yield blocks of complete lines. A file with no data lines yields a single block with null text."""
    reader = _OPENERS[codec](stream) if codec else io.BufferedReader(stream)
    header_line = _decode_lines(reader.readline().removeprefix(codecs.BOM_UTF8))
    base_block = {
        "codec": codec,
        "header_line": header_line,
        "first_line_no": 1,
        "text": None,
    }
    line_no = 1
    while data := reader.read(BLOCK_BYTES) + reader.readline():
        text = _decode_lines(data)
        yield base_block | {"first_line_no": line_no, "text": text}
        line_no += text.count("\n") + 1
    if line_no == 1:
        yield base_block


def _decode_lines(lines: bytes) -> str:
    return lines.replace(b"\r\n", b"\n").removesuffix(b"\n").decode()
