"""Read and write binary files from tasks, using shared storage that every node accesses through the same URI."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose file is committed atomically, so task retries are safe."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped on a locally mounted filesystem, otherwise read on demand."""
    fs, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays`` as read-only views of the file."""
    batch = pa.ipc.open_file(open_file(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a URI. Arrow requires absolute paths, and ``s3:`` for Hadoop's ``s3a:``."""
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", uri) if re.match(r"\w+:/", uri) else os.path.abspath(uri)
    )
