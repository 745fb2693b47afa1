"""Output tables with atomic commits, which stay consistent even if the writing job fails.

Spark writes each release to a new folder. A small commit record, written last, then lists the folders
that make up the table. Readers use the latest commit, so they see a consistent snapshot and never a
partial write, and a job can read the table it is overwriting. Nothing is deleted:
``superseded`` lists the folders that a retention policy can remove. Releases aren't named like
partitions, so reading the table root directly fails instead of mixing stale and current rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthline.session import parallel_map
from hearthline.sources.files import Folder
from hearthline.sources.scratch import new_scratch_path

Tag = str | int | list | dict | None
# Upstream versions by source name: either one version for the whole table or one per partition.
Sources = Mapping[str, str | Mapping[int, str] | Mapping[str, str]]

_LOG = logging.getLogger(__name__)

_RELEASE = "release"
_RELEASES_DIR = "_releases"

_PUBLISHED_FRAMES: WeakSet[DataFrame] = WeakSet()


class PublishedTable:
    """A single-writer Parquet table, optionally partitioned by an integer expression.

    Every write takes a ``tag`` that identifies its inputs. A restarted job compares it with
    ``tag()`` to check whether the write was committed. A table keeps its existing partitioning
    until it is fully overwritten.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}
    partition_label = "part"

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by

    def exists(self) -> bool:
        return bool(self._current())

    def tag(self) -> Tag:
        return self._current().get("tag")

    def sources(self) -> dict:
        """Return the source versions that ``refresh`` stored in the tag, or an empty dict if there are none."""
        tag = self.tag()
        return tag if isinstance(tag, dict) else {}

    def paths(self) -> list[str]:
        """Return the data folder paths of the current snapshot."""
        return [
            f"{self.folder.path}/{name}" for name in self._current().get("folders", [])
        ]

    def versions(self) -> dict[int, str]:
        """Return a version string per partition that changes whenever the partition is written."""
        versions: dict[int, str] = {}
        for name in self._current().get("folders", []):
            versions[_parse_partition_value(name)] = (
                versions.get(_parse_partition_value(name), "") + name.partition("/")[0]
            )
        return versions

    def superseded(self) -> list[str]:
        """Return the folders that the current snapshot doesn't reference, including those of uncommitted writes."""
        active_folders = {
            name.partition("/")[0] for name in self._current().get("folders", [])
        }
        data_folders = [
            name
            for name in self.folder.names("")
            if name.startswith((f"{_RELEASE}-", f"{self.partition_label}="))
        ]
        return [
            f"{self.folder.path}/{name}"
            for name in data_folders
            if name not in active_folders
        ]

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values in ``df``."""
        partition_values = df.selectExpr(
            self._current().get("partition_by", self.partition_by)
        ).distinct()
        return sorted(value for (value,) in partition_values.collect())

    def read(
        self, partitions: Iterable[int] | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current snapshot minus the ``without`` columns, listing and scanning only ``partitions`` if given."""
        latest_commit = self._current()
        if not latest_commit:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}"
            )
        schema = StructType.fromJson(latest_commit["schema"])
        selected_partitions = None if partitions is None else set(partitions)
        data_folders = [
            name
            for name in latest_commit["folders"]
            if selected_partitions is None
            or _parse_partition_value(name) in selected_partitions
        ]
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        df = reader.load([f"{self.folder.path}/{name}" for name in data_folders]).drop(
            *without
        )
        _PUBLISHED_FRAMES.add(df)
        return df

    def replace(self, df: DataFrame, tag: Tag = None) -> PublishedTable:
        """Overwrite the entire table with ``df``."""
        return self._release(df, tag, keeps=None)

    def append(self, df: DataFrame, tag: Tag = None) -> PublishedTable:
        """Append ``df`` to the table."""
        return self._release(df, tag, keeps=lambda name: True)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[int], tag: Tag = None
    ) -> PublishedTable:
        """Overwrite ``partitions`` with ``df``, leaving all other partitions unchanged."""
        target_partitions = set(partitions)
        return self._release(
            df,
            tag,
            lambda name: _parse_partition_value(name) not in target_partitions,
            sorted(target_partitions),
        )

    def outdated(self, sources: Sources) -> list[int]:
        """Return the stale partitions, whose stored source versions differ from ``sources``."""
        stored_sources = self.sources()
        current_sources = json.loads(json.dumps(sources))
        partition_versions = [
            versions
            for versions in current_sources.values()
            if isinstance(versions, dict)
        ]
        all_partitions = {
            *map(str, self.versions()),
            *(key for versions in partition_versions for key in versions),
        }
        stale_partitions = set()
        for name, current_version in current_sources.items():
            stored_version = stored_sources.get(name)
            if isinstance(current_version, dict) and isinstance(stored_version, dict):
                stale_partitions |= {
                    key
                    for key in current_version | stored_version
                    if current_version.get(key) != stored_version.get(key)
                }
            elif current_version != stored_version:
                stale_partitions |= all_partitions
        return sorted(map(int, stale_partitions))

    def refresh(
        self, sources: Sources, build_partitions: Callable[[list[int]], DataFrame]
    ) -> PublishedTable:
        """Recompute the stale partitions with ``build_partitions`` and overwrite them."""
        stale_partitions = self.outdated(sources)
        if stale_partitions or not self.exists():
            return self.replace_partitions(
                build_partitions(stale_partitions),
                stale_partitions,
                self.sources() | dict(sources),
            )
        _LOG.info("%s is already up to date", self.folder.path)
        return self

    def _release(
        self,
        df: DataFrame,
        tag: Tag,
        keeps: Callable[[str], bool] | None,
        partitions: Sequence[int] | None = None,
    ) -> PublishedTable:
        latest_commit = self._current()
        if keeps:
            self.partition_by = latest_commit.get("partition_by", self.partition_by)
        release_number = latest_commit.get("number", 0) + 1
        written_folders = self._write(
            df, f"{_RELEASE}-{release_number:06d}-{uuid.uuid4().hex[:8]}", partitions
        )
        if partitions is not None and any(map(keeps, written_folders)):
            raise ValueError(
                f"Some rows for {self.folder.path} lie outside the partitions to replace"
            )
        new_commit = {
            "number": release_number,
            "tag": tag,
            "partition_by": self.partition_by,
            "folders": [
                name
                for name in latest_commit.get("folders", [])
                if keeps and keeps(name)
            ]
            + written_folders,
            "schema": df.schema.toNullable().jsonValue(),
        }
        self.folder.create_text(
            _release_record_path(release_number), json.dumps(new_commit)
        )
        _LOG.info("Published release %d of %s", release_number, self.folder.path)
        return self

    def _write(
        self, df: DataFrame, release_name: str, partitions: Sequence[int] | None
    ) -> list[str]:
        """Write a release and return its data folders."""
        path = f"{self.folder.path}/{release_name}"
        if not self.partition_by:
            df.write.parquet(path)
            return [release_name]
        partition_col = self.partition_label
        df.withColumn(partition_col, expr(self.partition_by)).write.parquet(
            path, partitionBy=partition_col
        )
        return [
            f"{release_name}/{name}"
            for name in self.folder.names(release_name)
            if name.startswith(f"{partition_col}=")
        ]

    def _current(self) -> dict:
        """Find the latest commit by binary search. Gapless numbering avoids listing a streaming job's many commits."""
        upper_bound = 1
        while self.folder.exists(_release_record_path(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=1,
            key=lambda n: not self.folder.exists(_release_record_path(n)),
        )
        return (
            json.loads(self.folder.read_text(_release_record_path(first_missing - 1)))
            if first_missing > 1
            else {}
        )


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, or a new scratch folder for callers that only need the returned result."""
    return str(out) if out else new_scratch_path(spark, "output")


def publish(df: DataFrame, out: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` under ``out`` with ``df`` and read it back."""
    spark = df.sparkSession
    return (
        PublishedTable(spark, f"{resolve_output_folder(spark, out)}/{name}")
        .replace(df)
        .read()
    )


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], out: str | None
) -> dict[str, DataFrame]:
    """Publish several tables concurrently and read them back."""
    out = resolve_output_folder(spark, out)
    return dict(
        zip(
            tables,
            parallel_map(spark, lambda name: publish(tables[name], out, name), tables),
        )
    )


def is_published(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct read of a published table, in which case writing it again is redundant."""
    return df in _PUBLISHED_FRAMES


def list_published_tables(spark: SparkSession, out: str) -> dict[str, PublishedTable]:
    """Return the tables published in ``out`` or its immediate subfolders, keyed by name."""
    folder = Folder(spark, out)
    commit_folders = folder.matching(f"*/{_RELEASES_DIR}") + folder.matching(
        f"*/*/{_RELEASES_DIR}"
    )
    table_names = sorted(
        commit_folder.removesuffix(f"/{_RELEASES_DIR}")
        for commit_folder in commit_folders
    )
    return {
        name: PublishedTable(spark, f"{folder.path}/{name}") for name in table_names
    }


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _release_record_path(release_number: int) -> str:
    return f"{_RELEASES_DIR}/{release_number:06d}.json"
