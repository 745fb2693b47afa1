"""Stage intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.files import Folder

# Maps each DataFrame returned by ``stage`` to its staging directory.
_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, under ``spark.checkpoint.dir``. It goes when the application ends."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet once and return a DataFrame that reads it back.

    Estimators read their input several times. Staging avoids recomputing upstream shuffles, uses
    no executor memory and leaves no cache to unpersist.
    """
    if is_staged(df):
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    return staged_df


def is_staged(df: DataFrame) -> bool:
    return df in _STAGED_PATHS


def unstage(staged_df: DataFrame) -> None:
    """Delete the staging directory of ``staged_df``. Call this only when nothing will read it again."""
    spark = staged_df.sparkSession
    staging_path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED_PATHS.pop(staged_df))
    staging_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        staging_path, True
    )


@lru_cache(maxsize=16)
def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.gettempdir()
    return Folder(spark, checkpoint_dir).create_temporary("hearthline")
