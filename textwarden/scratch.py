"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from textwarden.sources import folders

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="textwarden-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, inside a folder named for the application."""
    app_dir = f"textwarden-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The data is written as Parquet, which, unlike a checkpointed RDD, is compressed, supports
    column pruning and gives the optimiser accurate size statistics.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "rows"))


@contextmanager
def interim(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialise`` function whose files are deleted when the context exits."""
    temp_dir = scratch_folder(spark, "interim")
    try:
        yield lambda df: _write_and_read_back(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        folders.delete_folder(spark, temp_dir)
