"""Tune scan parallelism for inputs with very few or very small files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark counts each file as at least 4 MB, so it packs at most 32 small files into a split.
_SPLITS_PER_TASK = 32
_AMPLE_TASKS_PER_CORE = 4


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def has_few_tasks(df: DataFrame) -> bool:
    """Check whether ``df`` has at most half as many partitions as there are cores.

    Expects a plan without a shuffle, and reads no rows.
    """
    return df.rdd.getNumPartitions() <= _cores(df) / 2


def underutilises_cores(df: DataFrame) -> bool:
    """Check whether a plain scan uses at most half of the cores."""
    num_cores = _cores(df)
    num_tasks = df.rdd.getNumPartitions()
    if num_cores / 2 < num_tasks <= num_cores * _AMPLE_TASKS_PER_CORE:
        # A Parquet row group is read by one task, however many splits it spans, so count only the
        # non-empty partitions. This reads no columns.
        num_tasks = len(df.select(F.spark_partition_id()).distinct().collect())
    return num_tasks <= num_cores / 2


def repartition_if_underutilised(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition a scan by ``key`` if it would use at most half of the cores.

    Intended for steps that cost far more per row than a shuffle. A scan of many files or row
    groups is returned unchanged.
    """
    return df.repartition(_cores(df), *key) if underutilises_cores(df) else df


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan to about 1,000 small files per task, but not below one task per core."""
    return df.coalesce(max(_cores(df), df.rdd.getNumPartitions() // _SPLITS_PER_TASK))
