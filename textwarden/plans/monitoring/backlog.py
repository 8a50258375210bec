"""Find pending daily runs and partition their records so that each run scans only its own."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from statistics import mean

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textwarden.functions.times import utc_date
from textwarden.scratch import scratch_folder
from textwarden.sources import folders
from textwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Staging rows costs a read, a write and another read, so it only pays off above this many scans.
MAX_UNPARTITIONED_SCANS = 3


def start_of_day(day: date) -> datetime:
    """Return the inclusive start of a UTC day."""
    return datetime.combine(day, time(), UTC)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of a UTC day."""
    return start_of_day(day) + timedelta(days=1)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary warehouse that is deleted on exit."""
    temp_dir = scratch_folder(spark, "backlog")
    try:
        yield Warehouse(spark, temp_dir)
    finally:
        folders.delete_folder(spark, temp_dir)


@contextmanager
def preparing(name: str) -> Iterator[None]:
    """Log and suppress Spark errors in an optional preparation step.

    Unreadable data for one day then fails that day's run without blocking earlier runs.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError):
        log.warning("could not prepare %s; the runs go on without", name, exc_info=True)


def partition_by_run_date(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``run_date``, and read it back."""
    df.write.partitionBy("run_date").parquet(path)
    with folders.limit_listing_parallelism(df.sparkSession):
        return df.sparkSession.read.schema(df.schema).parquet(path)


class Backlog:
    """The sorted ``days`` before ``until`` that are not in ``completed_runs``, and their records.

    If records are clustered by time, data skipping already limits each run's scan to its day.
    If days are interleaved, every run would scan them all, so they are staged in daily partitions.
    """

    def __init__(
        self,
        raw_records: DataFrame,
        completed_runs: DataFrame,
        until: date,
        scratch: Warehouse,
    ):
        self._records = raw_records.withColumn("run_date", utc_date("collected_at"))
        date_splits = self._records.select(
            "run_date", F.spark_partition_id().alias("split")
        ).distinct()
        pending_runs = (
            date_splits.join(completed_runs, "run_date", "left_anti")
            .withColumn("days", F.count("*").over(Window.partitionBy("split")))
            .groupBy("run_date")
            .agg(F.avg("days").alias("days_per_split"))
        )
        due_runs = {
            day: days_per_split
            for day, days_per_split in pending_runs.collect()
            if day < until
        }
        self.days = sorted(due_runs)
        if (
            len(due_runs) > MAX_UNPARTITIONED_SCANS
            and mean(due_runs.values()) > MAX_UNPARTITIONED_SCANS
        ):
            with preparing("the records by day"):
                self._records = partition_by_run_date(
                    self.records(*self.days), scratch.path("records")
                )

    def records(self, *days: date) -> DataFrame:
        """Return the records for the given days, with their ``run_date``."""
        collected_at = F.col("collected_at")
        in_period = (collected_at >= start_of_day(min(days))) & (
            collected_at < end_of_day(max(days))
        )
        return self._records.where(in_period & F.col("run_date").isin(*days))
