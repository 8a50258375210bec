"""Text table history: point-in-time snapshots after each run, and document versions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.functions.text import fingerprint
from textwarden.functions.times import utc_date
from textwarden.operators.cleaning import DELIVERY_ORDER, clean_records, drop_incomplete
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.sequences import RangePartitionedWindow
from textwarden.operators.upsert import upsert
from textwarden.schemas import DATE, DOCUMENT, LONG, RECORD_FIELDS, TIMESTAMP, struct
from textwarden.sources.keyed_table import DayPartition, KeyedTable
from textwarden.sources.warehouse import Warehouse

_RUN_ROW_SCHEMA = struct(
    DOCUMENT, collected_at=TIMESTAMP, record_id=LONG, run_date=DATE
)


@dataclass(frozen=True)
class RunHistory:
    """The text table's initial snapshot, plus each daily run's writes partitioned by run date."""

    baseline: KeyedTable
    runs: KeyedTable

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> RunHistory:
        """Return the run history stored in a warehouse."""
        runs = warehouse.table(
            "text_history/runs",
            _RUN_ROW_SCHEMA,
            key=["id", "run_date"],
            sequence=DELIVERY_ORDER,
            partition=DayPartition("run_date", "collected_at"),
        )
        return cls(warehouse.table("text_history/baseline", DOCUMENT), runs)

    def record(self, raw_records: DataFrame) -> int:
        """Upsert the latest delivery per id and run. Late records go to their original run date."""
        versions = clean_records(raw_records).withColumn(
            "run_date", utc_date("collected_at")
        )
        return self.runs.upsert(last_per_key(versions, self.runs.key, DELIVERY_ORDER))

    def as_of(self, day: date) -> DataFrame:
        """Return documents as of the end of a UTC day, with the ``run_date`` of their last write.

        Partitions for later runs are pruned.
        """
        runs_to_date = self.runs.read().where(F.col("run_date") <= F.lit(day))
        latest = last_per_key(
            runs_to_date.select(*RECORD_FIELDS, "run_date"), ["id"], ["run_date"]
        )
        baseline = self.baseline.read().withColumn("run_date", F.lit(None).cast(DATE))
        return upsert(baseline, latest, ["id"])


def document_versions(raw_records: DataFrame) -> DataFrame:
    """Return one row per document version with its validity interval (SCD Type 2).

    A new version starts when a delivery's title or content differs from the previous one. Versions
    are computed from digests, and only each version's first delivery is joined back for its text.
    """
    deliveries = drop_incomplete(raw_records)
    digest = fingerprint("title", "content")
    digests = deliveries.select("id", *DELIVERY_ORDER, digest.alias("digest"))
    has_changed = ~F.col("digest").eqNullSafe(F.col("previous"))
    versioned = (
        RangePartitionedWindow.of(digests, ["id"], DELIVERY_ORDER)
        .with_previous("previous", F.col("digest"))
        .with_running_total("version", has_changed.cast("int"))
        .rows
    )
    # A delivery that starts a version also closes the previous one, so it is grouped with both.
    is_closing = F.col("ends")
    intervals = (
        versioned.withColumn("ends", F.explode(F.lit([False, True])))
        .where(~is_closing | (has_changed & (F.col("version") > 1)))
        .groupBy(
            "id",
            (F.col("version") - is_closing.cast("int")).cast("int").alias("version"),
        )
        .agg(
            F.min(F.when(~is_closing & has_changed, F.col("record_id"))).alias(
                "record_id"
            ),
            F.min(F.when(~is_closing, F.col("collected_at"))).alias("valid_from"),
            F.min(F.when(is_closing, F.col("collected_at"))).alias("valid_to"),
            F.count_if(~is_closing).alias("deliveries"),
        )
    )
    texts = deliveries.select("record_id", "title", "content").dropDuplicates(
        ["record_id"]
    )
    return intervals.join(texts.hint("merge"), "record_id").select(
        "id", "version", "title", "content", "valid_from", "valid_to", "deliveries"
    )
