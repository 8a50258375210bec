"""Full and incremental threat counts over the enriched table, computed after each daily run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textwarden.functions.times import utc_date
from textwarden.operators.cleaning import drop_incomplete
from textwarden.plans.monitoring.backlog import (
    MAX_UNPARTITIONED_SCANS,
    Backlog,
    partition_by_run_date,
    preparing,
)
from textwarden.plans.reports.daily import COUNT_KEY, REPLACED_ON
from textwarden.schemas import DAILY_COUNTS, DATE, struct
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse

_COUNT_INPUT_COLUMNS = ("id", "created_at_utc", "source", "category")


class FullCounter:
    """Counting strategy that scans the full table on every run."""

    def __init__(self, enriched: KeyedTable):
        self._enriched = enriched

    def uncounted(self, run_date: date) -> DataFrame:
        """Return the rows a run needs to count after its enrichment stage."""
        return self._enriched.read_narrow(*_COUNT_INPUT_COLUMNS)

    def add_up(self, run_date: date, counts: DataFrame) -> DataFrame:
        """Return the full-table threat counts, given the counts of the ``uncounted`` rows."""
        return counts


class IncrementalCounter(FullCounter):
    """Counting strategy that counts each row only once.

    The first run counts the full table; later runs count only the rows they wrote. Counts are
    grouped by the date of the document's next delivery, and each report sums the counts that have
    not been superseded yet. After the first day, deliveries must be newer than the stored rows.
    """

    def __init__(
        self,
        enriched: KeyedTable,
        backlog: Backlog,
        days: Sequence[date],
        scratch: Warehouse,
    ):
        super().__init__(enriched)
        self._first_day, *remaining_days = days
        valid_records = drop_incomplete(backlog.records(*remaining_days))
        deliveries = valid_records.select(
            "id", F.col("run_date").alias(REPLACED_ON)
        ).distinct()
        # Partition each delivery by the date of the run that counts the rows it replaces.
        previous_date = F.lag(REPLACED_ON).over(
            Window.partitionBy("id").orderBy(REPLACED_ON)
        )
        counted_on = F.coalesce(previous_date, F.lit(self._first_day))
        replacements = deliveries.withColumn("run_date", counted_on).hint(
            "rebalance", "run_date"
        )
        self._replacements = partition_by_run_date(
            replacements, scratch.path("replacements")
        )
        self._counts = scratch.table(
            "counts", struct(DAILY_COUNTS, **{REPLACED_ON: DATE})
        )
        self._counted_version = 0

    def uncounted(self, run_date: date) -> DataFrame:
        if run_date == self._first_day:
            # These rows compress so well that AQE would coalesce too many into one partition.
            num_partitions = int(
                self._enriched.spark.conf.get("spark.sql.shuffle.partitions")
            )
            df = self._with_replacements(
                super().uncounted(run_date), run_date
            ).repartition(num_partitions, "id")
        else:
            df = self._with_replacements(
                self._enriched.written_after(self._counted_version), run_date
            )
        # Each id has at most one replacement. A window propagates it in one sort; a join needs two.
        return df.withColumn(
            REPLACED_ON, F.max(REPLACED_ON).over(Window.partitionBy("id"))
        )

    def add_up(self, run_date: date, counts: DataFrame) -> DataFrame:
        self._counts.upsert(counts)
        self._counted_version = self._enriched.last_version()
        current = self._counts.read().where(
            F.isnull(REPLACED_ON) | (F.col(REPLACED_ON) > run_date)
        )
        return current.groupBy(*COUNT_KEY).agg(
            F.sum("threat_count").alias("threat_count")
        )

    def _with_replacements(self, df: DataFrame, run_date: date) -> DataFrame:
        """Return the matches plus a null-category marker row for each redelivered id."""
        matches = df.where(F.isnotnull("category")).select(*_COUNT_INPUT_COLUMNS)
        replacements = self._replacements.where(F.col("run_date") == run_date).drop(
            "run_date"
        )
        return matches.unionByName(replacements, allowMissingColumns=True)


def assign_counters(
    enriched: KeyedTable, backlog: Backlog, scratch: Warehouse
) -> dict[date, FullCounter]:
    """Map each pending run date, in order, to its counting strategy.

    Late-arriving days get a full recount, because their deliveries may be older than stored ones.
    """
    counters = dict.fromkeys(backlog.days, FullCounter(enriched))
    if len(counters) <= MAX_UNPARTITIONED_SCANS:
        return counters
    with preparing("a running count"):
        watermark = (
            enriched.read_narrow("delivery")
            .agg(F.max(utc_date("delivery.time")))
            .first()[0]
        )
        on_time_days = [
            day for day in backlog.days if watermark is None or day >= watermark
        ]
        if len(on_time_days) > MAX_UNPARTITIONED_SCANS:
            counters |= dict.fromkeys(
                on_time_days,
                IncrementalCounter(enriched, backlog, on_time_days, scratch),
            )
    return counters
