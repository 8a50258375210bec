"""Standard reports on the enriched table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.ratios import rounded_ratio
from textwarden.functions.times import utc_date
from textwarden.operators.cleaning import DELIVERY_ORDER, clean_records
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.matching import Matcher
from textwarden.schemas import (
    DAILY_COUNTS,
    DATE,
    INT,
    LONG,
    STRING,
    STRINGS,
    TIMESTAMP,
    struct,
)
from textwarden.scratch import materialise
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse

COUNT_KEY = ("event_date", "source", "category")
RECENT_PERIOD = timedelta(days=7)
# Optional column on enriched rows: the date on which a later delivery supersedes the row.
REPLACED_ON = "replaced_on"

_CORRECTION_SCHEMA = struct(
    id=STRING,
    sign=INT,
    collected_at=TIMESTAMP,
    record_id=LONG,
    event_date=DATE,
    source=STRING,
    categories=STRINGS,
)


def event_date() -> Column:
    """Return a document's UTC publication date."""
    return utc_date("created_at_utc").alias("event_date")


def event_counts(enriched: DataFrame) -> DataFrame:
    """Count ``events`` per day, source and category; benign documents have a null category.

    Also groups by ``replaced_on`` if that column is present.
    """
    group_cols = [event_date(), "source", "category"]
    if REPLACED_ON in enriched.columns:
        group_cols.append(REPLACED_ON)
    return enriched.groupBy(*group_cols).agg(F.count("*").alias("events"))


def threat_counts_from_events(events: DataFrame) -> DataFrame:
    """Derive ``threat_counts`` from the output of ``event_counts``."""
    return events.where(F.isnotnull("category")).withColumnRenamed(
        "events", "threat_count"
    )


def threat_ratio_from_events(events: DataFrame) -> DataFrame:
    """Derive ``threat_ratio`` from the output of ``event_counts``."""
    threat_events = F.when(F.isnotnull("category"), F.col("events")).otherwise(0)
    totals = events.groupBy("event_date", "source").agg(
        F.sum(threat_events).alias("threat_count"),
        F.sum("events").alias("total_events"),
    )
    ratio = rounded_ratio(F.col("threat_count"), F.col("total_events"))
    return totals.withColumn("threat_ratio", ratio)


def threat_counts(enriched: DataFrame) -> DataFrame:
    """Count matches per day, source and category."""
    return threat_counts_from_events(event_counts(enriched))


def threat_ratio(enriched: DataFrame) -> DataFrame:
    """Compute matches / (matches + benign documents) per day and source."""
    return threat_ratio_from_events(
        enriched.withColumns({"event_date": event_date(), "events": F.lit(1)})
    )


def period_start(
    as_of: datetime | None = None, lookback: timedelta = RECENT_PERIOD
) -> Column:
    """Return the timestamp ``lookback`` before ``as_of`` (default: now)."""
    period_end = F.current_timestamp() if as_of is None else F.lit(as_of)
    return F.timestamp_micros(
        F.unix_micros(period_end) - lookback // timedelta(microseconds=1)
    )


def latest_per_category(
    enriched: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = RECENT_PERIOD,
) -> DataFrame:
    """Return the latest match per category since ``lookback`` before ``as_of`` (default: now)."""
    is_recent = F.col("created_at_utc") >= period_start(as_of, lookback)
    recent = enriched.where(F.isnotnull("category") & is_recent)
    return last_per_key(
        recent, ["category"], ["created_at_utc", "id", "keyword", "severity"]
    )


def document_ratio(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute the fraction of documents with at least one match, per day and source."""
    flagged_count = F.count_if("flagged")
    benign_count = F.count_if(~F.col("flagged"))
    return (
        matcher.flag(documents)
        .groupBy(event_date(), "source")
        .agg(
            flagged_count.alias("flagged_documents"),
            benign_count.alias("benign_documents"),
            rounded_ratio(flagged_count, F.count("*")).alias("threat_ratio"),
        )
    )


@dataclass(frozen=True)
class CountReport:
    """Stored daily counts, updated incrementally without a full recount or shuffling text.

    The report is a ``baseline`` plus ``corrections``. For each delivered id, the corrections add
    the matches of its latest delivery and retract those counted in the baseline. Corrections are
    upserted rather than appended, so refreshing with the same records is idempotent.
    """

    report: KeyedTable
    baseline: KeyedTable
    corrections: KeyedTable
    matcher: Matcher

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse, matcher: Matcher) -> CountReport:
        """Return the report backed by ``warehouse``. Call ``recount`` after a lexicon change."""
        baseline = warehouse.table("reports/count_baseline", DAILY_COUNTS)
        key_cols = ["id", "sign"]
        corrections = warehouse.table(
            "reports/count_corrections", _CORRECTION_SCHEMA, key_cols, DELIVERY_ORDER
        )
        return cls(warehouse.daily_counts, baseline, corrections, matcher)

    def recount(self, stored_documents: DataFrame) -> None:
        """Clear the corrections and rebuild the baseline and report from all stored documents."""
        if self.corrections.exists():
            self.corrections.replace(self.corrections.read().limit(0))
        self.baseline.replace(threat_counts(self.matcher.match(stored_documents)))
        self.report.replace(self.baseline.read())

    def refresh(self, stored_documents: DataFrame, raw_records: DataFrame) -> DataFrame:
        """Apply records not yet ingested into ``stored_documents`` and return the changed counts.

        Groups whose count drops to zero are removed from the report.
        """
        deliveries = clean_records(raw_records)
        additions = last_per_key(
            self._signed(deliveries, 1, *DELIVERY_ORDER), ["id"], DELIVERY_ORDER
        )
        delivered_ids = deliveries.select("id").distinct()
        new_ids = delivered_ids.join(self.corrections.read(), "id", "left_anti")
        candidates = self._signed(
            prefilter_by_keys(stored_documents, raw_records, ["id"]), -1
        )
        retractions = candidates.where(F.size("categories") > 0).join(new_ids, "id")
        self.corrections.upsert(
            additions.unionByName(retractions, allowMissingColumns=True)
        )

        corrections = self.corrections.read().withColumn(
            "category", F.explode("categories")
        )
        new_counts = self.baseline.read().union(corrections.select(*COUNT_KEY, "sign"))
        old_counts = self.report.read().withColumnRenamed("threat_count", "old_count")
        counts = materialise(
            old_counts.unionByName(new_counts, allowMissingColumns=True)
            .groupBy(*COUNT_KEY)
            .agg(
                F.zeroifnull(F.sum("old_count")).alias("old_count"),
                F.zeroifnull(F.sum("threat_count")).alias("new_count"),
            )
        )
        current = counts.where("new_count > 0").withColumnRenamed(
            "new_count", "threat_count"
        )
        self.report.replace(current)
        return counts.where(F.col("old_count") != F.col("new_count"))

    def _signed(self, documents: DataFrame, sign: int, *extra_cols: str) -> DataFrame:
        categories = F.col("matches.category").alias("categories")
        columns = (
            "id",
            F.lit(sign).alias("sign"),
            *extra_cols,
            event_date(),
            "source",
            categories,
        )
        return self.matcher.annotate(documents).select(*columns)
