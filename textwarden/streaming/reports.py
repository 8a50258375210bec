"""Incrementally updated streaming reports. Each document is assumed to arrive only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textwarden.functions.text import fingerprint
from textwarden.functions.times import MICROS_PER_MINUTE, micros_between
from textwarden.operators.matching import Matcher
from textwarden.plans.reports.authors import AUTHOR_KEY, flagged_with_author
from textwarden.plans.reports.daily import COUNT_KEY, threat_counts
from textwarden.schemas import DAILY_COUNTS, LONG, STRING, TIMESTAMP, struct
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.runner import StreamRunner

BATCH_COLUMN = "batch_number"
BURST_GAP_MINUTES = 30

# Grouping columns are nullable but table keys are not, so their hash is used as the key.
_GROUP_DIGEST_COLUMN = "group_digest"
_BATCH_NUMBER_SCHEMA = struct(**{BATCH_COLUMN: LONG})
_METADATA_SCHEMA = struct(_BATCH_NUMBER_SCHEMA, **{_GROUP_DIGEST_COLUMN: STRING})
_WINDOW_KEY_SCHEMA = struct(
    window_start=TIMESTAMP, window_end=TIMESTAMP, category=STRING
)
_BATCH_COUNTS_SCHEMA = struct(documents=LONG, flagged_documents=LONG, match_rows=LONG)


def _running_report_table(
    warehouse: Warehouse, name: str, schema: StructType
) -> KeyedTable:
    return warehouse.table(
        f"reports/{name}", struct(schema, _METADATA_SCHEMA), [_GROUP_DIGEST_COLUMN]
    )


def _merge_batch_counts(
    report: KeyedTable, counts: DataFrame, group_key: Sequence[str], batch_id: int
) -> int:
    """Idempotently add a batch's counts to a report's running totals.

    Only affected groups are written. Each stores the batch id, so a replayed batch is skipped.
    """
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in group_key)
    needs_update = F.bool_or(F.isnull(BATCH_COLUMN)) & (
        F.count_if(F.col(BATCH_COLUMN) >= batch_id) == 0
    )
    return report.upsert(
        counts.unionByName(report.read(), allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(*sums, needs_update.alias("is_due"))
        .where("is_due")
        .withColumns(
            {
                _GROUP_DIGEST_COLUMN: F.hex(fingerprint(*group_key)),
                BATCH_COLUMN: F.lit(batch_id),
            }
        )
    )


def read_current_counts(report: KeyedTable) -> DataFrame:
    """Read a running report without its metadata columns."""
    return report.read().drop(*_METADATA_SCHEMA.names)


def running_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of running match counts per day, source and category."""
    return _running_report_table(warehouse, "running_threat_counts", DAILY_COUNTS)


def count_daily_threats(
    documents: DataFrame, matcher: Matcher, report: KeyedTable, runner: StreamRunner
) -> None:
    """Update the daily counts after each batch. Late documents count toward their event date."""

    def write_batch(batch: DataFrame, batch_id: int) -> int:
        return _merge_batch_counts(
            report, threat_counts(matcher.match(batch)), COUNT_KEY, batch_id
        )

    runner.run(
        "daily counts",
        documents.select("source", "created_at_utc", "content"),
        write_batch,
    )


def severe_windows_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of running severe document counts per sliding window and category."""
    counts_schema = struct(documents=LONG, critical_documents=LONG)
    return _running_report_table(
        warehouse, "severe_windows", struct(_WINDOW_KEY_SCHEMA, counts_schema)
    )


def track_severe_windows(
    documents: DataFrame,
    lexicon: DataFrame,
    report: KeyedTable,
    runner: StreamRunner,
    window_hours: int = 6,
) -> None:
    """Count documents with a high or critical match per category, in windows that slide hourly."""
    matcher = Matcher(lexicon.where(F.col("severity").isin("high", "critical")))
    critical_categories = F.filter(
        "matches", lambda match: match["severity"] == "critical"
    )["category"]

    def write_batch(batch: DataFrame, batch_id: int) -> int:
        window_counts = (
            matcher.annotate(batch)
            .withColumn("category", F.explode(F.array_distinct("matches.category")))
            .withColumn(
                "is_critical", F.array_contains(critical_categories, F.col("category"))
            )
            .groupBy(
                F.window("created_at_utc", f"{window_hours} hours", "1 hour"),
                "category",
            )
            .agg(
                F.count("*").alias("documents"),
                F.count_if("is_critical").alias("critical_documents"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return _merge_batch_counts(
            report, window_counts.drop("window"), _WINDOW_KEY_SCHEMA.names, batch_id
        )

    runner.run(
        "severe windows",
        documents.select("created_at_utc", "content").dropna(),
        write_batch,
    )


def batch_metrics_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of document and match counts per batch and source."""
    schema = struct(_BATCH_NUMBER_SCHEMA, struct(source=STRING), _BATCH_COUNTS_SCHEMA)
    return warehouse.table("reports/batch_metrics", schema, [BATCH_COLUMN])


def record_batch_metrics(
    documents: DataFrame, matcher: Matcher, metrics: KeyedTable, runner: StreamRunner
) -> None:
    """Upsert each batch's counts by batch id, so a replayed batch overwrites its earlier rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> int:
        match_count = F.size("matches")
        counts = (
            matcher.annotate(batch)
            .groupBy("source")
            .agg(
                F.count("*").alias("documents"),
                F.count_if(match_count > 0).alias("flagged_documents"),
                F.sum(match_count).alias("match_rows"),
            )
        )
        return metrics.upsert(counts.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    runner.run("batch metrics", documents.select("source", "content"), write_batch)


def aggregate_batch_metrics(batch_metrics: DataFrame) -> DataFrame:
    """Sum the counts of all batches per source."""
    sums = (F.sum(name).alias(name) for name in _BATCH_COUNTS_SCHEMA.names)
    return batch_metrics.groupBy("source").agg(*sums)


def activity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of flagged document counts and time ranges per batch, author and slot."""
    slot_schema = struct(
        source=STRING,
        author=STRING,
        slot=LONG,
        first=TIMESTAMP,
        last=TIMESTAMP,
        documents=LONG,
    )
    key = [BATCH_COLUMN, *AUTHOR_KEY, "slot"]
    return warehouse.table(
        "reports/author_activity", struct(_BATCH_NUMBER_SCHEMA, slot_schema), key
    )


def _aggregate_activity_spans(activity: DataFrame, *group_key: str) -> DataFrame:
    return activity.groupBy(*group_key).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("documents").alias("documents"),
    )


def record_activity(
    documents: DataFrame,
    matcher: Matcher,
    activity: KeyedTable,
    runner: StreamRunner,
    gap_minutes: int = BURST_GAP_MINUTES,
) -> None:
    """Pre-aggregate and store each author's flagged documents in time slots of ``gap_minutes``.

    Documents in the same slot always belong to the same burst, so ``bursts`` only needs these
    aggregates.
    """
    event_time = F.col("created_at_utc")
    slot = F.floor(F.unix_seconds(event_time) / (gap_minutes * 60))

    def write_batch(batch: DataFrame, batch_id: int) -> int:
        flagged = flagged_with_author(batch, matcher).withColumns(
            {
                "slot": slot,
                "first": event_time,
                "last": event_time,
                "documents": F.lit(1),
                BATCH_COLUMN: F.lit(batch_id),
            }
        )
        return activity.upsert(_aggregate_activity_spans(flagged, *activity.key))

    runner.run(
        "author activity",
        documents.select(*AUTHOR_KEY, event_time, "content"),
        write_batch,
    )


def bursts(
    activity: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, min_documents: int = 2
) -> DataFrame:
    """Sessionize each author's flagged documents into bursts with gaps of at most ``gap_minutes``.

    Unlike a session window, this processes one row per slot, so the work per author is bounded by
    the time range, not the document count. A late document that bridges a gap merges the two
    adjacent bursts.
    """
    author_window = Window.partitionBy(*AUTHOR_KEY).orderBy("slot")
    gap_micros = micros_between(F.lag("last").over(author_window), "first")
    sessionized = (
        _aggregate_activity_spans(activity, *AUTHOR_KEY, "slot")
        .withColumn("opens", gap_micros > gap_minutes * MICROS_PER_MINUTE)
        .withColumn("burst", F.count_if("opens").over(author_window))
    )
    sessions = _aggregate_activity_spans(sessionized, *AUTHOR_KEY, "burst").where(
        F.col("documents") >= min_documents
    )
    return sessions.drop("burst").withColumnsRenamed(
        {"first": "burst_start", "last": "burst_end"}
    )
