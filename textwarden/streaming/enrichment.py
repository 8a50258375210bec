"""Streaming enrichment of documents with lexicon matches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textwarden.operators.cleaning import DELIVERY_ORDER, drop_incomplete
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import lookup_join
from textwarden.operators.matching import Matcher, usable_entries
from textwarden.operators.parallelism import has_few_tasks
from textwarden.plans.enrichment.enriched_table import enrich
from textwarden.schemas import (
    ENRICHED,
    LONG,
    MATCH,
    MATCH_FIELDS,
    STRING,
    TIMESTAMP,
    struct,
)
from textwarden.sources.keyed_table import VERSION_COLUMN, KeyedTable
from textwarden.sources.lexicon_files import (
    explode_lexicon_entries,
    get_valid_revisions,
)
from textwarden.sources.warehouse import TEXT_VERSION_COLUMN, Warehouse
from textwarden.streaming.runner import StreamRunner


def _select_document_columns(documents: DataFrame, table: KeyedTable) -> DataFrame:
    return documents.select(
        *(name for name in table.schema.names if name not in MATCH_FIELDS)
    )


def upsert_matches(
    documents: DataFrame, matcher: Matcher, table: KeyedTable, runner: StreamRunner
) -> None:
    """Upsert matches from a stream of new documents, keyed by id and keyword.

    Assumes each id appears once. Use ``upsert_latest_matches`` if the stream includes updates.
    """

    def write_batch(batch: DataFrame, _: int) -> int:
        matches = enrich(batch, matcher, keep_benign=False)
        return table.upsert(matches, as_they_lie=not has_few_tasks(batch))

    runner.run("enrichment", _select_document_columns(documents, table), write_batch)


def enriched_deliveries_table(warehouse: Warehouse) -> KeyedTable:
    """Return the enriched table for landed records, which tracks each row's source delivery."""
    schema = struct(ENRICHED, record_id=LONG, collected_at=TIMESTAMP)
    return warehouse.table("enriched_deliveries", schema, ["id"], DELIVERY_ORDER)


def upsert_latest_matches(
    updates: DataFrame, matcher: Matcher, table: KeyedTable, runner: StreamRunner
) -> None:
    """Upsert the matches, or a benign row, for the latest version of each document.

    The table's sequence columns determine the latest version, regardless of arrival order. All
    rows of an updated document are replaced together, which removes stale matches.
    """

    def write_batch(batch: DataFrame, _: int) -> int:
        latest = last_per_key(batch, ["id"], table.sequence)
        return table.upsert(matcher.match(latest, keep_benign=True))

    runner.run("enrichment", _select_document_columns(updates, table), write_batch)


def enrich_from_text_table(
    text_table: KeyedTable,
    matcher: Matcher,
    enriched_table: KeyedTable,
    runner: StreamRunner,
) -> None:
    """Incrementally update the enriched table from the text table's change stream.

    The first run backfills from a snapshot, which needs no shuffle because its ids are unique,
    and then streams subsequent changes.
    """
    updates = text_table.stream()
    if text_table.exists() and not enriched_table.exists():
        snapshot, snapshot_version = text_table.stream_start()
        snapshot = snapshot.withColumnRenamed(VERSION_COLUMN, TEXT_VERSION_COLUMN)
        enriched_table.replace(
            matcher.match(snapshot, keep_benign=True), as_they_lie=True
        )
        updates = updates.where(F.col(VERSION_COLUMN) > snapshot_version)
    upsert_latest_matches(
        updates.withColumnRenamed(VERSION_COLUMN, TEXT_VERSION_COLUMN),
        matcher,
        enriched_table,
        runner,
    )


def revision_matches_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of matches per landed record, tagged with the lexicon revision used."""
    schema = struct(struct(record_id=LONG, id=STRING, revision=LONG), MATCH)
    return warehouse.table("revision_matches", schema, ["record_id"])


def build_lexicon_timeline(revisions: DataFrame, initial: DataFrame) -> DataFrame:
    """Return all lexicon entries with their ``revision`` and validity interval.

    A valid revision is effective from ``saved_at`` until ``replaced_at``, the earliest save time of
    any higher revision. The ``initial`` lexicon applies before all revisions. Open bounds are null.
    """
    valid_revisions = get_valid_revisions(revisions)
    # An unpartitioned window is safe here: there is one small row per saved configuration file.
    higher_revisions = Window.orderBy(F.desc("revision")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    entries = explode_lexicon_entries(
        valid_revisions.withColumn(
            "replaced_at", F.min("saved_at").over(higher_revisions)
        )
    )
    initial_entries = initial.withColumn(
        "replaced_at", valid_revisions.agg(F.min("saved_at")).scalar()
    )
    return entries.drop("position").unionByName(
        initial_entries, allowMissingColumns=True
    )


def match_by_revision(
    raw_records: DataFrame, timeline: DataFrame, matcher: Matcher
) -> DataFrame:
    """Match each complete record against the lexicon as of its collection time.

    Each text is scanned once, so ``matcher`` must cover the entries of all revisions.
    """
    collected_at = F.col("collected_at")
    on_or_after_start = F.isnull("saved_at") | (F.col("saved_at") <= collected_at)
    before_end = F.isnull("replaced_at") | (collected_at < F.col("replaced_at"))
    matches = matcher.match(drop_incomplete(raw_records))
    versioned_matches = lookup_join(
        matches, usable_entries(timeline), MATCH_FIELDS, "inner"
    )
    effective_matches = versioned_matches.where(on_or_after_start & before_end)
    return effective_matches.select(
        "record_id", "id", "revision", *MATCH_FIELDS
    ).distinct()


def upsert_revision_matches(
    raw_records: DataFrame,
    read_revisions: Callable[[], DataFrame],
    initial: DataFrame,
    table: KeyedTable,
    runner: StreamRunner,
) -> None:
    """Upsert point-in-time matches for a stream, reloading lexicon revisions on every batch."""

    def write_batch(batch: DataFrame, _: int) -> int:
        timeline = build_lexicon_timeline(read_revisions(), initial)
        matcher = Matcher(timeline)
        try:
            return table.upsert(match_by_revision(batch, timeline, matcher))
        finally:
            matcher.release()

    texts = raw_records.select("id", "content", *DELIVERY_ORDER)
    runner.run("enrichment by revision", texts, write_batch)
