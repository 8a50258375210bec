"""Load records into the text table."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from textwarden.functions.text import fingerprint
from textwarden.operators.cleaning import (
    DELIVERY_ORDER,
    drop_incomplete,
    latest_documents,
    with_delivery,
)
from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.upsert import upsert
from textwarden.schemas import DELIVERY, DOCUMENT, RECORD_FIELDS, STRING, struct
from textwarden.sources.chunk_files import (
    ChunkFolder,
    explode_records_with_delivery,
    parse_files,
)
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def latest_deliveries(raw_records: DataFrame) -> DataFrame:
    """Return the latest complete record per id, in the text table's schema."""
    return latest_documents(with_delivery(raw_records, *DELIVERY_ORDER), ["delivery"])


def ingest(records: DataFrame, table: KeyedTable) -> int:
    """Upsert the latest complete record per id by ``delivery``, and return the upserted count.

    The table is created if it doesn't exist. A failure leaves its contents unchanged.
    """
    try:
        upserted_count = table.upsert(latest_documents(records, ["delivery"]))
    except Exception:
        log.error("ingestion failed; %s is unchanged", table.path)
        raise
    log.info(
        "%d rows were ready for ingestion and went into %s", upserted_count, table.path
    )
    return upserted_count


def ingest_chunks(chunks: ChunkFolder, table: KeyedTable) -> int:
    """Ingest a directory of chunk files, skipping corrupt files."""
    observation = Observation()
    corrupt_count = F.count_if(F.isnull("records")).alias("corrupt")
    files = parse_files(chunks.read()).observe(observation, corrupt_count)
    upserted_count = ingest(explode_records_with_delivery(files), table)
    # Adaptive query execution prunes empty stages from the plan, along with their observed metrics.
    if not upserted_count:
        log.warning("no file in %s has a usable record", chunks.path)
    elif skipped_count := observation.get["corrupt"]:
        log.warning("%d corrupt files in %s were skipped", skipped_count, chunks.path)
    return upserted_count


def changed_documents(existing: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Return the latest delivery per id if it is new (``change`` is insert) or changed (update).

    Existing documents are hashed before the join to avoid shuffling their text.
    """
    digest = fingerprint(*RECORD_FIELDS)
    digests = prefilter_by_keys(existing, raw_records, ["id"]).select(
        "id", digest.alias("stored_digest")
    )
    joined = latest_deliveries(raw_records).join(digests, "id", "left")
    change_type = F.when(F.isnull("stored_digest"), "insert").otherwise("update")
    changed = joined.where(~digest.eqNullSafe(F.col("stored_digest")))
    return changed.select(change_type.alias("change"), *RECORD_FIELDS, "delivery")


def change_feed_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of changes from the latest incremental load. Its stream covers all loads."""
    schema = struct(struct(change=STRING), DOCUMENT, delivery=DELIVERY)
    return warehouse.table("text_changes", schema)


def ingest_changes(raw_records: DataFrame, table: KeyedTable, feed: KeyedTable) -> int:
    """Upsert only new and changed documents, so that downstream stages skip unchanged ones.

    The feed is written first, so a failure between the writes re-emits changes but loses none.
    """
    change_count = feed.replace(changed_documents(table.read(), raw_records))
    table.upsert(feed.read())
    log.info("%d new or changed documents went into %s", change_count, table.path)
    return change_count


def compact_deliveries(
    existing: DataFrame, raw_records: DataFrame, table: KeyedTable
) -> DataFrame:
    """Write the latest version per id as a new snapshot of ``table``, and return its manifest.

    The manifest has one row per publication date, with the document count, total content length
    and number of superseded versions.
    """
    if "delivery" not in existing.columns:
        existing = existing.withColumn("delivery", F.lit(None).cast(DELIVERY))
    table.replace(upsert(existing, latest_deliveries(raw_records), ["id"]))
    deliveries = drop_incomplete(raw_records).select("id", "record_id").distinct()
    version_counts = (
        deliveries.select("id").union(existing.select("id")).groupBy("id").count()
    )
    return (
        table.read_by_day()
        .select("id", "event_date", F.length("content").alias("length"))
        .join(version_counts, "id")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("documents"),
            F.sum("length").alias("content_chars"),
            F.sum(F.col("count") - 1).alias("superseded"),
        )
    )
