"""Ingestion jobs and data quality checks that run against a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.operators.cleaning import (
    DELIVERY_ORDER,
    latest_documents,
    with_delivery,
)
from textwarden.plans.ingestion import history, lexicon, profiles, quality, text
from textwarden.schemas import RECORD_FIELDS
from textwarden.sources.chunk_files import ChunkFolder, parse_files, explode_records
from textwarden.sources.inputs import InputTables
from textwarden.sources.landing import LISTING_ORDER
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.ingestion import ingest_unread

# Date of the seventh daily run in a data directory.
FIRST_WEEK_END = datetime(2025, 3, 7, tzinfo=UTC)


def land_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records to a raw directory partitioned by source and day, and read them back."""
    records = InputTables(spark, data_dir).read("raw_records")
    raw = Warehouse.scratch(spark).raw
    raw.land(records, collected_at="collected_at")
    return raw.read().select("ingest_date", *RECORD_FIELDS)


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the readable raw files, uncleaned, with source file and position."""
    return explode_records(parse_files(InputTables(spark, data_dir).read("raw_files")))


def dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records to the latest complete record per id, with its timestamp parsed."""
    return latest_documents(InputTables(spark, data_dir).read("raw_records"))


def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records into a copy of the text table, and return that table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.text.copy_from(inputs.read("text_table"))
    text.ingest(
        with_delivery(inputs.read("raw_records"), *DELIVERY_ORDER), warehouse.text
    )
    return warehouse.documents()


def create_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial text table, partitioned by publication date, from the raw JSON files."""
    warehouse = Warehouse.scratch(spark)
    warehouse.chunks.restore(InputTables(spark, data_dir).read("raw_files"))
    text.ingest_chunks(warehouse.chunks, warehouse.text)
    return warehouse.documents()


def ingest_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw JSON files into a copy of the text table, and return that table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.text.copy_from(inputs.read("text_table"))
    warehouse.chunks.restore(inputs.read("raw_files"))
    text.ingest_chunks(warehouse.chunks, warehouse.text)
    return warehouse.documents()


def ingest_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a raw directory of landed records and chunk files into a copy of the text table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    column_mapping = dict(zip(DELIVERY_ORDER, LISTING_ORDER))
    records = inputs.read("raw_records").withColumnsRenamed(column_mapping)
    warehouse.raw.land(records, collected_at="fetched_at")
    ChunkFolder(spark, warehouse.raw.path).restore(inputs.read("raw_files"))
    warehouse.text.copy_from(inputs.read("text_table"))
    ingest_unread(warehouse.raw, warehouse.text)
    return warehouse.documents()


def ingest_threat_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest readable lexicon file into the lexicon table, and return that table."""
    table = Warehouse.scratch(spark).lexicon
    lexicon.reload_lexicon(InputTables(spark, data_dir).read("mapping_files"), table)
    return table.read()


def text_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new and changed documents into a copy of the text table, and return the change feed."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = text.change_feed_table(warehouse)
    warehouse.text.copy_from(inputs.read("text_table"))
    text.ingest_changes(inputs.read("raw_records"), warehouse.text, feed)
    return feed.read().drop("delivery")


def compact_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all deliveries into a new text table partitioned by day, and return its manifest."""
    inputs = InputTables(spark, data_dir)
    table = Warehouse.scratch(spark).text
    return text.compact_deliveries(
        inputs.read("text_table"), inputs.read("raw_records"), table
    )


def text_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each collected document with its validity period."""
    return history.document_versions(InputTables(spark, data_dir).read("raw_records"))


def text_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = FIRST_WEEK_END
) -> DataFrame:
    """Store all daily runs, and return a snapshot of the text table as of the end of a UTC day."""
    inputs = InputTables(spark, data_dir)
    run_history = history.RunHistory.in_warehouse(Warehouse.scratch(spark))
    run_history.baseline.replace(inputs.read("text_table"))
    run_history.record(inputs.read("raw_records"))
    return run_history.as_of(as_of.astimezone(UTC).date())


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt raw files, and return the usable record count per file."""
    quarantine = Warehouse.scratch(spark).corrupt_files
    return quality.audit_files(
        InputTables(spark, data_dir).read("raw_files"), quarantine
    )


def record_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that fail a quality check, and return one row per violation."""
    quarantine = quality.failed_records_table(Warehouse.scratch(spark))
    quality.check_records(InputTables(spark, data_dir).read("raw_records"), quarantine)
    violation = F.explode("failed_checks").alias("check_name")
    return quarantine.read().select("record_id", violation, "source")


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by multiple articles, of which ingestion would silently keep only one."""
    inputs = InputTables(spark, data_dir)
    return quality.find_id_collisions(
        inputs.read("raw_records"), inputs.read("text_table")
    )


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each daily run read, dropped, deduplicated, inserted and updated."""
    inputs = InputTables(spark, data_dir)
    return quality.run_metrics(inputs.read("raw_records"), inputs.read("text_table"))


def lookback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept by each lookback from 0 to 7 days, to tune the recency cutoff."""
    return profiles.yield_by_lookback(InputTables(spark, data_dir).read("raw_records"))


def min_length_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and threats that each candidate minimum length would filter out."""
    inputs = InputTables(spark, data_dir)
    return profiles.yield_by_min_length(inputs.read("text_table"), inputs.matcher())


def source_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a day without documents from a source, which may need a backfill."""
    return profiles.find_inactivity_gaps(
        InputTables(spark, data_dir).read("text_table")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate content length percentiles per source and run.

    Drift indicates that a parser is truncating content or including extra text.
    """
    return profiles.length_quantiles(InputTables(spark, data_dir).read("raw_records"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter authors, ids and tags in the raw records, with estimated row counts."""
    return profiles.find_hot_keys(InputTables(spark, data_dir).read("raw_records"))
