"""Entry points that run the streaming jobs over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.operators.cleaning import clean_records
from textwarden.operators.matching import Matcher
from textwarden.plans.learning.models import Models
from textwarden.plans.learning.queries import TEST_FROM
from textwarden.sources.inputs import InputTables
from textwarden.sources.lexicon_files import get_current_lexicon
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming import alerts, enrichment, ingestion, reports, scoring
from textwarden.streaming.pairing import PagePairing
from textwarden.streaming.runner import StreamRunner


def _init_run(
    spark: SparkSession, data_dir: str
) -> tuple[InputTables, Warehouse, StreamRunner]:
    warehouse = Warehouse.scratch(spark)
    return (
        InputTables(spark, data_dir),
        warehouse,
        StreamRunner(warehouse.checkpoint("query")),
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming documents against the configured lexicon, and return the stored matches."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    matcher = Matcher(get_current_lexicon(inputs.read("mapping_files")))
    enrichment.upsert_matches(
        inputs.stream("text_table"), matcher, warehouse.matches, runner
    )
    return warehouse.matches.read()


def stream_enrich_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the latest delivery of each document, and return the enriched table."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    table = enrichment.enriched_deliveries_table(warehouse)
    enrichment.upsert_latest_matches(
        clean_records(inputs.stream("raw_records")), inputs.matcher(), table, runner
    )
    return table.read().drop("collected_at")


def stream_mapping_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's matches against the lexicon as of its collection time."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    table = enrichment.revision_matches_table(warehouse)
    enrichment.upsert_revision_matches(
        inputs.stream("raw_records"),
        lambda: inputs.read("mapping_files"),
        inputs.read("threat_mapping"),
        table,
        runner,
    )
    return table.read()


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON files incrementally, and return each document with its source file id."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    warehouse.chunks.restore(inputs.read("raw_files"))
    files = warehouse.chunks.stream()
    table = warehouse.text
    ingestion.ingest_files(files, table, warehouse.corrupt_files, runner)
    return table.read().withColumn("file_id", F.col("delivery.number")).drop("delivery")


def stream_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once for each new critical keyword in a document, and return the alerts."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    existing_documents = inputs.read("text_table")
    lexicon = inputs.read("threat_mapping")
    alerts.raise_first_alerts(
        inputs.stream("raw_records"), existing_documents, lexicon, warehouse, runner
    )
    return alerts.alerts_table(warehouse).read()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record document and match counts for each batch, and return the totals per source."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    metrics = reports.batch_metrics_table(warehouse)
    reports.record_batch_metrics(
        inputs.stream("text_table"), inputs.matcher(), metrics, runner
    )
    return reports.aggregate_batch_metrics(metrics.read())


def stream_daily_threat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily threat counts incrementally, and return the final counts."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    report = reports.running_counts_table(warehouse)
    reports.count_daily_threats(
        inputs.stream("text_table"), inputs.matcher(), report, runner
    )
    return reports.read_current_counts(report)


def stream_severe_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high and critical threats per category in sliding six-hour windows."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    report = reports.severe_windows_table(warehouse)
    lexicon = inputs.read("threat_mapping")
    reports.track_severe_windows(inputs.stream("text_table"), lexicon, report, runner)
    return reports.read_current_counts(report)


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of flagged documents posted by the same author at most 30 minutes apart."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    activity = reports.activity_table(warehouse)
    reports.record_activity(
        inputs.stream("text_table"), inputs.matcher(), activity, runner
    )
    return reports.bursts(activity.read())


def stream_pair_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed articles to pages fetched within ten minutes, keeping unmatched articles."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    pairing = PagePairing.in_warehouse(warehouse)
    pairing.follow(inputs.stream("api_pages"), inputs.stream("article_pages"), runner)
    return pairing.read()


def stream_nlp_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train threat, emotion and topic models, then score the latest version of each document."""
    inputs, warehouse, runner = _init_run(spark, data_dir)
    existing_documents = inputs.read_spread("text_table")
    models_path = warehouse.path("models")
    Models.learn(
        existing_documents, inputs.read("review_labels"), TEST_FROM, models_path
    )
    table = scoring.scores_table(warehouse)
    scoring.upsert_latest_scores(
        existing_documents, inputs.stream("raw_records"), models_path, table, runner
    )
    return table.read().drop("collected_at")
