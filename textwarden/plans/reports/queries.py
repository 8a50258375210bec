"""Report entry points that run against a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from textwarden.plans.enrichment.enriched_table import enrich, register_enriched_view
from textwarden.plans.reports import authors, daily, keywords, tags, trends, triage
from textwarden.sources.inputs import InputTables
from textwarden.sources.warehouse import Warehouse

# Cutoff between a data directory's historical data and its daily runs.
END_OF_HISTORY = datetime(2025, 3, 1, tzinfo=UTC)


def _enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return register_enriched_view(enrich(inputs.read("text_table"), inputs.matcher()))


def daily_threat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per day, source and category."""
    return daily.threat_counts(_enriched_table(spark, data_dir)).orderBy(
        *daily.COUNT_KEY
    )


def daily_threat_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matches / (matches + benign documents) per day and source."""
    return daily.threat_ratio(_enriched_table(spark, data_dir)).orderBy(
        "event_date", "source"
    )


def latest_threat_per_category(
    spark: SparkSession, data_dir: str, as_of: datetime | None = END_OF_HISTORY
) -> DataFrame:
    """Return the latest match per category, excluding matches older than seven days."""
    return daily.latest_per_category(_enriched_table(spark, data_dir), as_of)


def daily_document_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of documents with at least one match, per day and source."""
    inputs = InputTables(spark, data_dir)
    return daily.document_ratio(inputs.read("text_table"), inputs.matcher())


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily counts, apply all deliveries incrementally, and return the changed counts."""
    inputs = InputTables(spark, data_dir)
    report = daily.CountReport.in_warehouse(Warehouse.scratch(spark), inputs.matcher())
    report.recount(inputs.read("text_table"))
    return report.refresh(inputs.read("text_table"), inputs.read("raw_records"))


def threat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, documents and authors by source, category and severity, with all subtotals."""
    inputs = InputTables(spark, data_dir)
    return triage.match_cube(inputs.read("text_table"), inputs.matcher())


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority documents per day for analyst review."""
    inputs = InputTables(spark, data_dir)
    return triage.most_severe_documents(inputs.read("text_table"), inputs.matcher())


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, p95 and maximum latency from a threat's publication to first collection."""
    inputs = InputTables(spark, data_dir)
    return triage.detection_delays(inputs.read("raw_records"), inputs.matcher())


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per keyword to identify unused or redundant keywords."""
    inputs = InputTables(spark, data_dir)
    return keywords.coverage(inputs.read("text_table"), inputs.read("threat_mapping"))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared document count and Jaccard index for each co-occurring keyword pair."""
    inputs = InputTables(spark, data_dir)
    return keywords.cooccurrence(inputs.read("text_table"), inputs.matcher())


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's precision and recall against the review labels."""
    inputs = InputTables(spark, data_dir)
    tables = map(inputs.read, ("text_table", "threat_mapping", "review_labels"))
    return keywords.precision_and_recall(*tables)


def missed_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed threats that no keyword flags, for review when extending the lexicon."""
    inputs = InputTables(spark, data_dir)
    documents = inputs.read("text_table")
    reviews = inputs.read("review_labels")
    return keywords.find_false_negatives(documents, inputs.matcher(), reviews)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 words most associated with flagged documents that are not in the lexicon."""
    inputs = InputTables(spark, data_dir)
    return keywords.suggest_keywords(
        inputs.read_spread("text_table"), inputs.read("threat_mapping")
    )


def threat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily document count with the previous week and flag spikes."""
    inputs = InputTables(spark, data_dir)
    return trends.detect_spikes(inputs.read("text_table"), inputs.matcher())


def weekly_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 keywords by week-over-week increase."""
    inputs = InputTables(spark, data_dir)
    return trends.rising_keywords(inputs.read("text_table"), inputs.matcher())


def approx_rolling_threat_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per category, daily and over a rolling seven-day window."""
    inputs = InputTables(spark, data_dir)
    return trends.rolling_authors(inputs.read("text_table"), inputs.matcher())


def author_threat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts, threat rate, top category and active period per flagged author."""
    inputs = InputTables(spark, data_dir)
    return authors.threat_profiles(inputs.read("text_table"), inputs.matcher())


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged documents that are at least their author's third within seven days."""
    inputs = InputTables(spark, data_dir)
    return authors.repeat_offences(inputs.read("text_table"), inputs.matcher())


def copied_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate flagged texts so that analysts review each text only once."""
    inputs = InputTables(spark, data_dir)
    return authors.find_duplicate_texts(
        inputs.read_spread("text_table"), inputs.matcher()
    )


def tag_threat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threat rate of each tag or channel and its lift over the source's rate."""
    inputs = InputTables(spark, data_dir)
    return tags.threat_rates(inputs.read("text_table"), inputs.matcher())


def author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors connected through rare tags on flagged documents, a sign of coordination."""
    inputs = InputTables(spark, data_dir)
    return tags.find_author_rings(inputs.read("text_table"), inputs.matcher())


def tag_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's own threat rate and their risk after propagation through shared tags."""
    inputs = InputTables(spark, data_dir)
    return tags.propagate_risk(inputs.read("text_table"), inputs.matcher())
