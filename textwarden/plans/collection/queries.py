"""Entry points for running collection jobs and audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.collectors import blog
from textwarden.collectors.rules import (
    DEFAULT_SETTINGS,
    is_bad_listing,
    filter_successful_fetches,
)
from textwarden.operators.cleaning import parse_created_at
from textwarden.plans.collection import audits, jobs, listings
from textwarden.plans.collection.dead_letters import DeadLetterStore
from textwarden.schemas import RECORD_FIELDS
from textwarden.sources.inputs import InputTables
from textwarden.sources.warehouse import Warehouse


def _run_collector(spark: SparkSession, data_dir: str, collector: str) -> DataFrame:
    raw = Warehouse.scratch(spark).raw
    jobs.collect(InputTables(spark, data_dir), raw, names=[collector])
    return parse_created_at(raw.read().select(*RECORD_FIELDS))


def _all_candidates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        collector(InputTables(spark, data_dir), DEFAULT_SETTINGS)
        for collector in jobs.COLLECTORS.values()
    ]


def _rejected_articles(spark: SparkSession, data_dir: str, collector: str) -> DataFrame:
    dead_letters = DeadLetterStore(Warehouse.scratch(spark)).store(
        collector, InputTables(spark, data_dir)
    )
    return dead_letters.select(
        "fetch_id", "item_position", F.col("article_url").alias("url"), "reason"
    )


def _payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return audits.payload_items(
        inputs.read_spread("api_pages"), inputs.read_spread("forum_pages")
    )


def collect_api_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API's recent articles with their page text, and return the records."""
    return _run_collector(spark, data_dir, "api")


def collect_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the forum's recent posts, and return the records."""
    return _run_collector(spark, data_dir, "forum")


def collect_blog_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from the blog's recent daily archives, and return the records."""
    return _run_collector(spark, data_dir, "blog")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the accepted records from all collectors without landing them."""
    return jobs.accepted_records(*_all_candidates(spark, data_dir)).select(
        *RECORD_FIELDS
    )


def html_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, title, link and summary of every blog archive entry, as listed."""
    entries = blog.extract_archive_entries(
        InputTables(spark, data_dir).read_spread("blog_pages")
    )
    return entries.where(~is_bad_listing()).drop("crawl_id", "fetched_at", "payload")


def normalise_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author, tags, time and text of every blog page, including earlier fetches."""
    pages = filter_successful_fetches(
        InputTables(spark, data_dir).read_spread("article_pages")
    )
    fields = blog.extract_page_fields(
        pages.where(F.col("source") == DEFAULT_SETTINGS.blog_source)
    )
    return fields.drop("has_page", "has_time")


def rejected_api_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected API articles as dead letters, and return each with its reason."""
    return _rejected_articles(spark, data_dir, "api")


def rejected_blog_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected blog articles as dead letters, and return each with its reason."""
    return _rejected_articles(spark, data_dir, "blog")


def rejected_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected forum posts as dead letters, and return each with its reason."""
    dead_letters = DeadLetterStore(Warehouse.scratch(spark)).store(
        "forum", InputTables(spark, data_dir)
    )
    permalink = F.col("article_url").alias("permalink")
    return dead_letters.select(
        "fetch_id", "item_position", "channel", "post_id", permalink, "reason"
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles that lacked a usable page against all crawls, and land those recovered.

    Unresolved articles are returned with only their listing position, id, source and URL set.
    """
    inputs = InputTables(spark, data_dir)
    dead_letter_store = DeadLetterStore(Warehouse.scratch(spark))
    for collector in ("api", "blog"):
        dead_letter_store.store(collector, inputs)
    dead_letter_store.replay(inputs.read("article_pages"))
    page_columns = [
        name for name in RECORD_FIELDS if name not in ("id", "source", "article_url")
    ]
    masked_columns = {
        name: F.when(F.isnotnull("page_fetch_id"), F.col(name)) for name in page_columns
    }
    lineage_columns = (
        F.col("fetch_id").alias("listing_fetch_id"),
        "item_position",
        "page_fetch_id",
    )
    return (
        dead_letter_store.replayable()
        .withColumns(masked_columns)
        .select(*lineage_columns, *RECORD_FIELDS)
    )


def html_paragraph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paragraph text from arbitrary HTML and flag whether it meets the minimum length."""
    return jobs.extract_paragraph_texts(
        InputTables(spark, data_dir).read_spread("pages")
    )


def attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or empty values for each expected payload attribute, per source and day."""
    return audits.missing_attributes(_payload_items(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's JSON keys over time to detect added, renamed and dropped keys."""
    return audits.key_drift(_payload_items(spark, data_dir))


def blog_markup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blog pages missing each required element, per day; a spike signals a layout change."""
    return audits.missing_blog_markup(
        InputTables(spark, data_dir).read_spread("article_pages")
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing request successes, timeouts, errors and retries, per source and day."""
    inputs = InputTables(spark, data_dir)
    return audits.request_outcomes(
        *map(inputs.read, ("api_pages", "forum_pages", "blog_pages"))
    )


def forum_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed forum posts by outcome, per day and channel."""
    return audits.post_outcomes(jobs.from_forum(InputTables(spark, data_dir)))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed items from all three sources by outcome, per source and day."""
    return audits.item_outcomes(*_all_candidates(spark, data_dir))


def unseen_article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed articles that are missing from the text table and still need fetching."""
    inputs = InputTables(spark, data_dir)
    return listings.find_unseen_articles(
        inputs.read("api_pages"), inputs.read("text_table")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing and article requests that never succeeded in their crawl and need a retry."""
    tables = ("api_pages", "forum_pages", "blog_pages", "article_pages")
    return listings.find_failed_requests(
        *map(InputTables(spark, data_dir).read, tables)
    )


def crossposted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crossposted forum posts, including the channels that deduplication would drop."""
    return listings.find_crossposts(InputTables(spark, data_dir).read("forum_pages"))


def listing_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each forum page's crawl depth from pagination cursors, and flag missing pages."""
    return listings.cursor_chains(InputTables(spark, data_dir).read("forum_pages"))
