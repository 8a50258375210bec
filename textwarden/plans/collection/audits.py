"""Audits for early detection of schema drift, page layout changes and source failures."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from textwarden.collectors import api, blog, forum, rules
from textwarden.collectors.rules import (
    DEFAULT_SETTINGS,
    CollectorSettings,
    outcome,
    filter_successful_fetches,
)
from textwarden.functions import html
from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.times import parse_iso_time, utc_date
from textwarden.operators.joins import lookup_join
from textwarden.schemas import STRING
from textwarden.scratch import materialise

RETRY_LIMIT = 2

# A map accepts arbitrary keys and, unlike a struct, distinguishes a missing key from a null value.
_ITEM_MAP_TYPE = MapType(STRING, VariantType())
# The JSON values that count as empty.
_EMPTY_VALUE_PATTERN = r'\A(null|false|-?0(\.0*)?|""|\[\]|\{\})\z'


def _fetch_date() -> Column:
    return utc_date("fetched_at").alias("fetch_date")


def payload_items(
    api_pages: DataFrame,
    forum_pages: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per listed article or post, with its payload as an ``item`` map.

    Each row also has its ``source``, ``fetch_date`` and ``expected`` attributes.
    """

    def explode_items(
        pages: DataFrame, source: str, expected: Sequence[str], items: Column
    ) -> DataFrame:
        return filter_successful_fetches(pages).select(
            F.lit(source).alias("source"),
            _fetch_date(),
            F.lit(list(expected)).alias("expected"),
            F.explode(items).alias("item"),
        )

    api_listing = api.parse_listing(_ITEM_MAP_TYPE)
    forum_listing = F.array_compact(forum.parsed_listing(_ITEM_MAP_TYPE)["items"])
    api_items = explode_items(
        api_pages, settings.api_source, api.EXPECTED_ATTRIBUTES, api_listing
    )
    posts = explode_items(
        forum_pages, settings.forum_source, forum.EXPECTED_ATTRIBUTES, forum_listing
    )
    item_type = F.try_variant_get(F.col("item")["type_of"], "$", "string")
    return api_items.where(item_type == api.ARTICLE_TYPE).union(posts)


def missing_attributes(items: DataFrame) -> DataFrame:
    """Count missing and empty values per source, day and expected attribute."""
    is_present = F.map_contains_key("item", F.col("attribute"))
    json_value = F.coalesce(
        F.to_json(F.try_element_at("item", "attribute")), F.lit("null")
    )
    return (
        items.withColumn("attribute", F.explode("expected"))
        .groupBy("source", "fetch_date", "attribute")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(~is_present).alias("missing_count"),
            F.count_if(is_present & json_value.rlike(_EMPTY_VALUE_PATTERN)).alias(
                "empty_count"
            ),
        )
    )


def key_drift(items: DataFrame) -> DataFrame:
    """Report schema drift per source and payload field.

    Includes each field's frequency, first and last seen dates, and whether it was added or removed.
    """
    # Append a null sentinel key to each item to compute per-source totals in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.map_keys("item")), F.lit(None).cast(STRING)
    )
    field_stats = materialise(
        items.select("source", "fetch_date", F.explode(field_names).alias("field_name"))
        .groupBy("source", "field_name")
        .agg(
            F.count("*").alias("item_count"),
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
        )
    )
    source_totals = field_stats.where(F.isnull("field_name")).select(
        "source", F.struct("item_count", "first_date", "last_date").alias("overall")
    )
    return lookup_join(
        field_stats.where(F.isnotnull("field_name")), source_totals, ["source"]
    ).select(
        "source",
        "field_name",
        "item_count",
        (F.col("item_count") / F.col("overall.item_count")).alias("share"),
        "first_date",
        "last_date",
        (F.col("first_date") > F.col("overall.first_date")).alias("appeared"),
        (F.col("last_date") < F.col("overall.last_date")).alias("vanished"),
    )


def missing_blog_markup(
    article_pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the fetched blog pages missing each element the collector requires, per day."""
    page = F.col("page")
    updated_tag = F.col("updated")
    pages = (
        filter_successful_fetches(article_pages)
        .where((F.col("source") == settings.blog_source) & F.isnotnull("html"))
        .select(_fetch_date(), evaluate_once(page=html.mark_tags("html")))
        .select(
            "*", evaluate_once(updated=html.find_first_tag(page, blog.UPDATED_SELECTOR))
        )
        .select("*", evaluate_once(datetime=html.attribute(updated_tag, "datetime")))
    )
    defect_conditions = {
        "no_author": html.first(page, *blog.AUTHOR_SELECTORS).isNull(),
        "no_footer": html.find_first_tag(page, blog.FOOTER_SELECTOR).isNull(),
        "no_body": html.first(page, *blog.BODY_SELECTORS).isNull(),
        "no_time": updated_tag.isNull(),
        "bad_time": updated_tag.isNotNull() & parse_iso_time("datetime").isNull(),
    }
    return pages.groupBy("fetch_date").agg(
        F.count("*").alias("page_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def request_outcomes(
    api_pages: DataFrame,
    forum_pages: DataFrame,
    blog_pages: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    retry_limit: int = RETRY_LIMIT,
) -> DataFrame:
    """Summarise listing request outcomes per source and day.

    The blog returns 404 for a day with no posts, so that status counts as a success for it.
    """
    source_configs = (
        (settings.api_source, api_pages, [200]),
        (settings.forum_source, forum_pages, [200]),
        (settings.blog_source, blog_pages, [200, 404]),
    )
    requests = (
        pages.select(
            F.lit(source).alias("source"),
            _fetch_date(),
            "crawl_id",
            "attempt",
            F.col("status").isin(success_statuses).alias("good"),
        )
        for source, pages, success_statuses in source_configs
    )
    is_success = F.col("good")
    attempt = F.col("attempt")
    return (
        reduce(DataFrame.union, requests)
        .groupBy("source", "fetch_date")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("crawl_id").alias("crawls"),
            F.count_if(is_success).alias("succeeded"),
            F.count_if(is_success.isNull()).alias("timeouts"),
            F.count_if(~is_success).alias("errors"),
            F.count_if(attempt > 0).alias("retries"),
            F.count_if(~is_success.eqNullSafe(True) & (attempt >= retry_limit)).alias(
                "gave_up"
            ),
        )
    )


def post_outcomes(forum_candidates: DataFrame) -> DataFrame:
    """Count listed posts per day, channel and outcome (kept, or the skip reason)."""
    return (
        forum_candidates.where(~rules.is_bad_listing())
        .groupBy(_fetch_date(), "channel", outcome().alias("outcome"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.isnull("post_id")).alias("without_id"),
        )
    )


def item_outcomes(*candidates: DataFrame) -> DataFrame:
    """Count listed items per source, day and outcome (kept, or the skip reason)."""
    columns = "source", _fetch_date(), outcome().alias("outcome")
    combined = reduce(DataFrame.union, (df.select(*columns) for df in candidates))
    return combined.groupBy(*combined.columns).agg(F.count("*").alias("items"))
