"""Article API collector: parses JSON listings and joins each article to its HTML page content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from textwarden.collectors import rules
from textwarden.collectors.article_pages import markup_if_contains, with_latest_page
from textwarden.collectors.rules import DEFAULT_SETTINGS, CollectorSettings
from textwarden.functions import html
from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.payloads import parse_json
from textwarden.functions.text import is_empty
from textwarden.functions.times import parse_iso_time, utc_date
from textwarden.schemas import LONG, STRING, STRINGS, struct

# The ``type_of`` value for articles; listings also contain other item types.
ARTICLE_TYPE = "article"
# Attributes expected on every listed article.
EXPECTED_ATTRIBUTES = (
    "id",
    "url",
    "title",
    "description",
    "published_at",
    "tag_list",
    "user",
)

_ITEM_SCHEMA = struct(
    type_of=STRING,
    id=LONG,
    url=STRING,
    title=STRING,
    description=STRING,
    published_at=STRING,
    tag_list=STRINGS,
    user=struct(name=STRING),
)
_BODY_ID = "article-body"
_BODY_SELECTOR = html.Selector("div", attributes={"id": _BODY_ID})


def parse_listing(item_schema: DataType = _ITEM_SCHEMA) -> Column:
    """Parse a listing's ``body`` into an array of items, or null if it is malformed."""
    return parse_json("body", ArrayType(item_schema))


def _explode_articles(api_pages: DataFrame) -> DataFrame:
    listings = rules.filter_successful_fetches(api_pages).select(
        "fetch_id",
        "crawl_id",
        "fetched_at",
        "body",
        F.from_json("body", STRINGS).alias("originals"),
        evaluate_once(items=parse_listing()),
    )
    items = rules.explode_listings(listings)
    candidate_items = items.where(
        rules.is_bad_listing() | (F.col("item.type_of") == ARTICLE_TYPE)
    )
    return candidate_items.select(
        "fetch_id",
        "crawl_id",
        "fetched_at",
        "item_position",
        "item.*",
        rules.json_payload(),
    )


def extract_listed_articles(api_pages: DataFrame) -> DataFrame:
    """Return one row per listed article, with its raw fields and the listing's fetch metadata."""
    return _explode_articles(api_pages).where(~rules.is_bad_listing())


def extract_page_content(article_pages: DataFrame) -> DataFrame:
    """Extract each fetch's article body paragraphs as ``content``, or null if it has no body."""
    body = html.first(markup_if_contains(_BODY_ID), _BODY_SELECTOR)
    return article_pages.where(F.col("html").isNotNull()).select(
        "fetch_id",
        F.lit(True).alias("has_page"),
        evaluate_once(content=html.join_text_lines(html.find_paragraphs(body))),
    )


def _page_reject_reason(settings: CollectorSettings) -> Column:
    return rules.first_reject_reason(
        no_page=F.isnull("has_page"),
        no_body=F.isnull("content"),
        too_short=settings.too_short("content"),
    )


def usable_pages(
    article_pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fetches that pass page validation, with their extracted record fields."""
    return (
        extract_page_content(article_pages)
        .where(_page_reject_reason(settings).isNull())
        .drop("has_page")
    )


def build_candidates(
    api_pages: DataFrame,
    article_pages: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one candidate row per listed article or malformed listing."""
    articles = _explode_articles(api_pages).select(
        "*", evaluate_once(published=parse_iso_time("published_at"))
    )
    listing_reason = rules.first_reject_reason(
        bad_listing=rules.is_bad_listing(),
        missing_url=is_empty("url"),
        missing_time=is_empty("published_at"),
        bad_time=F.isnull("published"),
        too_old=settings.too_old(utc_date("published")),
    )
    page_reason = _page_reject_reason(settings)
    return rules.select_candidate_columns(
        with_latest_page(articles, article_pages, extract_page_content(article_pages)),
        F.coalesce(listing_reason, page_reason),
        F.col("payload"),
        (listing_reason.isNull() & page_reason.isNotNull()).alias("awaits_page"),
        id=rules.record_id(settings.api_source, F.col("id")),
        source=F.lit(settings.api_source),
        author=F.nullif("user.name", F.lit("")),
        article_url=F.col("url"),
        title=F.col("title"),
        short_description=F.col("description"),
        created_at_utc=F.col("published"),
        tags=F.coalesce("tag_list", F.array()),
        content=F.col("content"),
    )
