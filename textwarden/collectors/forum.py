"""Forum collector: parses cursor-paginated JSON listings that contain full posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from textwarden.collectors import rules
from textwarden.collectors.rules import DEFAULT_SETTINGS, CollectorSettings
from textwarden.functions.evaluation import bind, evaluate_once
from textwarden.functions.payloads import parse_json
from textwarden.functions.text import is_empty
from textwarden.functions.times import from_epoch_seconds, utc_date
from textwarden.schemas import DOUBLE, STRING, struct

# Attributes expected on every listed post.
EXPECTED_ATTRIBUTES = ("created_utc", "author", "title", "id", "permalink")

_POST_SCHEMA = struct(
    id=STRING,
    author=STRING,
    title=STRING,
    permalink=STRING,
    selftext=STRING,
    created_utc=DOUBLE,
)


def _build_listing_schema(post_schema: DataType) -> DataType:
    return struct(
        data=struct(after=STRING, children=ArrayType(struct(data=post_schema)))
    )


def parsed_listing(post_schema: DataType = _POST_SCHEMA) -> Column:
    """Parse a listing's ``body`` into a struct of ``items`` and ``next_cursor``.

    ``items`` is null if the listing is malformed. A child without a post becomes a null item.
    """
    return bind(
        parse_json("body", _build_listing_schema(post_schema))["data"],
        lambda data: F.struct(
            data["children"]["data"].alias("items"),
            F.when(data["after"] != "", data["after"]).alias("next_cursor"),
        ),
    )


def listings(forum_pages: DataFrame) -> DataFrame:
    """Return successful fetches with ``body`` replaced by ``items`` and ``next_cursor``."""
    parsed_pages = rules.filter_successful_fetches(forum_pages).select(
        "*", evaluate_once(listing=parsed_listing())
    )
    return parsed_pages.select("*", "listing.*").drop("body", "listing")


def _explode_posts(forum_pages: DataFrame) -> DataFrame:
    page_columns = "fetch_id", "fetched_at", "channel"
    raw_posts = F.from_json("body", _build_listing_schema(STRING))["data"]["children"][
        "data"
    ]
    parsed_pages = rules.filter_successful_fetches(forum_pages).select(
        *page_columns,
        "body",
        raw_posts.alias("originals"),
        evaluate_once(items=parsed_listing()["items"])
    )
    items = rules.explode_listings(parsed_pages).where(
        rules.is_bad_listing() | F.isnotnull("item")
    )
    return items.select(*page_columns, "item_position", "item.*", rules.json_payload())


def posts(forum_pages: DataFrame) -> DataFrame:
    """Return one row per listed post, with its raw fields, fetch ID, fetch time and channel."""
    return _explode_posts(forum_pages).where(~rules.is_bad_listing())


def candidates(
    forum_pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one candidate row per post or malformed listing, with ``channel`` and ``post_id``.

    Posts must have non-empty text, but the minimum length does not apply.
    """
    epoch_seconds = F.col("created_utc")
    created_at = from_epoch_seconds(epoch_seconds)
    reason = rules.first_reject_reason(
        bad_listing=rules.is_bad_listing(),
        missing_text=is_empty("selftext"),
        missing_time=F.zeroifnull(epoch_seconds) == 0,
        too_old=F.coalesce(settings.too_old(utc_date(created_at)), epoch_seconds < 0),
        bad_time=created_at.isNull(),
    )
    return rules.select_candidate_columns(
        _explode_posts(forum_pages),
        reason,
        F.col("payload"),
        F.lit(False).alias("awaits_page"),
        F.col("channel"),
        F.col("id").alias("post_id"),
        id=rules.record_id(settings.forum_source, F.col("id")),
        source=F.lit(settings.forum_source),
        author=F.nullif("author", F.lit("")),
        article_url=F.col("permalink"),
        title=F.col("title"),
        short_description=F.lit(None).cast(STRING),
        created_at_utc=created_at,
        tags=F.array("channel"),
        content=F.col("selftext"),
    )
