"""Settings and validation rules shared by all collectors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.times import utc_date
from textwarden.schemas import RECORD_FIELDS
from textwarden.sources.landing import LISTING_ORDER

ID_SEPARATOR = "__"
# Fallback for a missing item ID.
PLACEHOLDER_ITEM = "0"

# Outcome of a candidate that passes validation.
KEPT = "kept"
# Allowed reasons for rejecting a candidate.
REJECT_REASONS = (
    "bad_listing",
    "missing_id",
    "missing_title",
    "missing_url",
    "missing_summary",
    "missing_text",
    "missing_time",
    "bad_time",
    "too_old",
    "no_page",
    "no_author",
    "no_footer",
    "no_time",
    "no_body",
    "too_short",
)


@dataclass(frozen=True)
class CollectorSettings:
    """Filter thresholds and source names for the collectors.

    Items must fall within the lookback window, and articles must exceed ``min_length``. Source
    names are used as document ID prefixes, so they must be stable across runs.
    """

    lookback_days: int = 5
    min_length: int = 50
    api_source: str = "api_example"
    blog_source: str = "blog_example"
    forum_source: str = "forum_example"

    def too_old(self, item_date: Column) -> Column:
        """Check whether ``item_date`` is more than ``lookback_days`` before the UTC fetch date."""
        return F.datediff(utc_date("fetched_at"), item_date) > self.lookback_days

    def too_short(self, content: Column | str) -> Column:
        """Check whether ``content`` has at most ``min_length`` code points."""
        return F.length(content) <= self.min_length


DEFAULT_SETTINGS = CollectorSettings()


def filter_successful_fetches(pages: DataFrame) -> DataFrame:
    """Return the fetches with HTTP status 200."""
    return pages.where(F.col("status") == 200)


def record_id(source: str, source_item_id: Column) -> Column:
    """Build a document ID by prefixing the source's item ID with the source name."""
    item_id = F.coalesce(source_item_id.cast("string"), F.lit(PLACEHOLDER_ITEM))
    return F.concat(F.lit(source + ID_SEPARATOR), item_id)


def first_reject_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    if unknown := set(conditions) - set(REJECT_REASONS):
        raise ValueError(f"unknown reasons: {sorted(unknown)}")
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def outcome() -> Column:
    """Return a candidate's reject reason, or ``KEPT`` if it passed validation."""
    return F.coalesce("reason", F.lit(KEPT))


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with a 1-based ``item_position``.

    A malformed listing (null ``items``) yields a single row at position 0.
    """
    passthrough_columns = [name for name in listings.columns if name != "items"]
    non_empty_listings = listings.where(F.col("items").isNull() | (F.size("items") > 0))
    return non_empty_listings.select(
        *passthrough_columns, F.posexplode_outer("items").alias("index", "item")
    ).select(
        *passthrough_columns,
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("item_position"),
        "item",
    )


def is_bad_listing() -> Column:
    """Check whether a row from ``explode_listings`` represents a malformed listing."""
    return F.col("item_position") == 0


def json_payload() -> Column:
    """Return an item's raw JSON from ``originals``, or the ``body`` of a malformed listing."""
    raw_item = F.get("originals", F.col("item_position") - 1)
    return F.when(is_bad_listing(), F.col("body")).otherwise(raw_item).alias("payload")


def select_candidate_columns(
    items: DataFrame, reason: Column, *extra_columns: Column, **fields: Column
) -> DataFrame:
    """Project listed items to the candidate schema shared by all collectors."""
    record_columns = (fields[name].alias(name) for name in RECORD_FIELDS)
    return items.select(
        *LISTING_ORDER, *record_columns, reason.alias("reason"), *extra_columns
    )
