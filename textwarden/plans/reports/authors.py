"""Reports on the authors of flagged documents. The data may be heavily skewed by author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.text import words
from textwarden.functions.times import MICROS_PER_HOUR
from textwarden.operators.matching import Matcher
from textwarden.operators.sequences import RangePartitionedWindow

AUTHOR_KEY = ("source", "author")


def threat_profiles(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return document counts, top category and active period per source and flagged author."""
    # Count each document once per category, plus once under a null category for the totals.
    categories = F.array_append(
        F.array_distinct("matches.category"), F.lit(None).cast("string")
    )
    is_flagged = F.size("matches") > 0
    flagged_at = F.when(is_flagged, F.col("created_at_utc"))
    category_stats = (
        matcher.annotate(documents.where(F.isnotnull("author")))
        .withColumn("category", F.explode(categories))
        .groupBy(*AUTHOR_KEY, "category")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(is_flagged).alias("flagged"),
            F.min(flagged_at).alias("first"),
            F.max(flagged_at).alias("last"),
        )
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("documents"), "category")
    )
    return (
        category_stats.groupBy(*AUTHOR_KEY)
        .agg(
            F.max("documents").alias("documents"),
            F.max("flagged").alias("flagged_documents"),
            (F.max("flagged") / F.max("documents")).alias("flagged_share"),
            F.min_by("category", category_sort_key).alias("top_category"),
            F.min("first").alias("first_flagged_at"),
            F.max("last").alias("last_flagged_at"),
        )
        .where(F.col("flagged_documents") > 0)
    )


def flagged_with_author(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return flagged documents with a non-null source, author and creation time."""
    return matcher.flagged(documents.dropna(subset=[*AUTHOR_KEY, "created_at_utc"]))


def repeat_offences(
    documents: DataFrame,
    matcher: Matcher,
    window_hours: int = 168,
    min_flagged: int = 3,
) -> DataFrame:
    """Return flagged documents whose author's rolling flagged count is at least ``min_flagged``.

    The count covers the trailing ``window_hours``. Each document emits three events: +1 at
    creation, 0 to read the count, and -1 at expiry. A running total over these events replaces a
    sliding window, which would take quadratic time in a single task for a high-volume author.
    """

    def make_event(ts: Column, delta: int) -> Column:
        # Sorting by ``turn`` (+1, 0, then -1) includes both window bounds and all timestamp ties.
        tiebreaker = F.lit(-delta).alias("turn")
        return F.struct(ts.alias("time"), tiebreaker, F.lit(delta).alias("delta"))

    ts = F.unix_micros("created_at_utc")
    event_array = F.array(
        make_event(ts, 1),
        make_event(ts, 0),
        make_event(ts + window_hours * MICROS_PER_HOUR, -1),
    )
    events = flagged_with_author(documents, matcher).select(
        "id", *AUTHOR_KEY, F.inline(event_array)
    )
    window = RangePartitionedWindow.of(events, AUTHOR_KEY, ["time", "turn", "id"])
    totals = window.with_running_total("flagged_in_week", F.col("delta")).rows
    return totals.where(
        (F.col("delta") == 0) & (F.col("flagged_in_week") >= min_flagged)
    ).select(
        "id",
        *AUTHOR_KEY,
        F.timestamp_micros("time").alias("created_at_utc"),
        "flagged_in_week"
    )


def find_duplicate_texts(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return document count, author count and time range for each duplicated flagged text.

    Texts are compared by their words, ignoring case, whitespace and punctuation. They are grouped
    by digest, and each task partially aggregates by text and author before the shuffle.
    """
    digest = F.sha2(F.array_join(words("content"), " "), 256)
    return (
        matcher.flagged(documents)
        .groupBy(digest.alias("text_digest"))
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("author").alias("authors"),
            F.min("created_at_utc").alias("first_seen"),
            F.max("created_at_utc").alias("last_seen"),
            F.min("id").alias("example_id"),
        )
        .where(F.col("documents") > 1)
    )
