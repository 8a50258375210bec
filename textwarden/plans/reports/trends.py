"""Daily and weekly threat trends.

Each report first aggregates to one row per period (day or week) and category or keyword, so window
partitions are bounded by the date range and the lexicon size.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from textwarden.functions.times import utc_week_start
from textwarden.operators.matching import Matcher
from textwarden.plans.reports.daily import event_date

_DAYS_PER_WEEK = 7
# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def _category_days(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return one row per document and matched category, skipping documents with no timestamp."""
    annotated = matcher.annotate(documents.where(F.isnotnull("created_at_utc")))
    category = F.explode(F.array_distinct("matches.category")).alias("category")
    return annotated.select(category, event_date(), "author")


def _day_range_window(
    partition_col: str, date_col: str, start: int, end: int
) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def detect_spikes(
    documents: DataFrame, matcher: Matcher, factor: int = 3, min_documents: int = 5
) -> DataFrame:
    """Flag spikes in each category's daily document count against the prior seven-day mean."""
    daily_counts = (
        _category_days(documents, matcher)
        .groupBy("category", "event_date")
        .agg(F.count("*").alias("documents"))
    )
    count = F.col("documents")
    prev_week_window = _day_range_window("category", "event_date", -_DAYS_PER_WEEK, -1)
    prev_week_total = F.zeroifnull(F.sum(count).over(prev_week_window))
    is_spike = (count >= min_documents) & (
        count * _DAYS_PER_WEEK > prev_week_total * factor
    )
    return daily_counts.withColumns(
        {"baseline": prev_week_total / _DAYS_PER_WEEK, "is_spike": is_spike}
    )


def rolling_authors(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Estimate distinct authors per category, daily and over a rolling seven-day window.

    Builds one HyperLogLog sketch per category and day and unions them for the rolling estimate,
    which avoids shuffling author values.
    """
    # Hash the author first: sketches ignore empty strings, which are valid author values.
    daily_sketches = (
        _category_days(documents.where(F.isnotnull("author")), matcher)
        .groupBy("category", "event_date")
        .agg(F.hll_sketch_agg(F.xxhash64("author"), _SKETCH_BITS).alias("authors"))
    )
    daily_estimate = F.when(F.col("later") == 0, F.hll_sketch_estimate("authors"))
    return (
        daily_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy("category", F.date_add("event_date", "later").alias("event_date"))
        .agg(
            F.max(daily_estimate).alias("authors_day"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_week"),
        )
        .where(F.isnotnull("authors_day"))
    )


def rising_keywords(
    documents: DataFrame, matcher: Matcher, top_n: int = 10
) -> DataFrame:
    """Return each week's ``top_n`` keywords by week-over-week increase in document count."""
    weekly_counts = (
        matcher.with_keywords(documents.where(F.isnotnull("created_at_utc")))
        .withColumn("keyword", F.explode("keywords"))
        .groupBy(utc_week_start("created_at_utc").alias("week_start"), "keyword")
        .agg(F.count("*").alias("documents"))
    )
    prev_week_window = _day_range_window(
        "keyword", "week_start", -_DAYS_PER_WEEK, -_DAYS_PER_WEEK
    )
    increase = F.col("documents") - F.col("previous_documents")
    rank_window = Window.partitionBy("week_start").orderBy(increase.desc(), "keyword")
    return (
        weekly_counts.withColumn(
            "previous_documents",
            F.zeroifnull(F.sum("documents").over(prev_week_window)),
        )
        .where(increase > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("week_start", "place", "keyword", "documents", "previous_documents")
    )
