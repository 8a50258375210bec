"""Data profiles of collected records, used to tune the collectors and detect collection issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from textwarden.operators.cleaning import clean_records
from textwarden.operators.heavy_hitters import heavy_hitters
from textwarden.operators.matching import Matcher

LOOKBACKS = tuple(range(8))
MIN_LENGTHS = (0, 25, 50, 100, 200, 500)
PERCENTS = (5, 50, 95, 99)


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def yield_by_lookback(
    raw_records: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Count kept and dropped deliveries, and kept documents, per source and lookback in days.

    Deliveries are pre-aggregated by age, so each additional lookback adds negligible cost.
    """
    age = F.datediff(utc_date("collected_at"), utc_date("created_at_utc"))
    # Clamping out-of-range ages preserves the result and limits the window to a few rows per id.
    clamped_age = F.least(
        F.greatest("age", F.lit(min(lookbacks))), F.lit(max(lookbacks) + 1)
    )
    is_min_age = F.col("age") == F.min("age").over(Window.partitionBy("source", "id"))
    counts_by_age = (
        clean_records(raw_records)
        .select("source", "id", "record_id", evaluate_once(age=age))
        .where(F.isnotnull("age"))
        .groupBy("source", "id", clamped_age.alias("age"))
        .agg(F.count_distinct("record_id").alias("deliveries"))
        .withColumn("is_youngest", is_min_age)
        .groupBy("source", "age")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_if("is_youngest").alias("ids"),
        )
    )
    within_lookback = F.col("age") <= F.col("lookback_days")
    return (
        counts_by_age.withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .groupBy("source", "lookback_days")
        .agg(
            _sum_if(within_lookback, "deliveries").alias("kept"),
            _sum_if(~within_lookback, "deliveries").alias("dropped"),
            _sum_if(within_lookback, "ids").alias("documents"),
        )
    )


def yield_by_min_length(
    documents: DataFrame, matcher: Matcher, min_lengths: Sequence[int] = MIN_LENGTHS
) -> DataFrame:
    """Count kept and dropped documents, total and flagged, per source and minimum length."""
    capped_length = F.least(F.length("content"), F.lit(max(min_lengths) + 1))
    counts_by_length = (
        matcher.flag(documents)
        .groupBy("source", capped_length.alias("length"))
        .agg(F.count("*").alias("documents"), F.count_if("flagged").alias("flagged"))
    )
    exceeds_min_length = F.col("length") > F.col("min_length")
    return (
        counts_by_length.withColumn("min_length", F.explode(F.lit(list(min_lengths))))
        .groupBy("source", "min_length")
        .agg(
            _sum_if(exceeds_min_length, "documents").alias("kept"),
            _sum_if(~exceeds_min_length, "documents").alias("dropped"),
            _sum_if(exceeds_min_length, "flagged").alias("flagged_kept"),
            _sum_if(~exceeds_min_length, "flagged").alias("flagged_dropped"),
        )
    )


def find_inactivity_gaps(documents: DataFrame, hours: int = 24) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive documents of each source.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's min and max
    timestamps matter. The window processes one row per bucket, regardless of document volume.
    """
    threshold_micros = hours * MICROS_PER_HOUR
    time_buckets = (
        documents.dropna(subset=["source", "created_at_utc"])
        .groupBy(
            "source",
            F.floor(F.unix_seconds("created_at_utc") / (hours * 3600)).alias("slot"),
        )
        .agg(
            F.min("created_at_utc").alias("gap_end"),
            F.max("created_at_utc").alias("last"),
        )
    )
    gap_start = F.lag("last").over(Window.partitionBy("source").orderBy("slot"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        time_buckets.select("source", gap_start.alias("gap_start"), "gap_end")
        .where(gap_micros > threshold_micros)
        .withColumn("gap_hours", gap_micros / MICROS_PER_HOUR)
    )


def length_quantiles(
    raw_records: DataFrame,
    percents: Sequence[int] = PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate content length percentiles per source and run using a mergeable sketch."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        raw_records.where(F.isnotnull("content"))
        .groupBy("source", utc_date("collected_at").alias("run_date"))
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx(
                F.length("content"), fractions, round(1 / rank_error)
            ).alias("at"),
        )
    )
    return quantiles.select("*", F.posexplode("at").alias("index", "length")).select(
        "source",
        "run_date",
        F.get(F.lit(list(percents)), F.col("index")).alias("percent"),
        "record_count",
        F.col("length").cast("long").alias("content_length"),
    )


def find_hot_keys(
    raw_records: DataFrame, share: float = 0.003, error: float = 0.0005
) -> DataFrame:
    """Find the authors, ids and tags that occur in approximately ``share`` of the rows or more.

    The error of each estimate is bounded by ``error`` times the row count.
    """
    key_columns = {
        "author": F.array("author"),
        "id": F.array("id"),
        "tag": F.array_distinct("tags"),
    }
    return heavy_hitters(raw_records, key_columns, share, error)
