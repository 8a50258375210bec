"""Triage reports: analyst review priorities and threat detection latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textwarden.functions.times import MICROS_PER_SECOND, micros_between
from textwarden.operators.cleaning import DELIVERY_ORDER, clean_records
from textwarden.operators.dedupe import first_per_key
from textwarden.operators.matching import Matcher
from textwarden.operators.percentiles import exact_percentiles
from textwarden.plans.reports.daily import event_date
from textwarden.schemas import SEVERITIES

QUEUE_LENGTH = 20


def severity_rank(severity: Column) -> Column:
    """Map a severity to a rank from 1 (low) to 4 (critical), or 0 for any other value."""
    rank = F.array_position(F.lit(list(SEVERITIES)), severity)
    return F.coalesce(rank, F.lit(0)).cast("int")


def most_severe_documents(
    documents: DataFrame, matcher: Matcher, limit_per_day: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top documents per day, ranked by highest severity, keyword count, then id.

    Spark applies the rank limit in each task before the shuffle, so busy days don't cause skew.
    """
    flagged_df = (
        matcher.annotate(documents.where(F.isnotnull("created_at_utc")))
        .where(F.size("matches") > 0)
        .select(
            event_date(),
            "id",
            "source",
            "title",
            F.array_max(F.transform("matches.severity", severity_rank)).alias(
                "top_severity"
            ),
            F.sort_array(F.array_distinct("matches.keyword")).alias("keywords"),
        )
    )
    priority_window = Window.partitionBy("event_date").orderBy(
        F.desc("top_severity"), F.size("keywords").desc(), "id"
    )
    ranked_df = flagged_df.withColumn("place", F.row_number().over(priority_window))
    top_df = ranked_df.where(F.col("place") <= limit_per_day)
    return top_df.select("event_date", "place", *flagged_df.columns[1:])


def match_cube(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Count matches, documents and authors over a cube of source, category and severity.

    ``level`` is the grouping id: it adds 4 if source is rolled up, 2 for category and 1 for
    severity. Each document is counted by its first match in a group, so ids are never shuffled
    and the cube expands rows that are pre-aggregated per author.
    """
    group_key_columns = {
        "by_both": F.transform(
            "matches", lambda match: F.struct(match["category"], match["severity"])
        ),
        "by_category": F.transform(
            "matches", lambda match: F.struct(match["category"])
        ),
        "by_severity": F.transform(
            "matches", lambda match: F.struct(match["severity"])
        ),
        "by_neither": F.transform("matches", lambda match: F.lit(0)),
    }
    index = F.col("index")
    per_author_df = (
        matcher.annotate(documents)
        .withColumns(group_key_columns)
        .select("*", F.posexplode("matches").alias("index", "match"))
        .groupBy("source", "match.category", "match.severity", "author")
        .agg(
            F.count("*").alias("matches"),
            *(
                F.count_if(
                    F.array_position(name, F.get(name, index)) == index + 1
                ).alias(name)
                for name in group_key_columns
            ),
        )
    )
    level = F.grouping_id().cast("int")
    cube_df = per_author_df.cube("source", "category", "severity").agg(
        level.alias("level"),
        F.sum("matches").alias("matches"),
        F.get(F.array(*map(F.sum, group_key_columns)), level.bitwiseAND(3)).alias(
            "documents"
        ),
        F.count_distinct("author").alias("authors"),
    )
    return cube_df.select(
        "level", "source", "category", "severity", "matches", "documents", "authors"
    )


def detection_delays(raw_records: DataFrame, matcher: Matcher) -> DataFrame:
    """Summarise, per source, the seconds from publication to a document's first flagged delivery."""
    delay_seconds = micros_between("created_at_utc", "collected_at") / MICROS_PER_SECOND
    flagged_df = matcher.flagged(clean_records(raw_records)).select(
        "id", *DELIVERY_ORDER, "source", delay_seconds.alias("seconds")
    )
    delays_df = first_per_key(flagged_df, ["id"], DELIVERY_ORDER)
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    summary_df = exact_percentiles(delays_df, ["source"], "seconds", percentiles)
    return summary_df.withColumnRenamed("count", "documents")
