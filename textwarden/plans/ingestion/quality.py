"""Pre-ingestion data quality checks for files and records, and per-run metrics."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from textwarden.collectors.rules import (
    DEFAULT_SETTINGS,
    ID_SEPARATOR,
    PLACEHOLDER_ITEM,
    CollectorSettings,
)
from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.text import is_empty
from textwarden.functions.times import parse_iso_time, utc_date
from textwarden.operators.cleaning import is_complete
from textwarden.operators.joins import lookup_join
from textwarden.schemas import DATE, INPUT_TABLES, LONG, STRINGS, struct
from textwarden.scratch import materialise
from textwarden.sources.chunk_files import parse_files
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_files(files: DataFrame, quarantine: KeyedTable) -> DataFrame:
    """Copy corrupt files to the quarantine table and return record counts for every file.

    Files are parsed once; after parsing, the body is retained only for corrupt files.
    """

    def size_or_zero(items: Column) -> Column:
        return F.zeroifnull(F.array_size(items)).cast(LONG)

    is_corrupt = F.isnull("records")
    usable_records = F.filter(
        "records", lambda x: x["id"].isNotNull() & x["content"].isNotNull()
    )
    audited = materialise(
        parse_files(files).select(
            "file_id",
            "file_name",
            "written_at",
            F.when(is_corrupt, F.col("body")).alias("body"),
            is_corrupt.alias("corrupt"),
            size_or_zero(F.col("records")).alias("record_count"),
            size_or_zero(usable_records).alias("usable_count"),
            size_or_zero(F.array_distinct(usable_records["id"])).alias("distinct_ids"),
        )
    )
    quarantined_count = quarantine.upsert(audited.where("corrupt"))
    log.info("%d corrupt files copied to %s", quarantined_count, quarantine.path)
    return audited.drop("written_at", "body")


def _record_checks(settings: CollectorSettings) -> dict[str, Column]:
    """Map each check name to its failure condition. Expects the parsed timestamp in ``created``."""
    document_id = F.col("id")
    source = F.col("source")
    created = F.col("created")
    prefix = F.concat(source, F.lit(ID_SEPARATOR))
    requires_min_length = source.isin(settings.api_source, settings.blog_source)
    return {
        "missing_id": document_id.isNull(),
        "missing_source": source.isNull(),
        "missing_content": F.isnull("content"),
        "missing_time": F.isnull("created_at_utc"),
        "missing_url": is_empty("article_url"),
        "bad_id": ~document_id.startswith(prefix) | (document_id == prefix),
        "placeholder_id": document_id.endswith(ID_SEPARATOR + PLACEHOLDER_ITEM),
        "short_content": (F.col("content") == "")
        | (requires_min_length & settings.too_short("content")),
        "bad_time": F.isnotnull("created_at_utc") & created.isNull(),
        "future_time": created > F.col("collected_at"),
    }


def failed_records_table(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table of invalid raw records: all columns plus ``failed_checks``."""
    schema = struct(INPUT_TABLES["raw_records"], failed_checks=STRINGS)
    return warehouse.table("quarantine/records", schema, ["record_id"])


def check_records(
    raw_records: DataFrame,
    quarantine: KeyedTable,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Copy records that fail any check to the quarantine table; return failure counts per check."""
    checks = _record_checks(settings)
    failed_checks = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in checks.items()))
    )
    failure_counts = Observation()
    quarantine.upsert(
        raw_records.select("*", evaluate_once(created=parse_iso_time("created_at_utc")))
        .select("*", evaluate_once(failed_checks=failed_checks))
        .where(F.size("failed_checks") > 0)
        .dropDuplicates(["record_id"])
        .observe(
            failure_counts,
            *(
                F.count_if(F.array_contains("failed_checks", name)).alias(name)
                for name in checks
            ),
        )
    )
    log.info("failed record checks: %s", failure_counts.get)
    return failure_counts.get


def find_id_collisions(raw_records: DataFrame, existing: DataFrame) -> DataFrame:
    """Find ids that map to multiple URLs, whose records would overwrite one another.

    Collisions are rare, so rows are filtered to the colliding ids before the distinct counts.
    """
    fields = ("id", "article_url", "author")
    combined = (
        raw_records.select(*fields, "record_id")
        .unionByName(existing.select(*fields), allowMissingColumns=True)
        .dropna(subset=["id", "article_url"])
    )
    urls = combined.select("id", "article_url").distinct()
    colliding_ids = (
        urls.groupBy("id").agg(F.count("*").alias("url_count")).where("url_count > 1")
    )
    existing_count = F.count_if(F.isnull("record_id"))
    return (
        lookup_join(combined, colliding_ids, ["id"], "inner")
        .groupBy("id", "url_count")
        .agg(
            (F.count_distinct("record_id") + existing_count).alias("record_count"),
            F.count_distinct("author").alias("author_count"),
            F.min("article_url").alias("example_url"),
            (existing_count > 0).alias("stored"),
        )
    )


def run_metrics(raw_records: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute row counts by outcome and the resulting table size for each daily run.

    Runs are not replayed: an id not in ``existing`` counts as an insert in its earliest run.
    """
    # Incomplete rows get a null id. Existing ids get a null date, which sorts before all runs.
    incoming = raw_records.select(
        F.when(is_complete(), F.col("id")).alias("id"),
        utc_date("collected_at").alias("run_date"),
    )
    combined = incoming.union(existing.select("id", F.lit(None).cast(DATE)))
    # After aggregation, both windows have at most one row per day in each partition.
    is_first = F.row_number().over(Window.partitionBy("id").orderBy("run_date")) == 1
    counts_by_run = (
        combined.groupBy("id", "run_date")
        .count()
        .withColumn("is_new", F.isnotnull("id") & is_first)
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("rows_read"),
            F.sum(F.when(F.isnull("id"), F.col("count")).otherwise(0)).alias(
                "incomplete"
            ),
            F.count("id").alias("ready"),
            F.count_if("is_new").alias("inserted"),
        )
    )
    return counts_by_run.select(
        "run_date",
        "rows_read",
        "incomplete",
        (F.col("rows_read") - F.col("incomplete") - F.col("ready")).alias("duplicates"),
        "ready",
        "inserted",
        (F.col("ready") - F.col("inserted")).alias("updated"),
        F.sum("inserted").over(Window.orderBy("run_date")).alias("table_rows"),
    ).where(F.isnotnull("run_date"))
