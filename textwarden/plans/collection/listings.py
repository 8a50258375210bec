"""Crawl analysis: unseen articles, failed requests, crossposts and pagination order."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.collectors import api, blog, forum
from textwarden.collectors.rules import DEFAULT_SETTINGS, CollectorSettings, record_id
from textwarden.operators.joins import lookup_join
from textwarden.operators.paths import MAX_EDGES_IN_TASK, hop_counts
from textwarden.scratch import materialise
from textwarden.sources.landing import LISTING_ORDER


def find_unseen_articles(
    api_pages: DataFrame,
    documents: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return listed articles missing from ``documents``, each with its latest URL."""
    articles = api.extract_listed_articles(api_pages).where(
        F.isnotnull("id") & (F.col("url") != "")
    )
    return (
        articles.withColumn("id", record_id(settings.api_source, F.col("id")))
        .groupBy("id")
        .agg(
            F.max_by("url", F.struct(*LISTING_ORDER)).alias("url"),
            F.min("fetched_at").alias("first_listed_at"),
            F.count("*").alias("listings"),
        )
        .join(documents, "id", "left_anti")
    )


def find_crossposts(
    forum_pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return posts listed in multiple channels, with the channel list and the earliest channel."""
    return (
        forum.posts(forum_pages)
        .where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.count("*").alias("listings"),
            F.min_by("channel", F.struct("fetched_at", "fetch_id")).alias(
                "first_channel"
            ),
            F.min("fetched_at").alias("first_listed_at"),
        )
        .where(F.size("channels") > 1)
        .withColumn("id", record_id(settings.forum_source, F.col("id")))
    )


def cursor_chains(
    forum_pages: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return each parseable page's ``depth`` in its crawl and whether the next page is missing.

    Cursors are modelled as nodes and pages as edges, so refetching a page adds no new node pairs.
    The depth is null for pages that are unreachable from a first page.
    """
    pages = materialise(
        forum.listings(forum_pages)
        .where(F.isnotnull("items"))
        .select(
            "fetch_id",
            F.col("crawl_id").alias("graph"),
            F.col("after_cursor").alias("origin"),
            F.col("next_cursor").alias("target"),
        )
    )
    edges = pages.where(F.isnotnull("target")).drop("fetch_id")
    cursor_hops = hop_counts(edges, max_edges_in_task).withColumnRenamed(
        "node", "origin"
    )
    fetch_counts = pages.groupBy("graph", F.col("origin").alias("target")).agg(
        F.count("*").alias("sent")
    )
    depth = F.when(F.isnull("origin"), 1).otherwise(F.col("hops") + 1)
    return lookup_join(
        lookup_join(pages, cursor_hops, ["graph", "origin"]),
        fetch_counts,
        ["graph", "target"],
    ).select(
        "fetch_id",
        F.col("graph").alias("crawl_id"),
        depth.cast("int").alias("depth"),
        (F.isnotnull("target") & F.isnull("sent")).alias("next_missing"),
    )


def find_failed_requests(
    api_pages: DataFrame,
    forum_pages: DataFrame,
    blog_pages: DataFrame,
    article_pages: DataFrame,
) -> DataFrame:
    """Return requests to retry because no attempt in their crawl got a usable response.

    ``target`` is the requested page number, cursor, date or URL. A truncated JSON listing or a
    notice served instead of an archive counts as a failure. A 404 does not, since there is
    nothing to fetch.
    """
    request_specs = {
        "api_listing": (api_pages, "page_num", api.parse_listing()),
        "forum_listing": (forum_pages, "after_cursor", forum.parsed_listing()["items"]),
        "blog_archive": (blog_pages, "for_date", blog.find_archive_tag()),
        "article": (article_pages, "url", F.col("html")),
    }
    status = F.col("status")
    attempts = (
        pages.select(
            F.lit(kind).alias("kind"),
            "crawl_id",
            F.col(target_col).cast("string").alias("target"),
            F.struct("fetched_at", "fetch_id", status).alias("attempt"),
            ((status == 404) | ((status == 200) & response.isNotNull())).alias(
                "answered"
            ),
        )
        for kind, (pages, target_col, response) in request_specs.items()
    )
    return (
        reduce(DataFrame.union, attempts)
        .groupBy("kind", "crawl_id", "target")
        .agg(
            F.count("*").alias("attempts"),
            F.max("attempt")["status"].alias("last_status"),
            F.max("attempt")["fetched_at"].alias("last_tried_at"),
            F.count_if("answered").alias("answers"),
        )
        .where(F.col("answers") == 0)
        .drop("answers")
    )
