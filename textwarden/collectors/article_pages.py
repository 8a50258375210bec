"""Helpers for joining listed articles to their fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions import html
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import lookup_join

_PAGE_JOIN_KEYS = ("crawl_id", "url")


def markup_if_contains(id_or_class: str) -> Column:
    """Return the markup of ``html`` if it contains ``id_or_class`` as a substring, else null.

    Pages from all sources share one table, so this check avoids parsing other sources' pages.
    """
    return F.when(F.col("html").contains(id_or_class), html.mark_tags("html"))


def with_latest_page(
    items: DataFrame, article_pages: DataFrame, page_fields: DataFrame
) -> DataFrame:
    """Left join each item to the ``page_fields`` of its URL's latest fetch in the same crawl.

    The latest fetch is selected without reading the HTML, so the extracted text is shuffled once
    and the HTML is never shuffled. The added columns are null if the item's URL was not fetched.
    """
    fetches = article_pages.select(
        *_PAGE_JOIN_KEYS, "fetched_at", F.col("fetch_id").alias("page_id")
    )
    latest_fetches = last_per_key(
        fetches, _PAGE_JOIN_KEYS, ["fetched_at", "page_id"]
    ).drop("fetched_at")
    # Force a sort-merge join: pages compress so well that Spark may broadcast them based on file size.
    pages = page_fields.withColumnRenamed("fetch_id", "page_id").hint("merge")
    return lookup_join(items, latest_fetches, _PAGE_JOIN_KEYS).join(
        pages, "page_id", "left"
    )
