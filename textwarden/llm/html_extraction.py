"""Article extraction from web pages, using per-host voting on content paths.

Pages from the same host share a few templates. Each page scores its containers and votes for the
path of the best one. Spark aggregates the votes per host, and every page is then extracted at the
top-ranked paths. This finds a short article even if a long notice or thread on the same page scores
higher.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textwarden.llm.corpus import stored
from textwarden.llm.page_outline import Outline
from textwarden.llm.tasks import chunked_udf, shuffle_partitions

_PATHS_PER_HOST = 4
_MIN_VOTES = 2
_MIN_TOP_VOTE_RATIO = 0.1
# Per-row overhead in a broadcast table, excluding string data.
_ROW_BYTES = 100


def _extract_host(url: str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]{1,253})", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _compute_path_votes(pages: pa.Array) -> pa.Array:
    def compute_vote(html: str | None) -> tuple[str | None, int]:
        outline = Outline(html or "")
        path = outline.best_path()
        return path, xxhash.xxh3_64_intdigest(outline.text_at([path]).encode()) >> 1

    vote_type = pa.struct({"path": pa.string(), "text_hash": pa.int64()})
    return pa.array(map(compute_vote, pages.to_pylist()), vote_type)


def _extract_article_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    def extract_text(html: str | None, host_paths: list[str] | None) -> str:
        outline = Outline(html or "")
        return outline.text_at([*(host_paths or []), outline.best_path()])

    return pa.array(
        map(extract_text, pages.to_pylist(), paths.to_pylist()), pa.string()
    )


def select_content_paths(pages: DataFrame) -> DataFrame:
    """Return the top ``paths`` per ``host`` by descending vote count, breaking ties by path name.

    Pages with the same text at a path count as one vote, so neither boilerplate nor a repeatedly
    crawled page can dominate. Hosts with no path that has at least two votes are omitted.
    """
    vote = chunked_udf(_compute_path_votes, "path string, text_hash long")("html")
    page_votes = pages.select(_extract_host("url").alias("host"), vote.alias("ballot"))
    # Filtering on the UDF result directly would make Spark evaluate the UDF twice.
    valid_text_hash = F.when(
        F.col("ballot.path").isNotNull(), F.col("ballot.text_hash")
    )
    vote_counts = page_votes.groupBy("host", F.col("ballot.path").alias("path")).agg(
        F.count_distinct(valid_text_hash).alias("votes")
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    top_paths = (
        vote_counts.where(F.col("host").isNotNull() & (F.col("votes") >= _MIN_VOTES))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= _PATHS_PER_HOST)
    )
    ranked = F.sort_array(F.collect_list(F.struct("place", "votes", "path")))
    selected = F.filter(
        ranked,
        lambda candidate: candidate.votes >= _MIN_TOP_VOTE_RATIO * ranked[0].votes,
    )
    return top_paths.groupBy("host").agg(selected["path"].alias("paths"))


def _join_content_paths(
    pages: DataFrame, content_paths: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join pages to their host's paths: a broadcast join if small enough, else a salted join."""
    row_bytes = F.octet_length(F.concat_ws("", "host", "paths")) + _ROW_BYTES
    if (content_paths.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return pages.join(F.broadcast(content_paths), "host", "left")
    num_salts = shuffle_partitions(pages.sparkSession)
    salted_pages = pages.withColumn(
        "salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(num_salts))
    )
    salted_paths = (
        salted_pages.select("host", "salt").distinct().join(content_paths, "host")
    )
    return salted_pages.join(salted_paths, ["host", "salt"], "left")


def extract_articles(
    pages: DataFrame, max_broadcast_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

    The text consists of the article's blocks in document order, joined by single spaces, with
    character references decoded and menus, notices, adverts, forms, comments and code removed. The
    ``html`` is never truncated. If it is null or contains no article, the text is empty. A page
    with no host, or matching none of its host's paths, falls back to its own highest-scoring
    container (the first one on a tie). Duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    pages = pages.select("page_id", "url", "html")
    content_paths = stored(select_content_paths(pages))
    pages_with_paths = _join_content_paths(
        pages.withColumn("host", _extract_host("url")),
        content_paths,
        max_broadcast_bytes,
    )
    text = chunked_udf(_extract_article_texts, "string")("html", "paths").alias("text")
    articles = pages_with_paths.select("page_id", "url", text)
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))
