"""Locate keyword occurrences and their context to help analysts review matches."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.text import has_whole_word
from textwarden.operators.matching import Matcher
from textwarden.schemas import MATCH_FIELDS

# Code points of context on either side of an occurrence.
SNIPPET_MARGIN = 40


def whole_word_matches(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """For each document and matched keyword, flag whether any occurrence is a whole word."""
    return (
        matcher.with_keywords(documents)
        .where(F.size("keywords") > 0)
        .select("id", "keywords", evaluate_once(lowered=F.lower("content")))
        .select("id", "lowered", F.explode("keywords").alias("keyword"))
        .select(
            "id",
            "keyword",
            has_whole_word("lowered", F.lower("keyword")).alias("whole_word"),
        )
    )


def _contains_keyword(needle: Column, text: Column | str) -> Column:
    return F.coalesce(F.contains(text, needle), F.lit(False))


def field_matches(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """For each document and matched lexicon entry, flag which text fields contain the entry.

    A single search over the concatenated fields finds candidates. Each is then verified per
    field, which also discards matches that span a field boundary.
    """
    combined_text = F.concat_ws("\n", "title", "short_description", "tags", "content")
    lowercase_fields = evaluate_once(
        title=F.lower("title"),
        description=F.lower("short_description"),
        tags=F.transform(F.coalesce("tags", F.array()), lambda tag: F.lower(tag)),
        content=F.lower("content"),
    )
    has_keyword = partial(_contains_keyword, F.lower("keyword"))
    field_flags = {
        "in_title": has_keyword("title"),
        "in_description": has_keyword("description"),
        "in_tags": F.exists("tags", has_keyword),
        "in_content": has_keyword("content"),
    }
    return (
        matcher.annotate(documents, combined_text)
        .where(F.size("matches") > 0)
        .select("id", "matches", lowercase_fields)
        .select("*", F.inline("matches"))
        .select("id", *MATCH_FIELDS, evaluate_once(**field_flags))
        .where(F.greatest(*field_flags))
    )


def extract_snippets(
    documents: DataFrame, matcher: Matcher, margin: int = SNIPPET_MARGIN
) -> DataFrame:
    """Return every keyword occurrence with its number, position and surrounding text.

    Occurrences of one keyword don't overlap. Spark's string functions count code points from the
    start of a text on every call, which is quadratic for a long text with many occurrences, so
    this step runs in Python, on the flagged documents only.
    """
    fields = {
        "keyword": pa.string(),
        "occurrence": pa.int32(),
        "start_position": pa.int32(),
        "snippet": pa.string(),
    }

    @F.arrow_udf(
        "array<struct<keyword:string,occurrence:int,start_position:int,snippet:string>>"
    )
    def find_occurrences(batch: pa.Array) -> pa.Array:
        def iter_occurrences(
            content: str,
            content_lower: str,
            keywords: list[str],
            keywords_lower: list[str],
        ):
            for keyword, keyword_lower in zip(keywords, keywords_lower):
                end = 0
                for number, preceding_text in enumerate(
                    content_lower.split(keyword_lower)[:-1], start=1
                ):
                    start = end + len(preceding_text)
                    end = start + len(keyword_lower)
                    yield keyword, number, start + 1, content[
                        max(start - margin, 0) : end + margin
                    ]

        rows = map(iter_occurrences, *(field.to_pylist() for field in batch.flatten()))
        return pa.array([list(row) for row in rows], pa.list_(pa.struct(fields)))

    flagged = matcher.with_keywords(documents).where(F.size("keywords") > 0)
    content = F.make_valid_utf8("content")
    keywords_lower = F.transform("keywords", lambda x: F.lower(x))
    udf_input = F.struct(content, F.lower(content), "keywords", keywords_lower)
    return flagged.select("id", F.inline(find_occurrences(udf_input)))
