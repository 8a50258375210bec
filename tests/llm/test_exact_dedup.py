"""Tests for exact deduplication. Inline test texts are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_matches_documents_sql,
    create_corpus,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import exact_dedup, queries
from textwarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from textwarden.llm.statements import EXACT_DUPLICATES_SQL

LONG_TEXT = "word " * 300_000


def brute_force_dedup(texts: list, select_canonical_id) -> list[tuple]:
    normalized = [(text or "").encode().lower() for text in texts]
    groups = [
        [doc_id for doc_id, other in enumerate(normalized) if other == text]
        for text in normalized
    ]
    return [
        (
            doc_id,
            select_canonical_id(group),
            len(group),
            doc_id == select_canonical_id(group),
            sha256(normalized[doc_id]).hexdigest(),
        )
        for doc_id, group in enumerate(groups)
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_matches_documents_sql(
        queries.exact_dedup(spark, sample), EXACT_DUPLICATES_SQL, sample
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_partitions_and_batches(
    spark, like_a_cluster, settings, keep, choose
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    edge_cases = [
        None,
        "",
        " ",
        "É",
        "é",
        "a b",
        "a  b",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "A",
    ]
    texts = [*["Hot", "hOT"] * 100, *edge_cases, *(f"text {i % 60}" for i in range(90))]
    assert_same_rows(
        find_exact_duplicates(create_corpus(spark, texts), keep),
        brute_force_dedup(texts, choose),
    )


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda _: F.lit(0))
    texts = ["header " * 20 + str(i % 9) for i in range(200)]
    assert_same_rows(
        find_exact_duplicates(create_corpus(spark, texts)),
        brute_force_dedup(texts, min),
    )


def test_hot_key_is_spread_across_range_partitions(spark, like_a_cluster):
    sorted_df = exact_dedup._sort_by_content(
        create_corpus(spark, ["hot"] * 800), "smallest", exact_dedup.fold_ascii_case
    )
    assert (
        max(
            row[1]
            for row in sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 200
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    base_df = create_corpus_with_ids(
        spark, [(None, "a"), (2, "a"), (2, "a"), (3, "A"), (None, "b")]
    )
    docs_df = with_conflicting_columns(base_df, "content", "run", "kept", "position")
    result_df = find_exact_duplicates(docs_df).drop("text_sha256")
    duplicate_rows = [(None, 2, 4, False), (2, 2, 4, False), (3, 2, 4, False)]
    assert_same_rows(
        result_df, [(2, 2, 4, True), (None, None, 1, True), *duplicate_rows]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(None, "a"), (2, "a"), (None, "b")]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_corpus(spark, [])).isEmpty()
