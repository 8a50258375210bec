"""Tests for the Jaccard join against an all-pairs comparison. Inline test texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    create_corpus,
    prose,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import queries
from textwarden.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    build_shingle_join,
)
from textwarden.llm.set_join import (
    SetSimilarityJoin,
    intersection_size,
    intersection_upper_bound,
)
from textwarden.llm.statements import SHINGLE_COMPONENTS_SQL

SETS = st.sets(st.integers(0, 90), min_size=1)


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def assert_matches_brute_force(
    spark, texts: list, shingle_size: int = 5, percent: int = 80
) -> None:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in enumerate(texts)
    }
    component_ids = corpora.components(shingle_sets, percent)
    result_df = find_near_duplicates(
        create_corpus(spark, texts), shingle_size, percent / 100
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [prose(i, 12 + 25 * i) for i in range(4)]
    for _ in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = rng.choices(
                texts[0], k=rng.randint(1, 3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def test_query_matches_reference_sql(spark, sample):
    result_df = queries.jaccard_join(spark, sample)
    corpora.assert_matches_documents_sql(result_df, SHINGLE_COMPONENTS_SQL, sample)


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 90)])
def test_connected_components_match_brute_force(spark, like_a_cluster, size, percent):
    assert_matches_brute_force(spark, generate_near_duplicates(size), size, percent)


@pytest.mark.parametrize("percent", [50, 80])
def test_emits_each_similar_pair_of_distinct_sets_once(spark, percent):
    texts = generate_near_duplicates(percent)
    first_id_by_set = {}
    for doc_id, text in enumerate(texts):
        first_id_by_set.setdefault(shingles(text, 5), doc_id)
    join = build_shingle_join(create_corpus(spark, texts), threshold=percent / 100)
    distinct_sets = {
        doc_id: shingle_set for shingle_set, doc_id in first_id_by_set.items()
    }
    assert_same_rows(join.links(), corpora.find_similar_pairs(distinct_sets, percent))
    canonical_id_pairs = [
        (doc_id, first_id_by_set[shingles(text, 5)])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        join.copies,
        [pair for pair in canonical_id_pairs if pair[0] not in distinct_sets],
    )


def test_handles_threshold_boundary_and_short_empty_and_long_texts(spark):
    words = prose(1, 104)
    long_words = prose(2, 200_000)
    threshold_cases = [words, words[:84], words[21:]]
    suffix_variants = [
        long_words,
        long_words[:170_000],
        long_words[:170_000] + prose(3, 60_000),
    ]
    short_texts = [
        "A b",
        "a\n B",
        "a b c",
        "É",
        "é",
        None,
        None,
        "",
        " ",
        "x " * 5,
        "x " * 50,
    ]
    assert_matches_brute_force(
        spark, [*map(" ".join, threshold_cases + suffix_variants), *short_texts]
    )


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate rows passed to each verification call."""

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    candidate_counts = []
    original_verify = SetSimilarityJoin._verified
    monkeypatch.setattr(SetSimilarityJoin, "_verified", count_and_verify)
    return candidate_counts


def replace_words(words: list[str], replacement: int, *positions: int) -> str:
    return " ".join(
        str(replacement) if pos in positions else word for pos, word in enumerate(words)
    )


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, meetings):
    texts = [replace_words(prose(0, 100), i, i % 100) for i in range(2_000)]
    result_df = find_near_duplicates(create_corpus(spark, texts + texts[:1] * 1_000))
    assert_same_rows(result_df.select("component_id").distinct(), [(0,)])
    assert sum(meetings) < 25 * len(texts)


def test_group_just_below_threshold_avoids_all_pairs_verification(spark, meetings):
    offsets = range(0, 70, 5)
    edit_positions = [
        (10 + i, 80 + j, 150 + (i + j) % 70) for i in offsets for j in offsets
    ]
    texts = [
        replace_words(prose(0, 224), i, *positions)
        for i, positions in enumerate(edit_positions)
    ]
    assert_matches_brute_force(spark, texts, percent=81)
    assert meetings[0] > 0 and meetings[1] < 25 * len(texts)


@settings(deadline=None, database=None)
@given(SETS, SETS)
def test_suffix_filter_never_underestimates_intersection(left, right):
    sorted_arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        intersection_upper_bound(*sorted_arrays)
        >= intersection_size(*sorted_arrays)
        == len(left & right)
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    base_df = create_corpus_with_ids(
        spark, [(None, "a"), (-(2**62), "a"), (3, "a"), (3, "a"), (4, None), (4, "b")]
    )
    docs_df = with_conflicting_columns(
        base_df, "size", "component_id", "token", "count", "row"
    )
    min_id = -(2**62)
    assert_same_rows(
        find_near_duplicates(docs_df), [(min_id, 1, min_id), (3, 1, min_id), (4, 1, 4)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(None, "a"), (min_id, "a"), (4, "b")]
    )


def test_handles_arbitrarily_large_id_gaps(spark):
    id_pairs = [(0, 255), (1, 257), (-9, 2**16), (5, 2**32 + 5), (-(2**63), 2**63 - 1)]
    rows = [
        (doc_id, f"shared by {low}") for low, high in id_pairs for doc_id in (low, high)
    ]
    partitioned_df = create_corpus_with_ids(spark, rows).repartitionByRange(
        len(id_pairs), "text"
    )
    expected = [(doc_id, 1, low) for low, high in id_pairs for doc_id in (low, high)]
    assert_same_rows(find_near_duplicates(partitioned_df), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_corpus(spark, [])).isEmpty()
