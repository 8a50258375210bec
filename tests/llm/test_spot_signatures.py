"""Tests for spot signatures against a naive reference implementation. All texts are synthetic."""

import random
import re
import string
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    components,
    create_corpus,
    prose,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatureExtractor,
    fingerprint,
    length_partitions,
    likeness,
    match_fingerprints,
)


def signatures(
    text: str | None, chain: int = 3, distance: int = 1, gap: int = 16
) -> set[tuple]:
    words = re.sub(
        f"[{re.escape(string.punctuation)}]", " ", (text or "").lower()
    ).split()
    stopword_positions = [pos for pos, word in enumerate(words) if word in COMMON_WORDS]
    content_spans = (
        range(left + 1, right)
        for left, right in pairwise([-1, *stopword_positions, len(words)])
    )
    anchor_positions = stopword_positions + [
        pos for span in content_spans if len(span) > gap for pos in span
    ]
    if not gap < len(words) - len(stopword_positions) <= gap * len(stopword_positions):
        anchor_positions = range(len(words))
    suffixes = (
        [word for word in words[pos + 1 :] if word not in COMMON_WORDS]
        for pos in anchor_positions
    )
    chains = (suffix[distance - 1 :: distance][:chain] for suffix in suffixes)
    return {
        (words[pos], *chain_words) for pos, chain_words in zip(anchor_positions, chains)
    }


def generate_random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = "The the of, é É. kite hill (sky) -".split()
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(count)
    ]


def listing(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


@pytest.mark.parametrize("gap", [3, 16])
@pytest.mark.parametrize("chain, distance", [(3, 1), (2, 2), (1, 3)])
def test_signature_overlaps_match_reference_implementation(chain, distance, gap):
    texts = [
        *generate_random_texts(chain, 60),
        *map(" ".join, pairwise(generate_random_texts(gap, 40))),
        None,
    ]
    actual = SpotSignatureExtractor(chain=chain, distance=distance, max_gap=gap)(
        pa.array(texts)
    )
    expected = [signatures(text, chain, distance, gap) for text in texts]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len({*actual[i]} & {*actual[j]}) == len(expected[i] & expected[j])


def test_similarity_ignores_boilerplate_and_covers_entire_text(spark):
    article = " ".join(prose(1, 40))
    long_words = prose(2, 400_000)
    similarity_by_pair = {
        (article, f"Home | News | Login {article.upper()}"): 1.0,
        (" ".join(long_words), " ".join(long_words[:300_000])): 0.75,
        ("no anchors here", "none here either"): 0.0,
        (None, ""): 1.0,
        (None, article): 0.0,
    }
    pairs_df = create_df(spark, "one string, other string", list(similarity_by_pair))
    result_df = pairs_df.withColumn(
        "likeness", likeness(fingerprint("one"), fingerprint("other"))
    )
    assert_same_rows(
        result_df, [(*pair, expected) for pair, expected in similarity_by_pair.items()]
    )


@pytest.mark.parametrize("line_words", [4, 60])
def test_different_lists_with_shared_prose_do_not_match(spark, line_words):
    texts = [
        " ".join(listing(prefix, 100) + prose(1, line_words))
        for prefix in ("kite", "hill")
    ]
    assert match_fingerprints(create_corpus(spark, texts)).isEmpty()


@pytest.mark.parametrize("count", [8, 20, 100])
def test_list_matches_copy_with_stopword_inserted_at_any_position(spark, count):
    items = listing("kite", count)
    variants = [[*items[:pos], "the", *items[pos:]] for pos in range(count + 1)]
    texts = [" ".join(words) for words in (items, *variants)]
    assert_same_rows(
        match_fingerprints(create_corpus(spark, texts)),
        [(n, 0) for n in range(len(texts))],
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sizes_that_can_match_share_a_partition(spark, percent):
    sizes_df = spark.range(1, 700).select(
        "id", length_partitions(F.col("id"), percent / 100)
    )
    partitions_by_size = {
        size: set(partition_ids) for size, partition_ids in sizes_df.collect()
    }
    assert partitions_by_size[1].isdisjoint(partitions_by_size[699])
    for smaller_size in partitions_by_size:
        assert all(
            partitions_by_size[smaller_size] & partitions_by_size[larger_size]
            for larger_size in range(
                smaller_size, min(smaller_size * 100 // percent + 1, 700)
            )
        )


@pytest.mark.parametrize("percent", [45, 80])
def test_groups_match_brute_force(spark, percent):
    varying_length_texts = [
        " ".join(prose(7, 4 * size)) for size in (7, 8, 11, 15, 16, 17, 30, 33, 90)
    ]
    texts = [*generate_random_texts(percent, 150), *varying_length_texts, None]
    group_by_doc = components(dict(enumerate(map(signatures, texts))), percent)
    duplicate_groups = {
        group_id for doc_id, group_id in group_by_doc.items() if doc_id != group_id
    }
    expected = [
        (doc_id, group_id)
        for doc_id, group_id in group_by_doc.items()
        if group_id in duplicate_groups
    ]
    assert_same_rows(
        match_fingerprints(create_corpus(spark, texts), percent / 100), expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = create_corpus_with_ids(
        spark, [(None, "the end"), (1, "the end"), (1, "the end"), (2, "The End!")]
    )
    assert_same_rows(
        match_fingerprints(with_conflicting_columns(docs_df, "group_id", "size")),
        [(1, 1), (2, 1)],
    )


def test_handles_empty_input(spark):
    assert create_corpus(spark, []).select(fingerprint("text")).isEmpty()
    assert match_fingerprints(create_corpus(spark, [])).isEmpty()
