"""Tests that packing includes each token once with little padding. Inline texts are synthetic."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_corpus,
    load_reference_tokenizer,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import packing, queries
from textwarden.llm.bpe import TOKEN_DTYPE
from textwarden.llm.packing import pack_documents, explode_pieces


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_default_tokenizer(spark)


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_query_packs_every_token_exactly_once(spark, sample):
    reference_tokenizer = load_reference_tokenizer()
    pieces = queries.sequence_packing(spark, sample).collect()
    token_ids_by_doc = {
        row["doc_id"]: [
            *reference_tokenizer.encode(row["text"], add_special_tokens=False).ids,
            1,
        ]
        for row in read_rows(sample, "documents")
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : packed_counts[piece.doc_id]], TOKEN_DTYPE)
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len(pieces) == sum(
        -(-len(token_ids) // 2048) for token_ids in token_ids_by_doc.values()
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_uses_best_fit_and_emits_fullest_window():
    pieces = (
        packing._Piece(0, 0, length, length, b"") for length in (5, 7, 2, 6, 10, 5, 3)
    )
    windows = packing._pack_best_fit(pieces, length=10, max_open=2)
    actual = [
        ([piece.length for piece in window.pieces], window.is_leftover)
        for window in windows
    ]
    assert actual == [([7, 2], False), ([10], False), ([5, 5], False), ([6, 3], True)]


def test_merges_leftover_windows_across_partitions(spark, tokenizer):
    docs_df = create_corpus(spark, ["a b c"] * 8).repartition(8)
    pieces = explode_pieces(
        pack_documents(docs_df, tokenizer, end_id=1, length=16)
    ).collect()
    assert get_sequence_lengths(pieces) == [16, 16]


def test_preserves_all_tokens_of_very_long_text(spark, tokenizer):
    text = "one two three " * 100_000
    sequences_df = pack_documents(
        create_corpus(spark, [text]), tokenizer, end_id=7, open_windows=1
    )
    token_bytes = b"".join(
        row.ids for row in explode_pieces(sequences_df).orderBy("start").collect()
    )
    assert np.frombuffer(token_bytes, TOKEN_DTYPE).tolist() == [
        *load_reference_tokenizer().encode(text).ids,
        7,
    ]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, tokenizer):
    docs_df = create_corpus_with_ids(
        spark, [(None, "a"), (1, None), (2, ""), (3, "a b c d"), (3, "a b c d")]
    )
    sequences_df = pack_documents(
        with_conflicting_columns(docs_df, "ids", "length", "merge"),
        tokenizer,
        1,
        length=4,
    )
    result_df = explode_pieces(sequences_df).select("doc_id", "start", "length")
    assert_same_rows(
        result_df, [(None, 0, 2), (1, 0, 1), (2, 0, 1), *[(3, 0, 4), (3, 4, 1)] * 2]
    )


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(create_corpus(spark, []), tokenizer, 1).isEmpty()
