"""Test BPE against naive merging and the tokenizers library. Edge-case texts are synthetic."""

import json
import os
import random
import sys
import time
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.building import create_df, read_rows
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    create_corpus,
    load_reference_tokenizer,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import bpe, queries
from textwarden.llm.backtracking import BacktrackingEncoder
from textwarden.llm.bpe import TOKEN_DTYPE, Codec, Tokenizer


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module", params=["backtracking", "merging"])
def codec(request, library):
    return Codec(json.loads(library.to_str()), request.param)


def assert_matches_reference_tokenizer(codec: Codec, library, texts: list[str]) -> None:
    ids = codec.encode(pa.array(texts))
    decoded = codec.decode(ids).to_pylist()
    for i, text in enumerate(texts):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[i].tolist() == expected, ascii(text[:200])
        assert decoded[i].decode() == library.decode(
            expected, skip_special_tokens=False
        )


def naive_bpe_encode(word: str, tokens: list[str], merges: list[tuple]) -> list[int]:
    ids = list(map(tokens.index, word))
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(ids))
        if pair in merges
    ]:
        rank, pos = min(candidates)
        ids[pos : pos + 2] = [len(tokens) - len(merges) + rank]
    return ids


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(range(len(tokens)), k=2)
        if (
            len(merged_token := tokens[left] + tokens[right]) <= 7
            and merged_token not in tokens
        ):
            tokens.append(merged_token)
            merges.append((left, right))
    encoder = BacktrackingEncoder(tokens, merges)
    for length in range(60):
        word = "".join(rng.choices("aab", k=length))
        assert encoder.encode(word) == naive_bpe_encode(word, tokens, merges)


def test_edge_case_texts_match_reference_tokenizer(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_KNOWN_WORDS", 500)
    parts = [
        *"aAeEJIsStT'’.,!-_ \t\n\r\x0b\x1c\x00\x85\xa0　019²ßÿÀ×÷İıΣσǅ́̌̇中🐍",
        *(
            "the",
            "'ll",
            "'RE",
            "</w>",
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "<|startoftext|>",
            "<|",
        ),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(8_000)]
    assert_matches_reference_tokenizer(codec, library, texts)


def test_unicode_code_points_match_reference_tokenizer(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 17),
        *range(0xE000, sys.maxunicode, 97),
    ]
    assert_matches_reference_tokenizer(
        codec, library, [f"A{chr(cp)}b {chr(cp)}." for cp in code_points]
    )


@pytest.mark.parametrize("unit", ["a", "ab", "!", "thth"])
def test_very_long_word_encodes_in_linear_time(codec, library, unit):
    start_time = time.process_time()
    assert_matches_reference_tokenizer(
        codec, library, [unit * (200_000 // len(unit)) + "x"]
    )
    assert time.process_time() - start_time < 20


def test_round_trip_query_matches_reference_tokenizer(spark, sample, library):
    expected = []
    for row in read_rows(sample, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, TOKEN_DTYPE),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected)


def test_round_trip_handles_nulls_duplicates_and_conflicting_columns(spark):
    input_df = with_conflicting_columns(
        create_corpus_with_ids(spark, [(None, "Hi"), (1, None), (1, None)]),
        "ids",
        "decoded",
    )
    result_df = queries.load_default_tokenizer(spark).round_trip(input_df)
    assert result_df.columns == ["doc_id", "text", "ids", "decoded"]
    assert get_physical_plan(result_df).count("run(text") == 1
    assert_same_rows(
        result_df.select("doc_id", "decoded"), [(None, "hi</w>"), (1, ""), (1, "")]
    )


def test_encode_and_decode_as_column_expressions(spark):
    tokenizer = queries.load_default_tokenizer(spark)
    ids = [(None,), (np.array([49407, 2**32 - 1, 0], TOKEN_DTYPE).tobytes(),)]
    decoded_df = create_df(spark, "ids binary", ids).select(tokenizer.decode("ids"))
    assert_same_rows(decoded_df, [("",), ("<|endoftext|> !",)])
    round_trip_col = tokenizer.decode(tokenizer.encode("text"))
    assert_same_rows(
        create_corpus(spark, ["A cat"]).select(round_trip_col), [("a</w> cat</w>",)]
    )
    assert tokenizer.round_trip(create_corpus(spark, [])).isEmpty()


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
