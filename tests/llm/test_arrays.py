"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from textwarden.llm.arrays import RaggedArray, WordSpans, hash_spans, extract_substrings

TEXTS = st.lists(
    st.none() | st.text("aaaaaab \t\n\x0b\x00\x1f\xa0é🐍", max_size=60), min_size=1
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_word_spans_split_and_hash_words(texts):
    words = WordSpans.of(RaggedArray.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [(text or "").encode().split() for text in texts]
    flat_words = [word for row in expected for word in row]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spaced().binary().to_pylist() == [word + b" " for word in flat_words]
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(WordSpans.of(RaggedArray.of(pa.array(variants))).hashes())) == 100


def test_span_hash_is_position_independent():
    hashes = hash_spans(np.array([5, 7, 9, 5, 7, 5], np.uint64), np.arange(5), 2)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_extract_substrings_handles_overlapping_and_unsorted_ranges():
    data = np.frombuffer(b"abcdef", np.uint8)
    starts = [4, 0, 1, 3]
    ends = [6, 3, 5, 3]
    assert extract_substrings(data, starts, ends).to_pylist() == [
        b"ef",
        b"abc",
        b"bcde",
        b"",
    ]


@no_deadline
@given(st.lists(st.binary(max_size=6)))
def test_as_sets_sorts_and_deduplicates_each_row(rows):
    sets = RaggedArray.of(pa.array(rows, pa.binary())).as_sets()
    assert sets.binary().to_pylist() == [bytes(sorted(set(row))) for row in rows]
