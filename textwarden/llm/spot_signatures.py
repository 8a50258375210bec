"""Spot signature fingerprinting (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stopwords such as articles are frequent in prose and rare in menus or ads. Each one anchors a
signature made of the stopword and a short chain of the content words that follow. A text's
fingerprint is its set of signatures, which captures the main content and little of the boilerplate.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import RaggedArray, WordSpans, mix, find_run_offsets
from textwarden.llm.corpus import select_texts_with_id, deduplicate_by_id
from textwarden.llm.set_join import SetSimilarityJoin, intersection_size
from textwarden.llm.tasks import chunked_udf

# English, German, French and Spanish stopwords: articles, auxiliaries and common particles.
COMMON_WORDS = frozenset("""
    a an the is are was were be been has have had do does did can will of and to in that
    der die das den dem des ein eine ist sind war hat und von zu
    le la les un une du de est sont et
    el los las una del es son y que en
    """.split())
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _word_hashes(texts: pa.Array) -> RaggedArray:
    words = WordSpans.of(
        RaggedArray.of(pc.utf8_lower(texts)).translated(_PUNCTUATION_TO_SPACE)
    )
    return RaggedArray(words.hashes(), words.bounds)


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Extracts signatures of ``chain`` content words, taking every ``distance``-th after an anchor.

    Case and ASCII punctuation are ignored, and chains are truncated at the end of the text.

    Where anchors are sparse, as in lists or other languages, every word is treated as an anchor.
    This fallback applies to any run of more than ``max_gap`` content words. It applies to the whole
    text if there are more than ``max_gap`` content words per anchor, or at most ``max_gap`` in
    total, which is too few to distinguish prose from boilerplate.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain: int = 3
    distance: int = 1
    max_gap: int = 16

    def _lacks_anchors(self, words: RaggedArray, is_anchor: np.ndarray) -> np.ndarray:
        """Return a mask of the words in runs or texts that need the sparse-anchor fallback."""
        run_lengths = np.diff(find_run_offsets(is_anchor, words.owners))
        anchor_counts = words.where(is_anchor).sizes
        content_counts = words.sizes - anchor_counts
        is_sparse = (content_counts > self.max_gap * anchor_counts) | (
            content_counts <= self.max_gap
        )
        return np.repeat(run_lengths > self.max_gap, run_lengths) | np.repeat(
            is_sparse, words.sizes
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct 64-bit signatures of each text in ascending order."""
        words = _word_hashes(texts)
        anchor_hashes = _word_hashes(pa.array(self.anchors, pa.string())).values
        is_anchor = pd.Index(words.values).isin(anchor_hashes)
        positions = RaggedArray(np.arange(len(words.values)), words.bounds)
        content_words = words.where(~is_anchor)
        chain_starts = positions.where(
            is_anchor | self._lacks_anchors(words, is_anchor)
        )

        signatures = words.values[chain_starts.values]
        content_idx = np.cumsum(~is_anchor)[chain_starts.values] - 1
        text_end = content_words.bounds[chain_starts.owners + 1]
        for _ in range(self.chain):
            content_idx += self.distance
            active_idx = np.flatnonzero(content_idx < text_end)
            signatures[active_idx] = (
                mix(signatures[active_idx])
                + content_words.values[content_idx[active_idx]]
            )
        return RaggedArray(mix(signatures), chain_starts.bounds).as_sets()


def fingerprint(
    text: Column | str, extractor: SpotSignatureExtractor = SpotSignatureExtractor()
) -> Column:
    """Return a text's signatures as a binary column of ascending little-endian 64-bit integers.

    The result depends only on the text. Null texts and texts with no words get an empty
    fingerprint.
    """
    return chunked_udf(lambda texts: extractor(texts).binary(), "binary")(text)


def _jaccard(ones: pa.Array, others: pa.Array) -> pa.Array:
    ones, others = RaggedArray.of(ones, np.uint64), RaggedArray.of(others, np.uint64)
    overlaps = np.array(
        [intersection_size(ones[row], others[row]) for row in range(len(ones))]
    )
    union_sizes = ones.sizes + others.sizes - overlaps
    return pa.array(
        np.divide(overlaps, union_sizes, out=np.ones(len(ones)), where=union_sizes > 0)
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints.

    Null is treated as empty, and two empty fingerprints have a similarity of 1.
    """
    return chunked_udf(_jaccard, "double")(left, right)


def length_partitions(size: Column, threshold: float) -> Column:
    """Return a set's length partition, plus the next one if it could contain a similar set.

    Each partition spans at least the size ratio that ``threshold`` allows, so none is skipped.
    """
    log_width = math.log(max(2.0, 1.01 / threshold))
    max_match_size = F.floor(size / threshold + 1e-6)
    partition_ids = (
        F.floor(F.log(bound) / log_width) for bound in (size, max_match_size)
    )
    return F.array_distinct(F.array(*partition_ids))


def match_fingerprints(
    documents: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Return the ``doc_id`` and ``group_id`` of each document with a near-duplicate fingerprint.

    Fingerprints are partitioned by length and compared only if they share a rare signature and can
    still reach ``threshold``; this pruning causes no false negatives. Each group is a connected
    component of matches, identified by its smallest id. Empty fingerprints and rows with a null id
    never match. Rows with the same id are deduplicated, keeping the greatest text. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts_with_id(documents))
    join = SetSimilarityJoin.of(
        texts, extractor, threshold, lambda size: length_partitions(size, threshold)
    )
    return join.components().withColumnRenamed("component_id", "group_id")
