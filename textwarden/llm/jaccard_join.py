"""Near-duplicate detection by Jaccard similarity of word n-grams, with no false negatives.

Texts are ASCII-lowercased and split into words on ASCII whitespace. Each document is represented as
the set of its 64-bit shingle hashes; a text shorter than the shingle size forms a single shingle.
``set_join`` finds similar sets by prefix filtering, with the rarest shingles first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    hash_spans,
)
from textwarden.llm.corpus import select_texts_with_id, deduplicate_by_id, exclude_by_id
from textwarden.llm.set_join import SetSimilarityJoin


def shingle_sets(texts: pa.Array, shingle: int) -> RaggedArray:
    """Return each text's distinct shingle hashes, using ``shingle`` words per shingle."""
    words = WordSpans.of(RaggedArray.of(pc.ascii_lower(texts)))
    shingle_sizes = np.clip(words.counts, 1, shingle)
    counts = words.counts - shingle_sizes + 1
    hashes = hash_spans(
        words.hashes(),
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(shingle_sizes, counts),
    )
    return RaggedArray(hashes, sizes_to_offsets(counts)).as_sets()


def build_shingle_join(
    documents: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> SetSimilarityJoin:
    """Build a similarity join on the documents' shingle sets, exposing ``copies`` and ``links``."""
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    texts = deduplicate_by_id(select_texts_with_id(documents))
    return SetSimilarityJoin.of(
        texts, partial(shingle_sets, shingle=shingle), threshold
    )


def find_near_duplicates(
    documents: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    Documents are linked if their similarity is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. Texts are never truncated. Texts that are null or have
    no words match nothing, not even each other. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the one whose text sorts last. Other columns are ignored, and empty
    input gives empty output.
    """
    similarity_join = build_shingle_join(documents, shingle, threshold)
    return similarity_join.sizes.join(
        similarity_join.components(), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows with a null id are all retained; see ``find_near_duplicates`` for the other rules.
    """
    documents = deduplicate_by_id(documents)
    components = build_shingle_join(documents, shingle, threshold).components()
    return exclude_by_id(
        documents, components.where(F.col("doc_id") != F.col("component_id"))
    )
