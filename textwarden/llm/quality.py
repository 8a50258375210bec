"""Passage-based document quality scoring, trained on document-level labels.

Each passage is represented by character, word length, hashed word and repetition features. A gated
attention network learns which passages determine the label, so a low-quality section can lower the
score of a long document where mean pooling would dilute it.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from textwarden.llm.attention import GatedAttention, train
from textwarden.llm.corpus import deduplicate_by_id, stored, with_struct_fields
from textwarden.llm.tasks import chunked_udf

PASSAGE_WORDS = 48

# Byte frequencies are computed per group. The remaining control characters fall into group 0.
_BYTE_GROUPS = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in " \n\t" + string.punctuation),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0xF0),
    range(0xF0, 0x100),
]
_BYTE_TO_GROUP = bytes(
    next((index for index, group in enumerate(_BYTE_GROUPS, 1) if byte in group), 0)
    for byte in range(256)
)
_BYTE_KINDS = len(_BYTE_GROUPS) + 1
_LENGTH_KINDS = 16
_WORD_KINDS = 64
_REPETITION_KINDS = 2
_NUM_FEATURES = _BYTE_KINDS + _LENGTH_KINDS + _WORD_KINDS + _REPETITION_KINDS
_RESULT_FIELDS = ["score", "key_passage"]


def _relative_frequencies(categories: RaggedArray, count: int) -> np.ndarray:
    """Return the relative frequency of each of ``count`` categories in each row."""
    flat_indices = (
        np.repeat(np.arange(len(categories)) * count, categories.sizes)
        + categories.values
    )
    counts = np.bincount(flat_indices, minlength=len(categories) * count).reshape(
        len(categories), count
    )
    return counts / np.maximum(categories.sizes, 1)[:, None]


def _repetition_ratio(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of keys in each row that equal the previous key.

    The denominator is at least ``PASSAGE_WORDS``, so one repeat cannot inflate a short row's ratio.
    """
    sizes = np.diff(offsets)
    run_counts = np.diff(np.searchsorted(find_run_offsets(keys)[:-1], offsets))
    return (sizes - run_counts) / np.maximum(sizes, PASSAGE_WORDS)


def encode_passages(texts: pa.Array) -> RaggedArray:
    """Return one feature vector per passage of each text.

    Texts are split evenly into passages of at least ``PASSAGE_WORDS`` words. Shorter texts,
    including those with no words, produce a single passage.
    """
    text_bytes = RaggedArray.of(texts)
    words = WordSpans.of(text_bytes)
    counts = np.maximum(words.counts // PASSAGE_WORDS, 1)
    passages = RaggedArray(concat_ranges(0, counts), sizes_to_offsets(counts))
    text_index = passages.owners
    first_words = (
        words.bounds[text_index]
        + passages.values * words.counts[text_index] // counts[text_index]
    )
    word_offsets = np.append(first_words, len(words.starts))
    byte_offsets = np.append(words.starts, len(text_bytes.values))[word_offsets]
    byte_offsets[passages.bounds] = text_bytes.bounds

    hashes = (words.hashes() >> 32).view(np.int64)
    keys = RaggedArray(hashes, word_offsets).owners << 32 | hashes
    length_buckets = np.minimum(words.ends - words.starts, _LENGTH_KINDS) - 1
    features = (
        _relative_frequencies(
            RaggedArray(text_bytes.translated(_BYTE_TO_GROUP).values, byte_offsets),
            _BYTE_KINDS,
        ),
        _relative_frequencies(RaggedArray(length_buckets, word_offsets), _LENGTH_KINDS),
        _relative_frequencies(
            RaggedArray(hashes % _WORD_KINDS, word_offsets), _WORD_KINDS
        ),
        _repetition_ratio(keys, word_offsets),
        _repetition_ratio(np.sort(keys), word_offsets),
    )
    # The square root boosts rare features without scaling by corpus statistics.
    return RaggedArray(np.sqrt(np.column_stack(features)), passages.bounds)


def _serialise_passage_features(texts: pa.Array) -> pa.Array:
    passages = encode_passages(texts)
    return RaggedArray(
        passages.values.astype(np.float16).ravel(), passages.bounds * _NUM_FEATURES
    ).binary()


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_passages: int = 100_000,
) -> GatedAttention:
    """Train the model on the ``quality`` values (0 or 1) in ``labels``, joined on ``doc_id``.

    Training uses a sample, selected by id hash, of at most ``max_documents`` full documents and
    ``max_passages`` total passages, which bounds the data collected to the driver. Invalid or null
    labels and labels for unknown ids are ignored. Duplicate ids resolve to the minimum label and
    the maximum text. With no training data, the model scores every document 0.5.
    """
    labels_by_id = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    unique_labels_df = labels_by_id.agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    matched_labels_df = unique_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = (
        matched_labels_df.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts_df = deduplicate_by_id(documents.select("doc_id", "text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    passages = chunked_udf(_serialise_passage_features, "binary")("text").alias(
        "passages"
    )
    sample_df = stored(texts_df.select("draw", "quality", passages))

    sizes = (
        sample_df.select("draw", F.length("passages").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    remaining_bytes = max_passages * _NUM_FEATURES * np.float16().itemsize
    excluded_hashes = []
    for id_hash, size in zip(*sizes.to_pydict().values()):
        if size > remaining_bytes:
            excluded_hashes.append(id_hash)
        else:
            remaining_bytes -= size
    training_table = (
        sample_df.where(~F.col("draw").isin(excluded_hashes)).toArrow().sort_by("draw")
    )
    features = RaggedArray.of(training_table["passages"].combine_chunks(), np.float16)
    bags = RaggedArray(
        features.values.reshape(-1, _NUM_FEATURES), features.bounds // _NUM_FEATURES
    )
    return train(bags, training_table["quality"].to_numpy())


def _predict_quality(model: GatedAttention) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        passages = encode_passages(texts)
        output = model.judge(passages)
        top_passages = np.lexsort((-output.attention, passages.owners))[
            passages.bounds[:-1]
        ]
        columns = [output.score.round(9), top_passages - passages.bounds[:-1]]
        return pa.StructArray.from_arrays(columns, _RESULT_FIELDS)

    return chunked_udf(predict_batch, "score double, key_passage int")("text")


def score_quality(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Add a quality ``score`` between 0 and 1 and a ``key_passage`` for each ``text``.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties
    go to the first. Texts are never truncated. Null and empty texts are scored as one passage with
    all-zero features. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(documents, _predict_quality(model), _RESULT_FIELDS)


def drop_low_quality(
    documents: DataFrame, model: GatedAttention, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, with columns unchanged."""
    return documents.where(_predict_quality(model)["score"] >= min_score)
