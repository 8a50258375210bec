"""A profiling pass over a corpus to size an n-gram shuffle and detect skewed keys."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import RaggedArray
from textwarden.llm.corpus import stored
from textwarden.llm.tasks import BUCKETING_CHUNK_BYTES, map_chunks

# This many hashes and counts take 2 MB per task.
_MAX_FREQUENT_NGRAMS = 2**17
_MIN_COUNT_IN_CHUNK = 3
_CHUNK_STATS_SCHEMA = (
    "grams long, text_bytes long, "
    "doc_id array<long>, size array<long>, gram array<long>, count array<long>"
)


@dataclass(frozen=True)
class NgramStats:
    """The ``size`` per ``doc_id``, corpus totals, and counts of the most frequent n-grams by hash.

    An n-gram is counted only in chunks where it is frequent, which keeps the shuffle minimal.
    The set of frequent n-grams only affects how work is distributed, never the result.
    """

    sizes: DataFrame
    grams: int
    text_bytes: int
    common: pd.Series


def compute_ngram_stats(
    texts: DataFrame, hash_ngrams: Callable[[pa.Array], RaggedArray]
) -> NgramStats:
    """Count the n-gram hashes that ``hash_ngrams`` produces for each ``text``."""

    def compute_chunk_stats(chunk: pa.RecordBatch) -> list:
        ngrams = hash_ngrams(chunk["text"])
        distinct, counts = np.unique(ngrams.values, return_counts=True)
        is_frequent = counts >= _MIN_COUNT_IN_CHUNK
        columns = (
            chunk["doc_id"],
            ngrams.sizes,
            distinct[is_frequent].view(np.int64),
            counts[is_frequent],
        )
        list_columns = (
            pa.ListArray.from_arrays([0, len(column)], column) for column in columns
        )
        return [[len(ngrams.values)], [chunk["text"].nbytes], *list_columns]

    chunk_stats = stored(
        map_chunks(
            texts, compute_chunk_stats, _CHUNK_STATS_SCHEMA, BUCKETING_CHUNK_BYTES
        )
    )
    sizes = chunk_stats.select(F.inline(F.arrays_zip("doc_id", "size")))
    partial_counts = chunk_stats.select(F.inline(F.arrays_zip("gram", "count")))
    total_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    top_ngrams = (
        total_counts.orderBy(F.desc("count"), "gram")
        .limit(_MAX_FREQUENT_NGRAMS)
        .toArrow()
    )
    counts_by_hash = pd.Series(
        top_ngrams["count"].to_numpy(), top_ngrams["gram"].to_numpy().view(np.uint64)
    )
    return NgramStats(
        sizes,
        *chunk_stats.groupBy().sum("grams", "text_bytes").fillna(0).first(),
        counts_by_hash
    )
