"""Exact substring deduplication using super-k-mer partitioning.

The method comes from k-mer counting (Li et al., "Memory Efficient Minimum Substring Partitioning",
2013). A window's minimiser is its lowest-ranked short word n-gram, so identical windows have the
same minimiser. Consecutive windows that share a minimiser are shuffled to its bucket as a single
string, a super-k-mer, which is one sixth the size of the separate windows. Each bucket is unpacked
and sorted, and its windows are compared to find every occurrence after the first.

Two measures limit bucket skew. The most frequent n-grams in the corpus rank last, so a line shared
by many documents doesn't send all surrounding windows to one bucket. Within a chunk of documents,
only the first occurrence of each super-k-mer is shuffled with its text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    mix,
    find_run_offsets,
    hash_spans,
    extract_substrings,
)
from textwarden.llm.census import compute_ngram_stats
from textwarden.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    stored,
    unique_column_name,
    with_struct_fields,
)
from textwarden.llm.tasks import (
    BUCKETING_CHUNK_BYTES,
    bucket_count,
    chunked_udf,
    partition_by_hash,
    map_buckets,
    map_chunks,
)

_MINIMISER_WORDS = 4
# Super-k-mers are three times the size of their text, so a typical bucket is sorted in one batch.
_TEXT_BYTES_PER_BUCKET = 3 * 1024**2
_MAX_BATCH_BYTES = 16 * 1024**2
# A super-k-mer's start position, word count and shuffled payload size in bytes.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("words", "<i4"), ("bytes", "<i4")]
)
_REMOVAL_RESULT_FIELDS = ["text", "n_words", "n_removed"]


def _ngram_hashes(words: WordSpans, ngram_size: int) -> RaggedArray:
    starts = words.windows(ngram_size)
    return RaggedArray(
        hash_spans(words.hashes(), starts.values, ngram_size), starts.bounds
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _super_kmers(
    chunk: pa.RecordBatch, window: int, common: pd.Index
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the minimiser, location and text of each super-k-mer, in row order."""
    words = WordSpans.of(RaggedArray.of(chunk["text"]))
    ngram_size = min(_MINIMISER_WORDS, window)
    ngrams = _ngram_hashes(words, ngram_size)
    windows = words.windows(window)
    ranks = ngrams.values >> 1
    ranks[common.get_indexer(ngrams.values) >= 0] |= 1 << 63

    row_idx = windows.owners
    positions = windows.values - words.bounds[row_idx]
    minimisers = _sliding_minimum(ranks, window - ngram_size + 1)[
        ngrams.bounds[row_idx] + positions
    ]
    run_offsets = find_run_offsets(minimisers, row_idx)
    run_starts = run_offsets[:-1]

    locations = np.empty(len(run_starts), _LOCATION_DTYPE)
    locations["doc_id"] = chunk["doc_id"].to_numpy()[row_idx[run_starts]]
    locations["start"], locations["words"] = (
        positions[run_starts],
        np.diff(run_offsets) + window - 1,
    )
    spaced = words.spaced()
    first_word = windows.values[run_starts]
    byte_starts = spaced.bounds[first_word]
    byte_ends = spaced.bounds[first_word + locations["words"]]
    locations["bytes"] = byte_ends - byte_starts
    return (
        minimisers[run_starts],
        locations,
        extract_substrings(spaced.values, byte_starts, byte_ends),
    )


def _compress(rows: RaggedArray) -> list[bytes]:
    # Unlike the shuffle codec, Zstandard uses entropy coding, which text needs to compress well.
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(rows[row].tobytes()) for row in range(len(rows))]


def _decompress(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, column.to_pylist())), dtype)


def _pack_super_kmers(
    chunk: pa.RecordBatch, window: int, common: pd.Index, buckets: int
) -> list:
    """Pack super-k-mer locations and text into one row per bucket. Ids must be sorted ascending."""
    minimisers, locations, strings = _super_kmers(chunk, window, common)
    _, first_idx = np.unique(
        strings.dictionary_encode().indices.to_numpy(), return_index=True
    )
    is_duplicate = np.ones(len(locations), bool)
    is_duplicate[first_idx] = False
    # Duplicates within the chunk are known repeats, so they need no text and can go to any bucket.
    locations["bytes"][is_duplicate] = 0
    order, offsets, bucket_ids = partition_by_hash(
        np.where(is_duplicate, mix(locations["doc_id"]), minimisers), buckets
    )
    packed = RaggedArray.of(strings.take(pa.array(order, mask=is_duplicate[order])))
    columns = RaggedArray(locations[order], offsets), RaggedArray(
        packed.values, packed.bounds[offsets]
    )
    return [bucket_ids, *map(_compress, columns)]


def _unpack_super_kmers(parcels: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    locations = _decompress(parcels["places"], _LOCATION_DTYPE)
    data = _decompress(parcels["words"], np.uint8)
    return locations, RaggedArray(data, sizes_to_offsets(locations["bytes"])).binary()


def _mark_repeated_windows(
    words: WordSpans, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of windows that duplicate an earlier one. Windows must be in corpus order.

    Sorting by hash groups identical windows, and each is compared byte by byte with the first in
    its group. Mismatches are hash collisions, and are compared with each other in further passes.
    """
    hashes = hash_spans(words.hashes(), starts, window)
    # Store the window index in the low bits, so a single sort also breaks ties by position.
    index_bits = len(starts).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(starts), dtype=np.uint64)
    )

    def get_window_text(indices: np.ndarray) -> pa.Array:
        first_word = starts[indices]
        return extract_substrings(
            words.data, words.starts[first_word], words.ends[first_word + window - 1]
        )

    is_repeated = np.zeros(len(starts), bool)
    while len(keys):
        window_idx = keys & (2**index_bits - 1)
        run_offsets = find_run_offsets(keys >> index_bits)
        first_idx = np.repeat(window_idx[run_offsets[:-1]], np.diff(run_offsets))
        candidates = np.flatnonzero(window_idx != first_idx)
        # Compare in batches: materializing all windows would take many times the text's memory.
        for batch in np.array_split(
            candidates, window * len(candidates) // len(words.starts) + 1
        ):
            is_equal = pc.equal(
                get_window_text(window_idx[batch]), get_window_text(first_idx[batch])
            )
            is_repeated[window_idx[batch]] = is_equal.to_numpy(zero_copy_only=False)
        keys = keys[candidates[~is_repeated[window_idx[candidates]]]]
    return is_repeated


def _find_spans_in_batch(
    batch: list[tuple[np.ndarray, pa.Array]], window: int
) -> tuple[list, tuple[np.ndarray, pa.Array]]:
    """Return a batch's repeated spans, and the super-k-mers that contain a first occurrence."""
    locations = np.concatenate([locations for locations, _ in batch])
    order = np.lexsort((locations["start"], locations["doc_id"]))
    locations, strings = locations[order], pa.concat_arrays(
        [strings for _, strings in batch]
    ).take(order)
    words = WordSpans.of(RaggedArray.of(strings))
    windows = words.windows(window)
    is_repeated = _mark_repeated_windows(words, windows.values, window)
    row_idx = windows.owners

    run_offsets = find_run_offsets(is_repeated, row_idx)
    is_span = is_repeated[run_offsets[:-1]]
    run_starts = run_offsets[:-1][is_span]
    run_lengths = np.diff(run_offsets)[is_span]
    starts = (
        locations["start"][row_idx[run_starts]]
        + run_starts
        - windows.bounds[row_idx[run_starts]]
    )
    spans = [
        locations["doc_id"][row_idx[run_starts]],
        starts,
        starts + run_lengths + window - 1,
    ]
    first_occurrences = np.flatnonzero(windows.where(~is_repeated).sizes)
    return spans, (locations[first_occurrences], strings.take(first_occurrences))


def _find_spans_in_bucket(
    parcels: Iterable[pa.RecordBatch], window: int
) -> Iterator[list]:
    """Yield the repeated spans in one bucket.

    A bucket skewed by duplicates is sorted in several batches. Only first occurrences are carried
    over between batches, so memory use scales with the number of distinct windows.
    """
    buffer = []
    added_bytes = 0
    max_bytes = _MAX_BATCH_BYTES
    for batch in parcels:
        locations, strings = _unpack_super_kmers(batch)
        is_duplicate = locations["bytes"] == 0
        duplicates = locations[is_duplicate]
        yield [
            duplicates["doc_id"].copy(),
            duplicates["start"].copy(),
            duplicates["start"] + duplicates["words"],
        ]
        buffer.append((locations[~is_duplicate], strings.filter(~is_duplicate)))
        added_bytes += locations["bytes"].sum()
        if added_bytes > max_bytes:
            spans, first_occurrences = _find_spans_in_batch(buffer, window)
            buffer = [first_occurrences]
            added_bytes = 0
            max_bytes = max(max_bytes, first_occurrences[1].nbytes)
            yield spans
    if added_bytes:
        yield _find_spans_in_batch(buffer, window)[0]


def find_repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of the spans covered by repeated windows.

    Words are split on ASCII whitespace, compared exactly and indexed from 0; ``end`` is exclusive.
    A window is repeated if the same word sequence occurs in a document with a smaller id, or
    earlier in the same document. Spans may overlap. Null texts and texts shorter than a window
    produce no spans, and rows with a null id are ignored. Rows with the same id are deduplicated,
    keeping the greatest text.
    """
    return _find_repeated_spans(
        deduplicate_by_id(select_texts_with_id(documents)), window
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngram_size = min(_MINIMISER_WORDS, window)
    stats = compute_ngram_stats(
        texts,
        lambda column: _ngram_hashes(WordSpans.of(RaggedArray.of(column)), ngram_size),
    )
    buckets = bucket_count(texts.sparkSession, stats.text_bytes, _TEXT_BYTES_PER_BUCKET)
    pack = partial(
        _pack_super_kmers, window=window, common=stats.common.index, buckets=buckets
    )
    # Sorting also keeps each super-k-mer's bucket assignment deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed = map_chunks(
        sorted_texts,
        pack,
        "bucket int, places binary, words binary",
        BUCKETING_CHUNK_BYTES,
    )
    find_spans = partial(_find_spans_in_bucket, window=window)
    return stored(map_buckets(packed, find_spans, "doc_id long, start int, end int"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    data = RaggedArray.of(texts)
    words = WordSpans.of(data)
    offset = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (offset + field.to_numpy() for field in spans.flatten().flatten())
    num_bounds = len(words.starts) + 1
    coverage = (
        np.bincount(starts, minlength=num_bounds)
        - np.bincount(ends, minlength=num_bounds)
    ).cumsum()
    removed = RaggedArray(np.arange(num_bounds - 1), words.bounds).where(
        coverage[:-1] > 0
    )

    # Remove each word with its trailing whitespace, without crossing into the next text.
    next_word_start = np.append(words.starts, len(data.values))[removed.values + 1]
    deltas = np.zeros(len(data.values) + 1, np.int8)
    deltas[words.starts[removed.values]] += 1
    deltas[np.minimum(next_word_start, data.bounds[removed.owners + 1])] -= 1
    keep_mask = deltas[:-1].cumsum(dtype=np.int8) == 0
    remaining_text = pc.if_else(texts.is_valid(), data.where(keep_mask).binary(), None)
    return pa.StructArray.from_arrays(
        [remaining_text, words.counts, removed.sizes], _REMOVAL_RESULT_FIELDS
    )


def _with_deduplicated_text(documents: DataFrame, window: int) -> DataFrame:
    """Replace ``text`` with a struct of the deduplicated text and total and removed word counts."""
    documents = deduplicate_by_id(documents)
    spans = _find_repeated_spans(select_texts_with_id(documents), window)
    spans_col = unique_column_name(documents, "spans")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    deduplicated = chunked_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("text", spans_col)
    return (
        documents.join(spans_by_doc, "doc_id", "left")
        .withColumn("text", deduplicated)
        .drop(spans_col)
    )


def remove_repeated_spans_with_counts(
    documents: DataFrame, window: int = 20
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, regardless of its length.

    Adds ``n_words`` (before removal) and ``n_removed``, replacing any columns with those names.
    Other columns and the whitespace between remaining words are preserved. Texts without repeats,
    including null and empty ones, are unchanged, as are the texts of rows with a null id. Rows with
    the same id are deduplicated first, keeping the greatest text. Empty input returns no rows.
    """
    return with_struct_fields(
        _with_deduplicated_text(documents, window),
        F.col("text"),
        _REMOVAL_RESULT_FIELDS,
    )


def remove_repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Like ``remove_repeated_spans_with_counts``, but only updates ``text`` and adds no columns."""
    return with_struct_fields(
        _with_deduplicated_text(documents, window), F.col("text"), ["text"]
    )
