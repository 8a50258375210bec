"""Online, bounded-space bin packing of encoded documents into fixed-length training sequences.

Each task keeps a fixed number of bins (sequences) open. A document fills as many complete sequences
as it can, and its remainder is placed, unsplit, in the best-fitting open bin. If none has enough
capacity, the fullest is emitted and a new one opened (Csirik and Johnson, "Bounded Space On-Line
Bin Packing: Best is Better than First", 2001). Only bins still open at the end of a task are
shuffled, to be merged with the leftovers of other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import sizes_to_offsets
from textwarden.llm.bpe import TOKEN_DTYPE, Tokenizer
from textwarden.llm.corpus import stored
from textwarden.llm.tasks import map_batches, text_chunks

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = (
    "is_leftover boolean, ids binary, "
    f"pieces array<struct<{', '.join(f'{name} long' for name in _PIECE_FIELDS)}>>"
)
_SEQUENCES_PER_BATCH = 512
# Leftovers are sorted longest first, so many bins must stay open for the short pieces at the end.
_MERGE_FACTOR = 32
_remaining_capacity = attrgetter("room")


@dataclass
class _Piece:
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class _Bin:
    room: int
    pieces: list[_Piece]
    is_leftover: bool = False


def _split_document(
    doc_id: int | None, token_bytes: bytes, length: int
) -> Iterator[_Piece]:
    num_tokens = len(token_bytes) // TOKEN_DTYPE.itemsize
    for start in range(0, num_tokens, length):
        piece_bytes = token_bytes[
            start * TOKEN_DTYPE.itemsize : (start + length) * TOKEN_DTYPE.itemsize
        ]
        yield _Piece(
            doc_id, start, min(length, num_tokens - start), num_tokens, piece_bytes
        )


def _pack_best_fit(
    pieces: Iterable[_Piece], length: int, max_open: int
) -> Iterator[_Bin]:
    open_bins: list[_Bin] = []
    for piece in pieces:
        best_fit_index = bisect_left(open_bins, piece.length, key=_remaining_capacity)
        bin_ = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else _Bin(length, [])
        )
        bin_.pieces.append(piece)
        bin_.room -= piece.length
        if bin_.room == 0:
            yield bin_
            continue
        if len(open_bins) == max_open:
            yield open_bins.pop(0)
        insort(open_bins, bin_, key=_remaining_capacity)
    for bin_ in open_bins:
        bin_.is_leftover = True
        yield bin_


def _to_column_batches(bins: Iterator[_Bin]) -> Iterator[list]:
    while batch := list(islice(bins, _SEQUENCES_PER_BATCH)):
        pieces = [piece for bin_ in batch for piece in bin_.pieces]
        piece_counts = np.array([len(bin_.pieces) for bin_ in batch])
        fields = {
            name: pa.array(map(attrgetter(name), pieces), pa.int64())
            for name in _PIECE_FIELDS[:-1]
        }
        bin_offsets = sizes_to_offsets(piece_counts)
        token_offsets = sizes_to_offsets(fields["length"].to_numpy())
        fields["offset"] = token_offsets[:-1] - np.repeat(
            token_offsets[bin_offsets[:-1]], piece_counts
        )
        yield [
            [bin_.is_leftover for bin_ in batch],
            [b"".join(piece.ids for piece in bin_.pieces) for bin_ in batch],
            pa.ListArray.from_arrays(
                bin_offsets, pa.record_batch(fields).to_struct_array()
            ),
        ]


def _with_token_ids(piece: Column) -> Column:
    start = piece["offset"] * TOKEN_DTYPE.itemsize + 1
    num_bytes = piece["length"] * TOKEN_DTYPE.itemsize
    return piece.withField(
        "ids", F.substring("ids", start.cast("int"), num_bytes.cast("int"))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with its ``ids`` and the sequence's columns."""
    other_columns = [
        name for name in sequences.columns if name not in ("ids", "pieces")
    ]
    return sequences.select(
        *other_columns, F.inline(F.transform("pieces", _with_token_ids))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    length: int = 2048,
    open_windows: int = 256,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    Each document's full text is encoded and terminated with ``end_id``; null text is treated as
    empty. A document is split only if it is longer than a sequence. Every row is packed, including
    duplicates and rows with a null id. Best-fit ties go to the bin that reached that remaining
    capacity first. Other columns are ignored, and empty input produces no sequences.

    Returns ``sequence_id``, unpadded ``ids`` and ``pieces``. Each piece records its ``doc_id``, its
    ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its ``offset`` in the
    sequence. The result is materialised, so sequence ids, which are unique but not consecutive,
    survive executor loss.
    """
    if min(length, open_windows) < 1:
        raise ValueError("the length and the number of open windows must be positive")
    codec = tokenizer.codec
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for chunk in text_chunks(batches):
            token_ids = codec().encode(chunk["text"])
            for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
                yield from _split_document(
                    doc_id, token_ids[row].tobytes() + end_bytes, length
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return _to_column_batches(
            _pack_best_fit(encode_and_split(batches), length, open_windows)
        )

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pieces = (_Piece(**row) for batch in batches for row in batch.to_pylist())
        return _to_column_batches(
            _pack_best_fit(pieces, length, open_windows * _MERGE_FACTOR)
        )

    row_id = F.monotonically_increasing_id()
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    packed_df = stored(
        map_batches(texts_df, pack_partition, _SEQUENCE_SCHEMA).withColumn(
            "sequence_id", 2 * row_id
        )
    )
    leftovers_df = explode_pieces(
        packed_df.where("is_leftover").repartition("sequence_id")
    )
    sorted_df = leftovers_df.sortWithinPartitions(F.desc("length"), "doc_id", "start")
    merged_df = map_batches(
        sorted_df.select(*_PIECE_FIELDS[:-1], "ids"), merge_leftovers, _SEQUENCE_SCHEMA
    )
    merged_df = stored(merged_df.withColumn("sequence_id", 2 * row_id + 1))
    columns = "sequence_id", "ids", "pieces"
    return (
        packed_df.where(~F.col("is_leftover"))
        .select(*columns)
        .union(merged_df.select(*columns))
    )
