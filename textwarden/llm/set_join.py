"""Exact Jaccard similarity self-join on hashed sets.

Based on PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
When all sets use the same element order, rarest first, two similar sets must share an element in
their short prefixes. Sets are joined on prefix tokens, candidate pairs are pruned with length,
positional and suffix filters, and each remaining pair is verified once.

Elements unique to one document cannot contribute to an overlap, so only their count is kept. Most
documents are pruned right after counting because they have too many unique elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import RaggedArray, mix, find_run_offsets
from textwarden.llm.census import compute_ngram_stats
from textwarden.llm.corpus import eager_shuffle_cleanup, stored
from textwarden.llm.tasks import (
    BUCKETING_CHUNK_BYTES,
    bucket_count,
    chunked_udf,
    partition_by_hash,
    map_batches,
    map_buckets,
    map_chunks,
)
from textwarden.operators.components import connected_components
from textwarden.operators.joins import lookup_join
from textwarden.scratch import interim

SetExtractor = Callable[[pa.Array], RaggedArray]

_POSTINGS_PER_BUCKET = 1_000_000
_POSTINGS_SCHEMA = "bucket int, least_owner long, elements binary, distances binary"
_SETS_SCHEMA = "doc_id long, size long, shared long, tokens binary, prefix array<long>, parity array<long>"
_HASH_BITS = 56
_SUFFIX_PARTS = 16
_PARITY_WORDS = 8


def _pack_postings(
    partition_keys: np.ndarray, elements: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> list:
    """Pack postings by bucket, storing ids as deltas from the minimum in the smallest dtype."""
    order, offsets, bucket_ids = partition_by_hash(partition_keys, buckets)
    min_doc_id = doc_ids.min(initial=np.iinfo(np.int64).max)
    deltas = (doc_ids - min_doc_id).view(np.uint64)
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    packed = (
        RaggedArray(column.take(order), offsets).binary()
        for column in (elements, deltas)
    )
    return [bucket_ids, np.full(len(bucket_ids), min_doc_id), *packed]


def _unpack_postings(
    parcels: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed postings into parallel arrays of elements and document ids."""
    batch = pa.concat_batches(list(parcels))
    elements = []
    doc_ids = []
    counts = pc.binary_length(batch["elements"]).to_numpy() // 8
    widths = pc.binary_length(batch["distances"]).to_numpy() // counts
    for width in np.unique(widths):
        same_width_rows = batch.filter(widths == width)
        deltas = RaggedArray.of(same_width_rows["distances"], f"<u{width}")
        min_doc_ids = np.repeat(same_width_rows["least_owner"].to_numpy(), deltas.sizes)
        elements.append(RaggedArray.of(same_width_rows["elements"], np.uint64).values)
        doc_ids.append(min_doc_ids + deltas.values.astype(np.int64))
    return np.concatenate(elements), np.concatenate(doc_ids)


def _build_postings(
    chunk: pa.RecordBatch, sets_of: SetExtractor, common: pd.Series, buckets: int
) -> list:
    """Partition postings by element for counting.

    Common elements are already counted, so they are partitioned by document id to avoid skew.
    """
    sets = sets_of(chunk["text"])
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
    partition_keys = sets.values.copy()
    is_common = common.index.get_indexer(partition_keys) >= 0
    partition_keys[is_common] = mix(doc_ids[is_common])
    return _pack_postings(partition_keys, sets.values, doc_ids, buckets)


def _rank(
    parcels: Iterator[pa.RecordBatch], common: pd.Series, buckets: int
) -> Iterator[list]:
    """Encode shared elements as tokens that sort by frequency, and partition them by document."""
    elements, doc_ids = _unpack_postings(parcels)
    codes, _ = pd.factorize(elements)
    frequency = np.bincount(codes)[codes]
    common_idx = common.index.get_indexer(elements)
    frequency[common_idx >= 0] = common.to_numpy()[common_idx[common_idx >= 0]]
    shared_idx = np.flatnonzero(frequency > 1)
    log_freq = (3 * np.log2(frequency[shared_idx])).astype(np.uint64)
    tokens = log_freq << _HASH_BITS | elements[shared_idx] >> 64 - _HASH_BITS
    doc_ids = doc_ids.take(shared_idx)
    yield _pack_postings(mix(doc_ids), tokens, doc_ids, buckets)


def _build_size_postings(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[list]:
    """Co-partition each set's size with its tokens. It has no frequency bits, so it sorts first."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield _pack_postings(mix(doc_ids), batch["size"].to_numpy(), doc_ids, buckets)


def _parity_bitmaps(sets: RaggedArray) -> pa.Array:
    """Build a bitmap per set, where a bit is 1 if an odd number of the set's tokens map to it."""
    num_bits = 64 * _PARITY_WORDS
    words = np.zeros(len(sets) * _PARITY_WORDS, np.int64)
    bit_idx = sets.values % num_bits
    np.bitwise_xor.at(
        words, sets.owners * _PARITY_WORDS + bit_idx // 64, 1 << bit_idx % 64
    )
    return pa.FixedSizeListArray.from_arrays(words, _PARITY_WORDS)


def _assemble_token_sets(
    parcels: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[list]:
    """Yield the sorted tokens and prefix of each document with enough shared tokens to match."""
    tokens, doc_ids = _unpack_postings(parcels)
    order = np.argsort(doc_ids)
    offsets = find_run_offsets(doc_ids[order])
    entries = RaggedArray(tokens[order].view(np.int64), offsets).as_sets()
    sizes = entries.values[entries.bounds[:-1]]
    sets = entries.where(entries.values >> _HASH_BITS > 0)
    doc_ids = doc_ids[order[offsets[:-1]]]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    last_prefix_idx = np.repeat(sets.bounds[1:] - min_overlap, sets.sizes)
    prefixes = sets.where(np.arange(len(sets.values)) <= last_prefix_idx)
    prefix_array = pa.ListArray.from_arrays(prefixes.bounds, prefixes.values)
    candidate_idx = np.flatnonzero(prefixes.sizes)
    columns = (
        doc_ids,
        sizes,
        sets.sizes,
        sets.binary(),
        prefix_array,
        _parity_bitmaps(sets),
    )
    yield [column.take(candidate_idx) for column in columns]


def _with_digest(sets: DataFrame) -> DataFrame:
    """Add a ``digest`` for sets with no unique elements; only those can have exact duplicates."""
    is_all_shared = F.col("shared") == F.col("size")
    return sets.withColumn(
        "digest", F.when(is_all_shared, F.unhex(F.sha2("tokens", 256)))
    )


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    digests = sets.select("doc_id", "digest").dropna()
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("other_doc_id"))
    pairs = lookup_join(digests, canonical_ids, ["digest"]).drop("digest")
    return pairs.where(F.col("doc_id") != F.col("other_doc_id"))


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sets, both sorted in ascending order."""
    if len(right) == 0:
        return 0
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def intersection_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the intersection size.

    Both sets are split at a few pivots, and each pair of segments overlaps by at most the size of
    the smaller one.
    """
    pivot_idx = np.arange(0, len(left), len(left) // _SUFFIX_PARTS + 1)
    left_offsets = np.append(pivot_idx, len(left))
    right_offsets = np.append(right.searchsorted(left[pivot_idx]), len(right))
    return np.minimum(
        left_offsets[1:] - left_offsets[:-1], right_offsets[1:] - right_offsets[:-1]
    ).sum()


def _meets_min_overlap(ones: pa.Array, others: pa.Array, needed: pa.Array) -> pa.Array:
    ones, others = RaggedArray.of(ones, np.int64), RaggedArray.of(others, np.int64)
    pairs = (
        (ones[row], others[row], min_overlap)
        for row, min_overlap in enumerate(needed.to_pylist())
    )
    return pa.array(
        bool(
            intersection_upper_bound(left, right) >= min_overlap
            and intersection_size(left, right) >= min_overlap
        )
        for left, right, min_overlap in pairs
    )


def _add_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude_cols else f"other_{name}" for name in df.columns)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "doc_id", "other_doc_id").toDF(
        "doc_id", "component_id"
    )


def _contested(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return postings whose token spans multiple components.

    ``largest`` is the component with the most postings for that token.
    """
    labeled = postings.join(components, "doc_id", "left")
    labeled = labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    per_token = labeled.groupBy("token", "component_id").count().groupBy("token")
    largest = F.when(
        F.count("*") > 1, F.max_by("component_id", F.struct("count", "component_id"))
    )
    return lookup_join(
        labeled, per_token.agg(largest.alias("largest")).dropna(), ["token"], "inner"
    )


@dataclass(frozen=True)
class SetSimilarityJoin:
    """A similarity self-join over the materialized, frequency-ordered token sets of a corpus.

    ``sizes`` holds the set ``size`` of every ``doc_id``. ``copies`` maps each exact duplicate to
    ``other_doc_id``, the smallest id with the same set, which represents it in ``sets``.
    """

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    threshold: Fraction
    partitions_of: Callable[[Column], Column] | None

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        sets_of: SetExtractor,
        threshold: float,
        size_partitioner: Callable[[Column], Column] | None = None,
    ) -> SetSimilarityJoin:
        """Build the join from the distinct 64-bit hashes ``sets_of`` extracts from each ``text``.

        Document ids must be unique. The optional ``size_partitioner`` maps a set's size to its
        partitions, and sets are then compared only within a partition they share.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        spark = texts.sparkSession
        stats = compute_ngram_stats(texts, sets_of)
        buckets = bucket_count(spark, stats.grams, _POSTINGS_PER_BUCKET)
        build_postings = partial(
            _build_postings, sets_of=sets_of, common=stats.common, buckets=buckets
        )
        rank = partial(_rank, common=stats.common, buckets=buckets)
        with eager_shuffle_cleanup(spark), interim(spark) as materialize:
            postings = map_chunks(
                texts, build_postings, _POSTINGS_SCHEMA, BUCKETING_CHUNK_BYTES
            )
            shared = materialize(map_buckets(postings, rank, _POSTINGS_SCHEMA))
            non_empty = stats.sizes.where(F.col("size") > 0)
            sizes = map_batches(
                non_empty,
                partial(_build_size_postings, buckets=buckets),
                _POSTINGS_SCHEMA,
            )
            assembled = map_buckets(
                shared.union(sizes),
                partial(_assemble_token_sets, threshold=exact_threshold),
                _SETS_SCHEMA,
            )
            sets = materialize(_with_digest(assembled))
            duplicates = stored(_find_exact_duplicates(sets))
            distinct_sets = stored(
                sets.drop("digest").join(duplicates, "doc_id", "left_anti")
            )
        return cls(
            stats.sizes, duplicates, distinct_sets, exact_threshold, size_partitioner
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets, as ``doc_id`` and a smaller ``other_doc_id``.

        The number of pairs is quadratic in the size of a near-duplicate cluster; ``components``
        avoids enumerating them.
        """
        postings = self._with_parities(self._postings())
        return self._verified(self._meetings(postings, postings))

    def components(self) -> DataFrame:
        """Return each matched ``doc_id`` with its ``component_id``, the smallest connected id.

        The first pass compares each set with one pivot per prefix token, which takes linear work
        and connects nearly every cluster. The full prefix join then runs only on pairs that are
        still in different components, since no other edge can change the result.
        """
        spark = self.sets.sparkSession
        postings = self._postings()
        with eager_shuffle_cleanup(spark), interim(spark) as materialize:
            initial_components = materialize(
                _find_components(self._verified(self._pivot_meetings(postings)))
            )
            cross_postings = materialize(
                self._with_parities(_contested(postings, initial_components))
            )
            edges = self._verified(self._meetings_across(cross_postings))
            return _find_components(edges.union(initial_components).union(self.copies))

    def _postings(self) -> DataFrame:
        """Return a row per prefix ``token``; ``rest`` counts the set's tokens from that one on."""
        tokens = self.sets.select(
            "*", F.posexplode("prefix").alias("position", "token")
        )
        remaining = (F.col("shared") - F.col("position")).alias("rest")
        postings = tokens.select("token", "doc_id", "size", remaining)
        if self.partitions_of is None:
            return postings
        partitioned = postings.withColumn(
            "partition", F.explode(self.partitions_of(F.col("size")))
        )
        return partitioned.withColumn("token", F.xxhash64("token", "partition")).drop(
            "partition"
        )

    def _with_parities(self, postings: DataFrame) -> DataFrame:
        return postings.join(self.sets.select("doc_id", "shared", "parity"), "doc_id")

    def _needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to reach the threshold."""
        ratio = self.threshold / (1 + self.threshold)
        scaled = (size + other_size) * ratio.numerator + ratio.denominator - 1
        return F.call_function("div", scaled, F.lit(ratio.denominator))

    def _may_be_similar(self) -> Column:
        size = F.col("size")
        other_size = F.col("other_size")
        length_filter = (
            F.least(size, other_size) * self.threshold.denominator
            >= F.greatest(size, other_size) * self.threshold.numerator
        )
        positional_filter = F.least("rest", "other_rest") >= self._needed(
            size, other_size
        )
        return (
            length_filter
            & positional_filter
            & (F.col("doc_id") != F.col("other_doc_id"))
        )

    def _suffixes_may_suffice(self) -> Column:
        """Build a bitmap-only suffix filter: each differing bit implies an unmatched token."""
        hamming_distance = sum(
            F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("other_parity")[word]))
            for word in range(_PARITY_WORDS)
        )
        min_overlap = self._needed(F.col("size"), F.col("other_size"))
        return (
            F.col("shared") + F.col("other_shared") - hamming_distance
            >= 2 * min_overlap
        )

    def _meetings(self, larger: DataFrame, smaller: DataFrame) -> DataFrame:
        """Join postings to those of sets of equal or smaller size to generate candidate pairs.

        A shorter prefix is sufficient on the smaller side.
        """
        indexed = smaller.where(
            F.col("rest") >= self._needed(F.col("size"), F.col("size"))
        )
        is_ordered = F.struct("size", "doc_id") > F.struct(
            F.col("other_size").alias("size"), F.col("other_doc_id").alias("doc_id")
        )
        candidates = larger.join(_add_other_prefix(indexed, "token"), "token")
        return candidates.where(
            is_ordered & self._may_be_similar() & self._suffixes_may_suffice()
        )

    def _pivot_meetings(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs by joining each posting to its token's pivot.

        The pivot is the most central set: the one with the smallest fraction of rarer tokens.
        """
        rarer_fraction = (1 - F.col("rest") / F.col("size")).alias("rarer")
        pivot = F.min(F.struct(rarer_fraction, "doc_id", "size", "rest")).alias("pivot")
        pivots = (
            postings.groupBy("token")
            .agg(pivot)
            .select("token", "pivot.*")
            .drop("rarer")
        )
        candidates = lookup_join(
            postings, _add_other_prefix(pivots, "token"), ["token"], "inner"
        )
        return candidates.where(self._may_be_similar())

    def _meetings_across(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidates without self-joining a token's largest component."""
        is_largest = F.col("component_id") == F.col("largest")
        largest = postings.where(is_largest)
        remaining = postings.where(~is_largest)
        candidates = self._meetings(remaining, postings).union(
            self._meetings(largest, remaining)
        )
        return candidates.where(F.col("component_id") != F.col("other_component_id"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates.select(
            F.greatest("doc_id", "other_doc_id").alias("doc_id"),
            F.least("doc_id", "other_doc_id").alias("other_doc_id"),
        ).distinct()
        sets = self.sets.select("doc_id", "size", "tokens")
        pairs_with_tokens = pairs.join(sets, "doc_id").join(
            _add_other_prefix(sets), "other_doc_id"
        )
        min_overlap = self._needed(F.col("size"), F.col("other_size"))
        is_similar = chunked_udf(_meets_min_overlap, "boolean")(
            "tokens", "other_tokens", min_overlap
        )
        return pairs_with_tokens.where(is_similar).select("doc_id", "other_doc_id")
