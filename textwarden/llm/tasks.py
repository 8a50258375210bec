"""Helpers for running vectorized code in Spark tasks on chunks that fit in Python worker memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from textwarden.llm.arrays import sizes_to_offsets, find_run_offsets

# Intermediate arrays take about 20 times the size of the text chunk.
CHUNK_BYTES = 2 * 1024**2
# Use larger chunks for bucketing, so each bucket's shuffle row packs more items.
BUCKETING_CHUNK_BYTES = 4 * 1024**2


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole rows, each exceeding ``chunk_bytes`` by at most one row."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(find_run_offsets(byte_offsets // chunk_bytes).tolist()):
        yield slice(start, end)
        # Arrow's memory pool otherwise retains over 100 MB freed by earlier chunks.
        pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, sized by the first argument's bytes."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        slices = _chunk_slices(columns[0], CHUNK_BYTES)
        results = (
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in slices
        )
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(run, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the lists of columns it yields to ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(run, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _chunk_slices(batch["text"], chunk_bytes)
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to a list of columns with ``func``. Requires a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, num_items: int, items_per_bucket: int) -> int:
    """Return a bucket count that fits ``num_items``, as a multiple of the shuffle partitions."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * (num_items // (num_partitions * items_per_bucket) + 1)


def partition_by_hash(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group items by hash bucket, returning the sort order, group offsets and bucket ids.

    Each group is shuffled as one packed row, which is much cheaper than one row per item.
    """
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    return order, offsets, bucket_ids[order[offsets[:-1]]]


def map_buckets(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Repartition rows by ``bucket`` and stream one bucket at a time through ``func``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                find_run_offsets(batch["bucket"].to_numpy()).tolist()
            )
        )
        for _, bucket_chunks in groupby(
            chunks, lambda chunk: chunk["bucket"][0].as_py()
        ):
            yield from func(bucket_chunks)

    repartitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "bucket")
    return map_batches(repartitioned.sortWithinPartitions("bucket"), run, schema)
