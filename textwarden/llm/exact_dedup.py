"""Sort-based exact deduplication on the full text.

The normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes
duplicates adjacent, and a single scan compares each full text with the previous one. Equality is
never decided by a hash.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textwarden.llm.corpus import deduplicate_by_id, stored, exclude_by_id
from textwarden.llm.tasks import chunked_udf, map_batches
from textwarden.operators.joins import lookup_join

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[pa.Array], pa.Array]

_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_SPLITTER_BYTES = 48
_RUNS_SCHEMA = (
    "run long, position long, doc_id long, text_sha256 string, content binary"
)


def fold_ascii_case(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return pc.ascii_lower(texts)


def _sort_by_content(
    documents: DataFrame, keep: KeepPolicy, normalise: Normaliser
) -> DataFrame:
    content = chunked_udf(lambda texts: normalise(texts.fill_null("")), "binary")(
        "text"
    )
    rows = documents.select(F.col("doc_id").cast("long"), content.alias("content"))
    # Partition on a text prefix to bound the sample size. The checksum spreads texts that share a
    # header, and the id splits duplicate groups that are too large for one partition.
    checksum = F.xxhash64("content").cast("string").cast("binary")
    range_key = F.concat(F.substring("content", 1, _SPLITTER_BYTES), checksum)
    id_order = _ID_ORDER[keep]("doc_id")
    partitioned = rows.withColumn("range_key", range_key).repartitionByRange(
        "range_key", id_order
    )
    return partitioned.sortWithinPartitions("content", id_order).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "text_sha256": F.sha2("content", 256),
        }
    )


def _filter_boundary_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    keys = runs["range_key"]
    key_bounds = pc.min_max(keys)
    return runs.filter(
        pc.or_(pc.equal(keys, key_bounds["min"]), pc.equal(keys, key_bounds["max"]))
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Assign each row a ``run`` id: the first position in its run of identical texts.

    Runs at the partition boundaries may span partitions, so they are also emitted at the end with
    their content.
    """
    prev_content = None
    prev_run_id = 0
    boundary_runs = []
    for batch in batches:
        content = batch["content"]
        position = batch["position"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(
            prev_content is None or content[0] != prev_content, content_changed
        )
        run_ids = np.maximum.accumulate(np.where(is_run_start, position, prev_run_id))
        prev_content = content[-1]
        prev_run_id = run_ids[-1]
        boundary_runs = [
            _filter_boundary_runs(
                pa.concat_batches(
                    [*boundary_runs, _filter_boundary_runs(batch.filter(is_run_start))]
                )
            )
        ]
        yield [
            run_ids,
            position,
            batch["doc_id"],
            batch["text_sha256"],
            pa.nulls(len(batch)),
        ]
    for boundary_batch in boundary_runs:
        yield [
            boundary_batch["position"],
            *[pa.nulls(len(boundary_batch))] * 3,
            boundary_batch["content"],
        ]


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = fold_ascii_case,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts of any length are duplicates if they are identical after ``normalise``; null text is
    treated as an empty string. Exactly one row per group is kept: the one with the smallest or
    largest id, according to ``keep``. Repeated rows count as duplicates, and null ids rank last.
    Other columns are ignored, and empty input gives empty output.
    """
    sorted_rows = _sort_by_content(documents, keep, normalise)
    runs = stored(map_batches(sorted_rows, _assign_run_ids, _RUNS_SCHEMA))
    # Two rows per partition, so the shuffle partition count bounds this window and its broadcast.
    boundary_runs = runs.where(F.col("position").isNull()).select(
        "run", F.min("run").over(Window.partitionBy("content")).alias("first_run")
    )
    rows = runs.drop("content").dropna(subset="position")
    rows = rows.join(F.broadcast(boundary_runs), "run", "left")
    rows = rows.withColumn("run", F.coalesce("first_run", "run"))
    groups = rows.groupBy("run").agg(
        F.min_by("doc_id", "position").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_kept = (F.col("position") == F.col("run")).alias("kept")
    return lookup_join(rows, groups, ["run"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = fold_ascii_case,
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns.

    Rows are first deduplicated by id, keeping the one whose text sorts last. Rows with a null id
    can't be distinguished and are all retained.
    """
    documents = deduplicate_by_id(documents)
    return exclude_by_id(
        documents,
        find_exact_duplicates(documents, keep, normalise).where(~F.col("kept")),
    )
