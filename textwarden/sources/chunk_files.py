"""Chunk files: JSON files, usually multi-line, that each contain one array of records.

Standalone collectors write one chunk file per page. A DataFrame of files has the columns
``file_id``, ``file_name``, ``written_at`` and ``body``.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.payloads import parse_text_records
from textwarden.operators.cleaning import with_delivery
from textwarden.operators.parallelism import coalesce_small_files
from textwarden.schemas import RECORD
from textwarden.sources import folders
from textwarden.sources.inputs import create_file_stream_reader
from textwarden.sources.landing import is_landed_file

# Sort columns that determine which chunk file record supersedes another.
FILE_ORDER = ("written_at", "file_id", "item_position")

# Files are read whole and parsed strictly, because Spark's multi-line JSON reader partially
# accepts corrupt files and loses each record's array position. Among the whole-file readers,
# binaryFile has the lowest per-file overhead.
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length long, content binary",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": True,
}
# Spark lists subfolders in parallel, but each folder in a single thread.
_FILES_PER_SUBFOLDER = 1_000
# A restored file's name encodes its original timestamp (epoch microseconds) and id.
_RESTORED_NAME_PATTERN = r"\Arestored_(-?\d+)_(-?\d+)\.json\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``records``, which is null unless the whole body is one JSON array of records."""
    return files.select("*", evaluate_once(records=parse_text_records("body", RECORD)))


def explode_records(parsed_files: DataFrame) -> DataFrame:
    """Return one row per record with the ``FILE_ORDER`` columns, skipping corrupt files."""
    exploded_df = parsed_files.select(
        "*", F.posexplode("records").alias("index", "record")
    )
    return exploded_df.withColumn("item_position", F.col("index") + 1).select(
        *FILE_ORDER, "record.*"
    )


def explode_records_with_delivery(parsed_files: DataFrame) -> DataFrame:
    """Apply ``explode_records`` and add the ``delivery`` column."""
    return with_delivery(explode_records(parsed_files), *FILE_ORDER, is_landed=False)


def corrupt_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed to parse, including their bodies."""
    return parsed_files.where(F.col("records").isNull()).drop("records")


def _select_file_metadata(files: DataFrame, *extra_columns: Column) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    micros, file_id = (
        F.regexp_extract(file_name, _RESTORED_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return files.where(~is_landed_file()).select(
        F.coalesce(file_id, F.xxhash64("path", modified_at)).alias("file_id"),
        file_name.alias("file_name"),
        F.coalesce(F.timestamp_micros(micros), modified_at).alias("written_at"),
        F.col("content").cast("string").alias("body"),
        *extra_columns,
    )


class FolderListing:
    """A recursive listing of a folder's JSON files, computed once and reused."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.load(path, **_BINARY_FILE_OPTIONS)
        self._uri = F.col("_metadata.file_path").alias("uri")
        self._modified = F.unix_micros("_metadata.file_modification_time")

    def entries(self) -> DataFrame:
        """Return each file's ``uri`` and ``modified`` time (microseconds) without opening it."""
        return coalesce_small_files(
            self._files.select(self._uri, self._modified.alias("modified"))
        )

    def chunk_files(self, modified_since: int, excluded_df: DataFrame) -> DataFrame:
        """Read the chunk files whose ``uri`` is not in ``excluded_df``.

        Files modified before ``modified_since`` are skipped without being opened.
        """
        recent_df = coalesce_small_files(
            _select_file_metadata(
                self._files.where(self._modified >= modified_since), self._uri
            )
        )
        # Force a sort-merge join: stored paths compress so well that Spark would broadcast millions.
        return recent_df.join(excluded_df.hint("merge"), "uri", "left_anti").drop("uri")


@dataclass(frozen=True)
class ChunkFolder:
    """Chunk files in a folder and its subfolders. ``written_at`` defaults to modification time."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the chunk files into a DataFrame with one row per file."""
        return coalesce_small_files(
            _select_file_metadata(
                self.spark.read.load(self.path, **_BINARY_FILE_OPTIONS)
            )
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the same rows as ``read``, processing each file once."""
        return _select_file_metadata(
            create_file_stream_reader(self.spark, files_per_batch).load(
                self.path, **_BINARY_FILE_OPTIONS
            )
        )

    def restore(self, files: DataFrame) -> int:
        """Restore an archived table of files into the folder and return the file count.

        Executors write the files, distributing them across subfolders. Each is published
        atomically under a name derived only from its row, so task retries are idempotent.
        """
        folders.create_folder(self.spark, self.path)
        uri = re.sub(
            r"\As3[an]:", "s3:", folders.get_qualified_uri(self.spark, self.path)
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(uri)
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            for batch in batches:
                for subfolder in batch["part"].unique().to_pylist():
                    file_system.create_dir(f"{folder}/{subfolder}")
                for subfolder, file_name, body in zip(*batch.to_pydict().values()):
                    with file_system.open_output_stream(temp_path) as file:
                        # Spark doesn't list zero-byte files, so they would never be quarantined.
                        file.write((body or "\n").encode())
                    file_system.move(temp_path, f"{folder}/{subfolder}/{file_name}")
                yield pa.record_batch({"files": [batch.num_rows]})

        file_name = F.format_string(
            "restored_%d_%d.json", F.unix_micros("written_at"), "file_id"
        )
        subfolder = F.pmod(
            F.xxhash64("file_id"), F.lit(files.count() // _FILES_PER_SUBFOLDER + 1)
        )
        output_df = files.select(
            subfolder.alias("part"), file_name.alias("name"), "body"
        )
        return (
            output_df.mapInArrow(write_files, "files long")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )
