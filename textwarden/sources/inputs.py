"""Batch and streaming readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from textwarden.operators.matching import Matcher
from textwarden.operators.parallelism import repartition_if_underutilised
from textwarden.schemas import INPUT_TABLES
from textwarden.sources import folders

# Process a backlog in micro-batches of this size, so a failure only reprocesses one batch.
_MAX_BYTES_PER_BATCH = 256 * 1024**3
# By default, Spark ignores new files that are over a week older than the latest file it has read.
_MAX_FILE_AGE = "36500d"
# Below this size, processing a file in a single task is faster than shuffling it.
_MIN_REPARTITION_BYTES = 1024**2


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None, *, may_be_late: bool = True
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by bytes, or by ``files_per_batch`` if set.

    With ``may_be_late``, it accepts late files of any age, so it must track every file name.
    """
    reader = spark.readStream
    if may_be_late:
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


@dataclass(frozen=True)
class InputTables:
    """A folder that holds each input table as a Parquet file or folder ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read the table for costly per-row work, repartitioned so even one row group uses all cores."""
        df = self.read(name)
        if folders.is_file_smaller_than(
            self.spark, self.path(name), _MIN_REPARTITION_BYTES
        ):
            return df
        return repartition_if_underutilised(df, INPUT_TABLES[name].names[0])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing files, then new files as they arrive."""
        if not folders.exists(self.spark, self.path(name)):
            raise FileNotFoundError(self.path(name))
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            INPUT_TABLES[name]
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def matcher(self, lexicon: str = "threat_mapping") -> Matcher:
        """Build a matcher from one of the folder's lexicon tables."""
        return Matcher(self.read(lexicon))
