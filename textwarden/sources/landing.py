"""The raw landing zone, where collectors write records for ingestion."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.functions.times import utc_date
from textwarden.operators.cleaning import with_delivery
from textwarden.schemas import (
    DATE,
    INT,
    LONG,
    RECORD,
    RECORD_FIELDS,
    STRING,
    TIMESTAMP,
    struct,
)
from textwarden.sources import folders
from textwarden.sources.inputs import create_file_stream_reader

# A record's position in a fetched listing. For duplicate ids, the last listed takes precedence.
_LISTING_SCHEMA = struct(fetched_at=TIMESTAMP, fetch_id=LONG, item_position=INT)
LISTING_ORDER = tuple(_LISTING_SCHEMA.names)

# Not every source is a valid folder name, so partition by a sanitised copy and keep the original.
_PARTITION_SCHEMA = struct(feed=STRING, ingest_date=DATE)
_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_MAX_PARTITION_VALUE_LENGTH = 100
_LANDED_PATH_PATTERN = (
    "".join(f"/{name}=[^/]*" for name in _PARTITION_SCHEMA.names) + r"/[^/]*\z"
)


def _sanitize_partition_value(column: str) -> Column:
    return F.substring(
        F.regexp_replace(column, r"[^\w.-]", "_"), 1, _MAX_PARTITION_VALUE_LENGTH
    )


def is_landed_file(uri_column: str = "_metadata.file_path") -> Column:
    """Return whether a row comes from a landed file. Filtering on this avoids opening other files."""
    return F.col(uri_column).rlike(_LANDED_PATH_PATTERN)


@dataclass(frozen=True)
class RawFolder:
    """Records stored as UTF-8 JSON Lines, partitioned by source and collection date.

    Chunk files may sit alongside the partitions; read them with a ``ChunkFolder`` on the same path.
    """

    spark: SparkSession
    path: str

    def land(self, records: DataFrame, collected_at: str) -> None:
        """Append records, partitioned by source and the UTC date of the ``collected_at`` column.

        Records are not cleaned or shuffled. Timestamps are written as ISO-8601 UTC strings. Each
        write uses unique file names and opens files lazily, so no file is overwritten or empty.
        """
        output_df = records.select(
            *RECORD_FIELDS,
            *(name for name in LISTING_ORDER if name in records.columns),
            _sanitize_partition_value("source").alias("feed"),
            utc_date(collected_at).alias("ingest_date"),
        )
        writer = output_df.write.mode("append").partitionBy(*_PARTITION_SCHEMA.names)
        writer.options(ignoreNullFields=False, **_ISO_UTC_OPTIONS).json(self.path)

    def read(self) -> DataFrame:
        """Read all landed records as written, with their ``ingest_date`` and listing position."""
        schema = struct(RECORD, _LISTING_SCHEMA, _PARTITION_SCHEMA)
        names = folders.names_in(self.spark, self.path)
        feed_paths = [
            f"{self.path}/{name}" for name in names if name.startswith("feed=")
        ]
        if not feed_paths:
            return folders.create_empty_df(self.spark, schema).drop("feed")
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **_ISO_UTC_OPTIONS
        )
        return reader.json(feed_paths).drop("feed")

    def has_nested_landings(self, files: DataFrame) -> bool:
        """Return whether any ``uri`` in ``files`` is a landed file in a nested raw folder."""

        def get_path_depth(uri: str) -> int:
            return urlsplit(uri).path.rstrip("/").count("/")

        roots_df = files.where(is_landed_file("uri")).select(
            F.regexp_replace("uri", _LANDED_PATH_PATTERN, "")
        )
        base_depth = get_path_depth(folders.get_qualified_uri(self.spark, self.path))
        # Checking two distinct roots is enough, since at most one can be this folder.
        return any(
            get_path_depth(root) != base_depth
            for (root,) in roots_df.distinct().head(2)
        )

    def stream(self, *, may_be_nested: bool = True) -> DataFrame:
        """Stream the landed records with their ``delivery`` column, processing each file once.

        With ``may_be_nested``, the stream scans all subfolders and also lists and tracks chunk files.
        """
        path = self.path if may_be_nested else f"{self.path}/feed=*"
        reader = create_file_stream_reader(self.spark).schema(
            struct(RECORD, _LISTING_SCHEMA)
        )
        records = reader.options(recursiveFileLookup=True, **_ISO_UTC_OPTIONS).json(
            path
        )
        return with_delivery(records.where(is_landed_file()), *LISTING_ORDER)
