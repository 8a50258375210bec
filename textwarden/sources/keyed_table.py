"""Merge-on-read Parquet tables that support upserts and keep published files immutable."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textwarden.functions.times import utc_date
from textwarden.operators.parallelism import underutilises_cores
from textwarden.operators.upsert import MAX_BROADCAST_BYTES, key_bytes, drop_superseded
from textwarden.schemas import DATE, LONG, struct
from textwarden.scratch import materialise
from textwarden.session import overriding
from textwarden.sources import folders
from textwarden.sources.inputs import create_file_stream_reader
from textwarden.sources.versions import (
    WRITE_KINDS,
    WRITES_GLOB,
    VersionKind,
    Version,
    VersionListing,
)

VERSION_COLUMN = "table_version"
# Even a small batch may span many day partitions, which a single task would write sequentially.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


class DayPartition(NamedTuple):
    """A partition column that holds the UTC date of a timestamp column."""

    name: str
    time: str


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as numbered versions: a snapshot plus change sets that are merged on read.

    An upsert writes only its own rows and never reads the snapshot, regardless of its size. Each
    version is staged and then published with a single rename, so a failed write leaves the table
    unchanged. Only one writer may run at a time; ``compact`` may run concurrently on keyed tables.

    A ``key`` is never null and may have multiple rows, which are replaced together. With
    ``sequence``, the rows with the greatest sequence values take precedence regardless of write
    order; rows without those columns rank lowest. A table without a key is append-only.

    Readers identify superseded rows from the key columns alone and, if their keys fit in
    ``max_broadcast_bytes``, drop them during the scan. Otherwise, until the table is compacted,
    readers shuffle the affected day partitions, or all rows if there is no ``partition``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sequence: Sequence[str] = ()
    partition: DayPartition | None = None
    max_change_sets: int = 32
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions().snapshot is not None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist yet."""
        return self.read_by_day().select(*self.schema.names)

    def read_by_day(self) -> DataFrame:
        """Return the current rows with the partition column, to allow partition pruning."""
        return self._merged(self._versions().current).drop(VERSION_COLUMN)

    def read_narrow(self, *columns: str) -> DataFrame:
        """Read a few small ``columns`` of the current rows, merging versions with a shuffle by key.

        Nothing is broadcast, so this suits jobs that re-read the table after every upsert:
        ``read`` would send all accumulated change keys through the driver each time.
        """
        versions = self._versions().current
        if len(versions) < 2 or not self.key:
            return self._merged(versions).select(*columns)
        return (
            self._contested(self._scan(versions))
            .where(~F.col("_is_beaten"))
            .select(*columns)
        )

    def last_version(self) -> int:
        """Return the latest version number, or 0 if the table doesn't exist yet."""
        return self._versions().last_number

    def written_after(self, version: int) -> DataFrame:
        """Return all rows written after ``version``, including superseded rows."""
        writes = self._versions().writes_after(version)
        return (
            self._scan(writes)
            if writes
            else folders.create_empty_df(self.spark, self._stored_schema)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of all past and future writes, each with its ``table_version``."""
        # Versions are written sequentially, so the stream doesn't need to track old files.
        reader = create_file_stream_reader(
            self.spark, files_per_batch, may_be_late=False
        )
        reader = reader.schema(struct(self.schema, **{VERSION_COLUMN: LONG}))
        with folders.limit_listing_parallelism(self.spark):
            return reader.parquet(
                f"{self.path}/{WRITES_GLOB}", recursiveFileLookup=True
            )

    def stream_start(self) -> tuple[DataFrame, int]:
        """Return the rows and version number as of the last snapshot or fold, to bootstrap a stream."""
        base_versions = self._versions().current
        while base_versions and base_versions[-1].kind == VersionKind.CHANGES:
            base_versions.pop()
        return self._merged(base_versions), (
            base_versions[-1].number if base_versions else 0
        )

    def replace(self, df: DataFrame, *, as_they_lie: bool = False) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        Rows are rebalanced by day before writing. Set ``as_they_lie`` to skip that shuffle when
        the input is already clustered by day, such as a scan of another table.
        """
        return self._publish(df, self._next(VersionKind.SNAPSHOT), as_they_lie)

    def copy_from(self, df: DataFrame, *, scan: DataFrame | None = None) -> int:
        """Overwrite the table from another stored table, shuffling only if cores would be idle.

        If ``df`` is derived from a scan, pass that as ``scan``; otherwise the parallelism check
        may compute ``df`` a second time.
        """
        return self.replace(
            df, as_they_lie=not underutilises_cores(df if scan is None else scan)
        )

    def upsert(self, df: DataFrame, *, as_they_lie: bool = False) -> int:
        """Upsert ``df`` by key and return the number of rows written.

        The first upsert creates the table; later ones add a version only if they are non-empty.
        Upserts are idempotent unless the table has no key.
        """
        versions = self._versions()
        if versions.snapshot is None:
            return self.replace(df, as_they_lie=as_they_lie)
        if len(versions.change_sets) >= self.max_change_sets:
            to_merge = versions.worth_folding()
            merged_version = Version(
                versions.last_number, VersionKind.FOLDED, since=to_merge[0].number
            )
            self._publish(self._merged(to_merge), merged_version)
        return self._publish(
            df, Version(versions.last_number + 1, VersionKind.CHANGES), as_they_lie
        )

    def compact(self) -> None:
        """Compact the existing change sets into a new snapshot without changing query results."""
        versions = self._versions()
        if versions.change_sets or (
            versions.snapshot and versions.snapshot.kind in WRITE_KINDS
        ):
            compacted_version = Version(versions.last_number, VersionKind.COMPACTED)
            self._publish(self._merged(versions.current), compacted_version)

    def superseded_paths(self) -> list[str]:
        """Return version paths that ``read`` no longer needs. Lagging streams still need them."""
        return list(map(self._folder, self._versions().superseded()))

    @property
    def _day(self) -> list[str]:
        return [self.partition.name] if self.partition else []

    @property
    def _stored_schema(self) -> StructType:
        return struct(
            self.schema, **{VERSION_COLUMN: LONG}, **dict.fromkeys(self._day, DATE)
        )

    @property
    def _order(self) -> list[str]:
        return [*self.sequence, VERSION_COLUMN]

    def _versions(self) -> VersionListing:
        return VersionListing(folders.names_in(self.spark, self.path))

    def _next(self, kind: VersionKind) -> Version:
        return Version(self._versions().last_number + 1, kind)

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.name}"

    def _scan(self, versions: list[Version]) -> DataFrame:
        # This option allows a single scan over the day partitions of multiple versions.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        with folders.limit_listing_parallelism(self.spark):
            return reader.schema(self._stored_schema).parquet(
                *map(self._folder, versions)
            )

    def _merged(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return folders.create_empty_df(self.spark, self._stored_schema)
        if len(versions) == 1 or not self.key:
            return self._scan(versions)
        base_df = self._scan(versions[:1])
        changes_df = self._scan(versions[1:])
        df = base_df.union(changes_df)
        if (
            sum(version.key_bytes for version in versions[1:])
            > self.max_broadcast_bytes
        ):
            return self._without_listed(df, self._superseded(df))
        # The change keys are small enough to broadcast, so skip materialising superseded keys.
        candidates_df = changes_df.select(*self.key, *self._order)
        # Base rows without sequence values can't supersede later rows, so they need no lookup.
        if self.sequence and not versions[0].unranked:
            matched_df = base_df.join(
                F.broadcast(candidates_df), list(self.key), "left_semi"
            )
            candidates_df = candidates_df.union(
                matched_df.select(*candidates_df.columns).distinct()
            )
        return drop_superseded(df, F.broadcast(candidates_df), self.key, self._order)

    def _contested(self, df: DataFrame) -> DataFrame:
        """Add an ``_is_beaten`` column that flags superseded rows."""
        # A key's rows appear at most once per version, so the window partitions are small.
        sort_key = F.struct(*self._order)
        is_superseded = sort_key < F.max(sort_key).over(Window.partitionBy(*self.key))
        return df.withColumn("_is_beaten", is_superseded)

    def _superseded(self, df: DataFrame) -> DataFrame:
        """Materialise the key, version and partition columns of superseded rows."""
        superseded_df = self._contested(df).where("_is_beaten")
        return materialise(
            superseded_df.select(
                *dict.fromkeys([*self.key, VERSION_COLUMN, *self._day])
            )
        )

    def _without_listed(self, df: DataFrame, superseded_df: DataFrame) -> DataFrame:
        def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            return left_df.join(
                right_df, [*self.key, VERSION_COLUMN], "left_anti"
            ).select(*df.columns)

        size_bytes, *days = superseded_df.agg(
            key_bytes(self.key), *map(F.collect_set, self._day)
        ).first()
        if size_bytes <= self.max_broadcast_bytes:
            return anti_join(df, F.broadcast(superseded_df)) if size_bytes else df
        if not self.partition:
            return anti_join(df, superseded_df)
        # Updates mostly affect recent days, so avoid shuffling the unaffected partitions.
        day = F.col(self.partition.name)
        is_affected = day.isin(*days) | day.isNull()
        return df.where(~is_affected).union(
            anti_join(df.where(is_affected), superseded_df)
        )

    def _publish(
        self, df: DataFrame, version: Version, as_they_lie: bool = False
    ) -> int:
        missing_columns = set(self.sequence) - set(df.columns)
        unranked = bool(missing_columns) and missing_columns == set(self.sequence)
        null_columns = {
            name: F.lit(None).cast(self.schema[name].dataType)
            for name in missing_columns
        }
        df = df.withColumns(null_columns).select(*self.schema.names).to(self.schema)
        df = df.withColumn(VERSION_COLUMN, F.lit(version.number).cast("long"))
        if self.partition:
            df = df.withColumn(self.partition.name, utc_date(self.partition.time))
            if not as_they_lie:
                # Unlike a repartition, a rebalance splits a skewed day partition across tasks.
                df = df.hint("rebalance", self.partition.name)

        staging_path = f"{self.path}/staging/{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = F.count("*").alias("rows"), key_bytes(self.key).alias(
            "key_bytes"
        )
        try:
            with overriding(
                df.sparkSession, _SMALL_PARTITIONS_CONF if self.partition else {}
            ):
                df.observe(observation, *metric_exprs).write.partitionBy(
                    self._day
                ).parquet(staging_path)
            if version.kind in WRITE_KINDS and version != self._next(version.kind):
                raise RuntimeError(
                    f"another writer changed {self.path}; nothing was published"
                )
            metrics = observation.get
            if metrics["rows"] or version.kind != VersionKind.CHANGES:
                published_version = version._replace(
                    key_bytes=metrics["key_bytes"], unranked=unranked
                )
                folders.rename(
                    self.spark, staging_path, self._folder(published_version)
                )
        finally:
            folders.delete_folder(self.spark, staging_path)
        return metrics["rows"]
