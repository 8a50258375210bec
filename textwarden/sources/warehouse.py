"""Storage locations and table definitions shared by the jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textwarden.schemas import (
    DAILY_COUNTS,
    DELIVERY,
    DOCUMENT,
    ENRICHED,
    INPUT_TABLES,
    LEXICON,
    LONG,
    struct,
)
from textwarden.scratch import scratch_folder
from textwarden.sources.chunk_files import ChunkFolder
from textwarden.sources.keyed_table import DayPartition, KeyedTable
from textwarden.sources.landing import RawFolder

log = logging.getLogger(__name__)

PUBLICATION_DAY_PARTITION = DayPartition("event_date", "created_at_utc")
# Enriched table column holding the text table version that each row was derived from.
TEXT_VERSION_COLUMN = "text_version"


@dataclass(frozen=True)
class Warehouse:
    """Catalog of the folders and tables under a root path."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        root = scratch_folder(spark, "warehouse")
        log.info("tables are stored under %s", root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which shares the lifecycle of its tables."""
        return self.path(f"checkpoints/{stream_name}")

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        sequence: Sequence[str] = (),
        partition: DayPartition | None = None,
    ) -> KeyedTable:
        """Return a handle to the named table, which may not exist yet."""
        return KeyedTable(self.spark, self.path(name), schema, key, sequence, partition)

    @property
    def raw(self) -> RawFolder:
        """Landing folder for raw records from the collectors."""
        return RawFolder(self.spark, self.path("raw"))

    @property
    def chunks(self) -> ChunkFolder:
        """JSON array files written by standalone collectors."""
        return ChunkFolder(self.spark, self.path("chunks"))

    @property
    def corrupt_files(self) -> KeyedTable:
        """Quarantine table of corrupt chunk files and their contents."""
        return self.table("quarantine/files", INPUT_TABLES["raw_files"], ["file_id"])

    @property
    def text(self) -> KeyedTable:
        """One row per document, sequenced by ``delivery`` so that stale updates are ignored."""
        schema = struct(DOCUMENT, delivery=DELIVERY)
        return self.table(
            "text_table", schema, ["id"], ["delivery"], PUBLICATION_DAY_PARTITION
        )

    def documents(self) -> DataFrame:
        """Read the nine document columns of the text table."""
        return self.text.read().drop("delivery")

    @property
    def lexicon(self) -> KeyedTable:
        """The active lexicon."""
        return self.table("threat_mapping", LEXICON)

    @property
    def enriched(self) -> KeyedTable:
        """Each document's matches, or one benign row. An upsert replaces all rows for an id."""
        sequence_fields = {"delivery": DELIVERY, TEXT_VERSION_COLUMN: LONG}
        schema = struct(ENRICHED, **sequence_fields)
        return self.table(
            "enriched_table",
            schema,
            ["id"],
            list(sequence_fields),
            PUBLICATION_DAY_PARTITION,
        )

    @property
    def applied_lexicon(self) -> KeyedTable:
        """The lexicon used to build the enriched table."""
        return self.table("enriched_lexicon", LEXICON)

    @property
    def matches(self) -> KeyedTable:
        """All historical matches, keyed by id and keyword. Document edits never delete matches."""
        return self.table(
            "enriched_matches",
            ENRICHED,
            ["id", "keyword"],
            (),
            PUBLICATION_DAY_PARTITION,
        )

    @property
    def daily_counts(self) -> KeyedTable:
        """Match counts per day, source and category."""
        return self.table("reports/daily_threat_counts", DAILY_COUNTS)
