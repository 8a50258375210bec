"""Incremental ingestion that reads each file once, in continuous or scheduled runs."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.parallelism import coalesce_small_files
from textwarden.plans.ingestion.text import ingest
from textwarden.schemas import STRING, struct
from textwarden.scratch import interim
from textwarden.sources import folders
from textwarden.sources.chunk_files import (
    FolderListing,
    corrupt_files,
    explode_records_with_delivery,
    parse_files,
)
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.landing import RawFolder, is_landed_file
from textwarden.streaming.runner import StreamRunner, cached

log = logging.getLogger(__name__)


def ingest_files(
    files: DataFrame, table: KeyedTable, quarantine: KeyedTable, runner: StreamRunner
) -> None:
    """Upsert records from a file stream by id, and copy corrupt files to the quarantine table."""

    def write_batch(batch: DataFrame, batch_id: int) -> int:
        with cached(parse_files(coalesce_small_files(batch))) as parsed:
            if corrupt_count := quarantine.upsert(corrupt_files(parsed)):
                log.warning(
                    "batch %d: %d corrupt files were set aside", batch_id, corrupt_count
                )
            return ingest(explode_records_with_delivery(parsed), table)

    runner.run("file ingestion", files, write_batch)


def _ingest_landings(
    raw_folder: RawFolder,
    table: KeyedTable,
    extra_records: DataFrame | None,
    may_be_nested: bool,
) -> None:
    """Upsert unprocessed landings, adding ``extra_records`` to the first write."""

    def write_batch(batch: DataFrame, _: int) -> int:
        nonlocal extra_records
        if extra_records is not None:
            batch, extra_records = batch.union(extra_records), None
        return ingest(batch, table)

    source_hash = sha256(
        folders.get_qualified_uri(raw_folder.spark, raw_folder.path).encode()
    ).hexdigest()
    runner = StreamRunner(f"{table.path}/ingested/{source_hash}")
    runner.run(
        "raw ingestion", raw_folder.stream(may_be_nested=may_be_nested), write_batch
    )
    if extra_records is not None:
        ingest(extra_records, table)


def ingest_unread(raw_folder: RawFolder, table: KeyedTable) -> None:
    """Upsert all landings and chunk files not yet ingested into the table, regardless of age.

    Progress is stored under the table's path and committed only after an upsert, so the next run
    recovers from a failed one and arrival order doesn't matter.

    Chunk files are small and numerous, so they are tracked in a manifest table. A file stream
    would list them repeatedly and track them in driver memory.
    """
    if not folders.exists(raw_folder.spark, raw_folder.path):
        raise FileNotFoundError(raw_folder.path)
    manifest = KeyedTable(
        raw_folder.spark, f"{table.path}/ingested/chunk_files", struct(uri=STRING)
    )
    listing = FolderListing(raw_folder.spark, raw_folder.path)
    ingested_files = manifest.read()
    with interim(raw_folder.spark) as materialize:
        files = materialize(listing.entries())
        new_files = files.where(~is_landed_file("uri")).join(
            ingested_files.hint("merge"), "uri", "left_anti"
        )
        min_modified, chunk_records = new_files.agg(F.min("modified")).first()[0], None
        if min_modified is not None:
            chunk_records = explode_records_with_delivery(
                parse_files(listing.chunk_files(min_modified, ingested_files))
            )
        _ingest_landings(
            raw_folder, table, chunk_records, raw_folder.has_nested_landings(files)
        )
        if chunk_records is not None:
            manifest.upsert(new_files)
