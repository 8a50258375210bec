"""End-to-end pipelines on a warehouse. Each is safe to rerun and stops if a stage fails."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.collectors.rules import DEFAULT_SETTINGS, CollectorSettings
from textwarden.functions.times import utc_date
from textwarden.operators.matching import Matcher
from textwarden.plans.collection.jobs import collect
from textwarden.plans.enrichment.enriched_table import (
    diff_lexicons,
    register_enriched_view,
    rescan,
)
from textwarden.plans.ingestion.lexicon import reload_lexicon
from textwarden.plans.ingestion.text import ingest_chunks
from textwarden.plans.reports import daily
from textwarden.schemas import ENRICHED_FIELDS
from textwarden.scratch import materialise
from textwarden.sources.chunk_files import ChunkFolder
from textwarden.sources.inputs import InputTables
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.enrichment import enrich_from_text_table
from textwarden.streaming.ingestion import ingest_files, ingest_unread
from textwarden.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a stage's start and end, and wrap any error in a ``StageFailed`` with the stage name."""
    log.info("stage started: %s", name)
    try:
        yield
    except Exception as error:
        log.error("stage failed: %s; the later stages are not run", name)
        raise StageFailed(name) from error
    log.info("stage finished: %s", name)


def collect_and_load(
    inputs: InputTables,
    revisions: DataFrame,
    warehouse: Warehouse,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> None:
    """Land records from all sources in the raw folder, ingest them, and reload the lexicon.

    Also ingests any records that a previous run landed but failed to ingest.
    """
    with stage("collect"):
        collect(inputs, warehouse.raw, settings)
    with stage("ingest records"):
        ingest_unread(warehouse.raw, warehouse.text)
    with stage("reload lexicon"):
        reload_lexicon(revisions, warehouse.lexicon)


def ingest_new_files(
    chunks: ChunkFolder, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Stream unprocessed files as they arrive and upsert them into the text table."""
    runner = StreamRunner(warehouse.checkpoint("ingestion"), interval)
    ingest_files(chunks.stream(), warehouse.text, warehouse.corrupt_files, runner)


def update_enriched(warehouse: Warehouse, interval: str | None = None) -> None:
    """Apply lexicon changes to the enriched table, then stream in new rows from the text table.

    The lexicon is read once, so a stream with a trigger ``interval`` only picks up a new lexicon
    on restart.
    """
    lexicon = warehouse.lexicon.read()
    applied = warehouse.applied_lexicon.read()
    if warehouse.enriched.exists() and not diff_lexicons(applied, lexicon).isEmpty():
        rescan(warehouse.enriched, applied, lexicon)
    warehouse.applied_lexicon.replace(lexicon)
    runner = StreamRunner(warehouse.checkpoint("enrichment"), interval)
    enrich_from_text_table(warehouse.text, Matcher(lexicon), warehouse.enriched, runner)


def register_views(warehouse: Warehouse) -> None:
    """Register ``text_table``, ``threat_mapping`` and ``enriched_table`` as temporary views."""
    warehouse.text.read_by_day().createOrReplaceTempView("text_table")
    warehouse.lexicon.read().createOrReplaceTempView("threat_mapping")
    register_enriched_view(warehouse.enriched.read())


def deliver_reports(
    warehouse: Warehouse, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Write the three standard reports to the warehouse and return them keyed by name."""
    enriched = warehouse.enriched.read_by_day()
    event_counts = materialise(daily.event_counts(register_enriched_view(enriched)))
    recent_days = enriched.where(
        F.col("event_date") >= utc_date(daily.period_start(as_of))
    )
    recent_events = recent_days.select(*ENRICHED_FIELDS)
    reports = {
        "daily_threat_counts": daily.threat_counts_from_events(event_counts),
        "daily_threat_ratio": daily.threat_ratio_from_events(event_counts),
        "latest_threat_per_category": daily.latest_per_category(recent_events, as_of),
    }
    saved_reports = {}
    for name, report in reports.items():
        table = warehouse.table(f"reports/{name}", report.schema)
        table.replace(report)
        saved_reports[name] = table.read()
    return saved_reports


def monitor(
    chunks: ChunkFolder,
    revisions: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Ingest chunk files, reload the lexicon, enrich new documents, and return the reports."""
    with stage("ingest files"):
        ingest_chunks(chunks, warehouse.text)
    with stage("reload lexicon"):
        reload_lexicon(revisions, warehouse.lexicon)
    with stage("enrich"):
        update_enriched(warehouse)
    with stage("report"):
        return deliver_reports(warehouse, as_of)
