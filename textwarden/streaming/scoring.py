"""Streaming document scoring with saved models."""

from pyspark.sql import DataFrame

from textwarden.operators.cleaning import DELIVERY_ORDER, drop_incomplete
from textwarden.operators.dedupe import last_per_key
from textwarden.plans.learning.models import Models
from textwarden.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.runner import StreamRunner


def scores_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of document scores and their source delivery (null for backfilled rows)."""
    delivery_schema = struct(id=STRING, record_id=LONG, collected_at=TIMESTAMP)
    schema = struct(delivery_schema, threat_score=DOUBLE, emotion=STRING, topic=INT)
    return warehouse.table("scores", schema, ["id"], DELIVERY_ORDER)


def upsert_latest_scores(
    existing_documents: DataFrame,
    raw_records: DataFrame,
    models_path: str,
    table: KeyedTable,
    runner: StreamRunner,
) -> None:
    """Upsert scores for the latest delivery of each streamed document.

    The first run backfills ``existing_documents``. Models are loaded from ``models_path`` and are
    not retrained. Scoring happens before deduplication, so only scores are shuffled. Older
    deliveries that arrive late are ignored.
    """
    score = Models.load(table.spark, models_path).score

    def write_batch(batch: DataFrame, _: int) -> int:
        return table.upsert(last_per_key(score(batch), ["id"], DELIVERY_ORDER))

    if not table.exists():
        table.replace(score(existing_documents.select("id", "content")))
    texts = drop_incomplete(raw_records).select("id", "content", *DELIVERY_ORDER)
    runner.run("scoring", texts, write_batch)
