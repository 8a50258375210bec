"""Streaming alerts, deduplicated by document and critical keyword."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.cleaning import drop_incomplete
from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.matching import Matcher
from textwarden.schemas import LONG, STRING, struct
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.runner import StreamRunner, cached

_ALERT_KEY = ["id", "keyword"]
_HIT_SCHEMA = struct(id=STRING, keyword=STRING)


def alerts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the append-only table of alerts and the records that triggered them."""
    return warehouse.table("alerts/raised", struct(_HIT_SCHEMA, record_id=LONG))


def known_hits_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of baseline keyword hits, which predate alerting and raise no alerts."""
    return warehouse.table("alerts/known", _HIT_SCHEMA, _ALERT_KEY)


def raise_first_alerts(
    raw_records: DataFrame,
    existing_documents: DataFrame,
    lexicon: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    severity: str = "critical",
) -> None:
    """Raise an alert the first time a streamed document matches each keyword of ``severity``.

    ``existing_documents`` is scanned once, on the first run, to build the baseline. Hits are also
    deduplicated against the alerts table, so late duplicates and replayed batches add no alerts.
    """
    matcher = Matcher(lexicon.where(F.col("severity") == severity))
    alerts = alerts_table(warehouse)
    known_hits = known_hits_table(warehouse)

    def find_keyword_hits(documents: DataFrame) -> DataFrame:
        return matcher.with_keywords(documents).withColumn(
            "keyword", F.explode("keywords")
        )

    def write_batch(batch: DataFrame, _: int) -> int:
        with cached(find_keyword_hits(batch).select(*_ALERT_KEY, "record_id")) as hits:
            seen_keys = prefilter_by_keys(
                known_hits.read().union(alerts.read().select(_ALERT_KEY)),
                hits,
                _ALERT_KEY,
            )
            first_hits = hits.groupBy(_ALERT_KEY).agg(
                F.min("record_id").alias("record_id")
            )
            return alerts.upsert(first_hits.join(seen_keys, _ALERT_KEY, "left_anti"))

    if not known_hits.exists():
        known_hits.replace(find_keyword_hits(existing_documents))
    runner.run(
        "alerts",
        drop_incomplete(raw_records).select("record_id", "id", "content"),
        write_batch,
    )
