"""Test that streaming queries match their reference SQL regardless of batching or failures.

Documents are synthetic and failures are injected.
"""

import json
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward import LEXICON, generate_edge_case_tables
from tests.building import append_table_file, make_lexicon_rows, table, utc
from tests.comparing import assert_same_rows, get_physical_plan
from textwarden.operators.matching import Matcher
from textwarden.plans.monitoring.runs import update_enriched
from textwarden.plans.statements import statement
from textwarden.sources.chunk_files import ChunkFolder
from textwarden.sources.inputs import InputTables
from textwarden.streaming import enrichment, queries, reports
from textwarden.streaming.runner import StreamRunner

STREAMS = {name for name in vars(queries) if name.startswith("stream_")}
NOON = utc("2025-03-01T12:00")


@dataclass(frozen=True)
class FailingRunner(StreamRunner):
    """Runner that fails once per batch, between the write and checkpoint commit, then restarts."""

    writes: Counter = field(default_factory=Counter)

    def run(self, name, stream, write_batch):
        def write_then_fail(batch_df, batch_id):
            row_count = write_batch(batch_df, batch_id)
            self.writes[batch_id] += 1
            if self.writes[batch_id] == 1:
                raise RuntimeError("staged failure")
            return row_count

        while True:
            try:
                return super().run(name, stream, write_then_fail)
            except StreamingQueryException as error:
                assert "RuntimeError: staged failure" in str(error)


@pytest.fixture
def small_batches(monkeypatch):
    stream_table = InputTables.stream
    stream_chunks = ChunkFolder.stream
    monkeypatch.setattr(
        InputTables,
        "stream",
        lambda self, name: stream_table(self, name, files_per_batch=1),
    )
    monkeypatch.setattr(
        ChunkFolder, "stream", lambda self: stream_chunks(self, files_per_batch=20)
    )


@pytest.fixture
def lexicon(spark):
    return table(spark, "threat_mapping", make_lexicon_rows(("theft", "grab", "high")))


@pytest.fixture
def failing(warehouse, small_batches, monkeypatch):
    """Patch in a FailingRunner for the next streaming query and return it."""
    runner = FailingRunner(warehouse.checkpoint("query"))
    monkeypatch.setattr(queries, "StreamRunner", lambda _: runner)
    return runner


def test_first_alert_is_not_overwritten_by_later_batches(spark, awkward, failing):
    def get_alert_keys(row: dict) -> set[tuple]:
        matches = (
            brute_force.matches(row["content"], LEXICON)
            if row["id"] is not None
            else []
        )
        return {
            (row["id"], keyword)
            for _, keyword, severity in matches
            if severity == "critical"
        }

    tables, first_alerts = generate_edge_case_tables(), {}
    existing_keys = set().union(*map(get_alert_keys, tables["text_table"]))
    for batch in (tables["raw_records"][0::2], tables["raw_records"][1::2]):
        for row in sorted(batch, key=itemgetter("record_id")):
            first_alerts = (
                dict.fromkeys(get_alert_keys(row) - existing_keys, row["record_id"])
                | first_alerts
            )
    expected = [
        (*alert_key, record_id) for alert_key, record_id in first_alerts.items()
    ]
    assert_same_rows(queries.stream_first_alerts(spark, awkward), expected)
    assert failing.writes == {0: 2, 1: 2}


def test_scores_depend_only_on_latest_record_content(spark, awkward, failing):
    tables = generate_edge_case_tables()
    scores_by_content = defaultdict(set)
    raw_records = sorted(
        tables["raw_records"], key=itemgetter("collected_at", "record_id")
    )
    versions = [
        row for row in tables["text_table"] + raw_records if row["content"] is not None
    ]
    latest_by_id = {row["id"]: row for row in versions if row["id"] is not None}
    scores = queries.stream_nlp_enrich(spark, awkward).collect()
    expected = [(doc_id, row.get("record_id")) for doc_id, row in latest_by_id.items()]
    assert_same_rows([row[:2] for row in scores], expected)
    for row in scores:
        assert 0 <= row.threat_score <= 1 and row.emotion and row.topic in range(8)
        scores_by_content[latest_by_id[row.id]["content"]].add(
            (row.threat_score, row.emotion)
        )
    assert all(
        len(distinct_scores) == 1 for distinct_scores in scores_by_content.values()
    )
    assert failing.writes == {0: 2, 1: 2}


def test_snapshot_enrichment_skips_deduplication_shuffle(
    spark, warehouse, lexicon, monkeypatch
):
    def record_shuffled_ids(batch_df, *args):
        shuffled_ids.extend(row.id for row in batch_df.collect())
        return original_last_per_key(batch_df, *args)

    shuffled_ids = []
    original_last_per_key = enrichment.last_per_key
    monkeypatch.setattr(enrichment, "last_per_key", record_shuffled_ids)
    for ids, content in (("abc", "grab"), ("b", "withdrawn")):
        rows = [{"id": doc_id, "content": content} for doc_id in ids]
        warehouse.text.upsert(table(spark, "text_table", rows))
    warehouse.lexicon.replace(lexicon)
    update_enriched(warehouse)
    result_df = warehouse.enriched.read().select("id", "keyword")
    assert_same_rows(result_df, [("a", "grab"), ("b", None), ("c", "grab")])
    assert shuffled_ids == ["b"]


def test_each_stored_document_is_scanned_once(spark, warehouse, lexicon):
    scanned_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_count.add(batch.num_rows)
            yield batch

    class CountingMatcher(Matcher):
        def annotate(self, df, text="content"):
            return super().annotate(df.mapInArrow(count_rows, df.schema), text)

    days = [
        NOON + timedelta(days=offset)
        for offset in range(spark.sparkContext.defaultParallelism)
    ]
    rows = [{"id": str(day), "content": "grab", "created_at_utc": day} for day in days]
    warehouse.text.upsert(table(spark, "text_table", rows))
    runner = StreamRunner(warehouse.checkpoint("enrichment"))
    matcher = CountingMatcher(lexicon)
    enrichment.enrich_from_text_table(
        warehouse.text, matcher, warehouse.enriched, runner
    )
    assert scanned_count.value == warehouse.enriched.read().count() == len(rows)


def test_restart_reads_only_new_files(spark, tmp_path, warehouse, lexicon):
    runner = FailingRunner(warehouse.checkpoint("enrichment"))
    matcher = Matcher(lexicon)
    for new_ids in (["a"], [], ["b"]):
        for doc_id in new_ids:
            append_table_file(
                tmp_path, "text_table", [{"id": doc_id, "content": "grab"}]
            )
        documents_df = InputTables(spark, str(tmp_path)).stream("text_table")
        enrichment.upsert_matches(documents_df, matcher, warehouse.matches, runner)
    assert runner.writes == {0: 2, 1: 2}
    assert_same_rows(warehouse.matches.read().select("id"), [("a",), ("b",)])


def test_batches_are_written_with_adaptive_execution(spark, awkward, warehouse):
    plans = []

    def capture_plan(batch_df, _) -> int:
        plans.append(get_physical_plan(batch_df.hint("rebalance", "author")))
        return 0

    documents_df = InputTables(spark, awkward).stream("text_table")
    StreamRunner(warehouse.checkpoint("plans")).run("plans", documents_df, capture_plan)
    assert "AdaptiveSparkPlan" in plans[0] and "REBALANCE" in plans[0]


def test_running_stream_picks_up_table_creation_and_updates(spark, warehouse, lexicon):
    def upsert_and_wait(content: str):
        warehouse.text.upsert(
            table(spark, "text_table", [{"id": "a", "content": content}])
        )
        # Wait twice: a source poll that started before the upsert can end the first wait early.
        for _ in range(2):
            spark.streams.active[0].processAllAvailable()
        return warehouse.enriched.read().select("id", "keyword")

    warehouse.lexicon.replace(lexicon)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(update_enriched, warehouse, "200 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        try:
            assert_same_rows(upsert_and_wait("grab"), [("a", "grab")])
            assert_same_rows(upsert_and_wait("withdrawn"), [("a", None)])
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_enrichment_can_start_after_old_versions_were_archived(
    spark, tmp_path, warehouse, lexicon
):
    def upsert_documents(**content_by_id: str) -> None:
        rows = [
            {"id": doc_id, "content": text} for doc_id, text in content_by_id.items()
        ]
        warehouse.text.upsert(table(spark, "text_table", rows))

    upsert_documents(a="grab", b="grab", c="grab")
    upsert_documents(b="withdrawn")
    warehouse.text.compact()
    Path(warehouse.text.superseded_paths()[-1]).rename(tmp_path / "archived")
    upsert_documents(c="withdrawn")
    runner = StreamRunner(warehouse.checkpoint("enrichment"))
    enrichment.enrich_from_text_table(
        warehouse.text, Matcher(lexicon), warehouse.enriched, runner
    )
    result_df = warehouse.enriched.read().select("id", "keyword")
    assert_same_rows(result_df, [("a", "grab"), ("b", None), ("c", None)])


def test_late_arriving_document_merges_two_bursts(spark, tmp_path, warehouse, lexicon):
    activity_table = reports.activity_table(warehouse)
    runner = StreamRunner(warehouse.checkpoint("bursts"))

    def ingest_and_get_burst_sizes(*minute_offsets: int) -> list[int]:
        base_post = {"source": "forum", "author": "ann", "content": "grab"}
        posts = [
            base_post | {"created_at_utc": NOON + timedelta(minutes=offset)}
            for offset in minute_offsets
        ]
        append_table_file(tmp_path, "text_table", posts)
        documents_df = InputTables(spark, str(tmp_path)).stream("text_table")
        reports.record_activity(documents_df, Matcher(lexicon), activity_table, runner)
        return [
            row.documents for row in reports.bursts(activity_table.read()).collect()
        ]

    assert ingest_and_get_burst_sizes(0, 10, 70, 75) == [2, 2]
    assert ingest_and_get_burst_sizes(40) == [5]


def test_new_lexicon_revision_applies_without_restart(
    spark, tmp_path, warehouse, lexicon
):
    inputs = InputTables(spark, str(tmp_path))
    matches_table = enrichment.revision_matches_table(warehouse)
    for record_id in (1, 2):
        record = {
            "record_id": record_id,
            "collected_at": NOON,
            "id": "a",
            "content": "grab a kit",
        }
        append_table_file(tmp_path, "raw_records", [record])
    body = json.dumps({"tools": [{"pattern": "kit"}]})
    revisions_per_batch = iter([[], [{"revision": 7, "saved_at": NOON, "body": body}]])

    def read_revisions():
        append_table_file(tmp_path, "mapping_files", next(revisions_per_batch))
        return inputs.read("mapping_files")

    records_df = inputs.stream("raw_records", 1)
    runner = StreamRunner(warehouse.checkpoint("revised"))
    enrichment.upsert_revision_matches(
        records_df, read_revisions, lexicon, matches_table, runner
    )
    result_df = matches_table.read().select("record_id", "revision", "keyword")
    assert_same_rows(result_df, [(1, None, "grab"), (2, 7, "kit")])
