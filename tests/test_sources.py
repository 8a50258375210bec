"""Test raw folders, lexicon files and scratch space with valid and corrupt synthetic records."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import read_rows, table, utc, write_json
from tests.comparing import assert_same_rows
from textwarden.plans.ingestion import lexicon, quality, text
from textwarden.scratch import materialise, scratch_folder
from textwarden.sources import chunk_files
from textwarden.sources.chunk_files import ChunkFolder
from textwarden.sources.inputs import InputTables
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.landing import RawFolder
from textwarden.sources.lexicon_files import read_revisions
from textwarden.streaming.ingestion import ingest_unread


def test_landing_appends_for_any_source_name(spark, warehouse):
    sources = ["plain", "café/🐍=%", "x" * 400, "", None]
    rows = [{"source": source, "collected_at": utc("2025-03-01")} for source in sources]
    for _ in range(2):
        warehouse.raw.land(table(spark, "raw_records", rows), "collected_at")
    assert_same_rows(warehouse.raw.read().select("source"), zip(sources * 2))
    assert all(path.stat().st_size for path in Path(warehouse.raw.path).rglob("*.json"))


def test_ingest_keeps_last_record_from_latest_readable_file(warehouse, caplog):
    folder = Path(warehouse.chunks.path)
    write_json(
        folder / "z.json",
        [{"id": "a", "content": "old"}, {"id": "b", "content": ""}],
        1,
    )
    write_json(
        folder / "a.json",
        [{"id": "a", "content": content} for content in ("first", "läst", None)],
        2,
    )
    write_json(folder / "cut.json", '[{"id": "a", "content": "cut"}, {"id"', 3)
    write_json(folder / "notes.txt", [{"id": "a", "content": "no chunk"}], 4)
    for _ in range(2):
        assert text.ingest_chunks(warehouse.chunks, warehouse.text) == 2
    assert_same_rows(
        warehouse.text.read().select("id", "content"), [("a", "läst"), ("b", "")]
    )
    assert "1 corrupt files" in caplog.text


def test_ingest_creates_empty_table_when_all_files_are_corrupt(warehouse):
    write_json(Path(warehouse.chunks.path, "cut.json"), "[{")
    assert text.ingest_chunks(warehouse.chunks, warehouse.text) == 0
    assert warehouse.text.exists() and warehouse.text.read().isEmpty()


def test_restore_is_idempotent_across_subfolders(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(chunk_files, "_FILES_PER_SUBFOLDER", 10)
    files_df = InputTables(spark, awkward).read("raw_files").where(F.col("body") != "")
    chunks = ChunkFolder(spark, str(tmp_path / "with space and 100%"))
    for _ in range(2):
        chunks.restore(files_df)
    assert_same_rows(chunks.read().drop("file_name"), files_df.drop("file_name"))
    assert len({path.parent for path in Path(chunks.path).rglob("*.json")}) > 2


def test_raw_ingest_recovers_from_failure_exactly_once(spark, warehouse, monkeypatch):
    def land_records(day: str, *ids: str) -> None:
        rows = [
            {"id": doc_id, "content": day, "collected_at": utc(day)} for doc_id in ids
        ]
        records_df = table(spark, "raw_records", rows).withColumnRenamed(
            "collected_at", "fetched_at"
        )
        warehouse.raw.land(records_df, "fetched_at")

    land_records("2025-03-02", "a")
    ingest_unread(warehouse.raw, warehouse.text)
    land_records("2024-01-01", "a", "b")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", None)
        ingest_unread(warehouse.raw, warehouse.text)
    assert warehouse.documents().count() == 1

    write_json(
        Path(warehouse.raw.path, "chunk.json"),
        '[{"id": "c", "content": "from a file"}]',
    )
    ingest_unread(warehouse.raw, warehouse.text)
    expected = [("a", "2025-03-02"), ("b", "2024-01-01"), ("c", "from a file")]
    assert_same_rows(warehouse.documents().select("id", "content"), expected)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda *_: pytest.fail("something was read again")
    )
    ingest_unread(warehouse.raw, warehouse.text)


def land_record(spark, raw_folder: RawFolder, doc_id: str) -> None:
    rows = [{"id": doc_id, "content": "landed", "collected_at": utc("2025-03-01")}]
    records_df = table(spark, "raw_records", rows).withColumnRenamed(
        "collected_at", "fetched_at"
    )
    raw_folder.land(records_df, "fetched_at")


def test_chunk_files_of_any_age_are_ingested_once_without_stream_tracking(
    spark, warehouse
):
    def add_and_ingest(doc_id: str, minute: int) -> None:
        path = Path(warehouse.raw.path, "old pages", f"chunk-{doc_id}.json")
        write_json(path, [{"id": doc_id, "content": "chunked"}], minute)
        ingest_unread(warehouse.raw, warehouse.text)

    land_record(spark, warehouse.raw, "a")
    for doc_id, minute in [("b", 5), ("c", 1), ("b", 9)]:
        add_and_ingest(doc_id, minute)

    table_path = Path(warehouse.text.path)
    writes = [
        spark.read.parquet(str(version_path)).collect()
        for version_path in sorted(table_path.glob("v*"))
    ]
    assert [sorted(row.id for row in rows) for rows in writes] == [["a", "b"], ["c"]]
    source_log = "".join(
        log_file.read_text()
        for log_file in table_path.glob("ingested/*/sources/*/[0-9]*")
    )
    assert "feed=" in source_log and "chunk-" not in source_log


def test_ingests_records_landed_in_raw_subfolders(spark, warehouse):
    for doc_id, subfolder in [("a", ""), ("b", "/2024/moved")]:
        land_record(spark, RawFolder(spark, warehouse.raw.path + subfolder), doc_id)
        ingest_unread(warehouse.raw, warehouse.text)
    assert_same_rows(warehouse.documents().select("id"), zip("ab"))


def test_corrupt_files_are_quarantined_with_their_bodies(spark, awkward, warehouse):
    audit_df = quality.audit_files(
        InputTables(spark, awkward).read("raw_files"), warehouse.corrupt_files
    )
    corrupt_ids = {row.file_id for row in audit_df.where("corrupt").collect()}
    expected = [
        row for row in read_rows(awkward, "raw_files") if row["file_id"] in corrupt_ids
    ]
    assert expected
    assert_same_rows(warehouse.corrupt_files.read(), expected)


def test_invalid_records_are_quarantined_intact_and_counted(spark, awkward, warehouse):
    quarantine = quality.failed_records_table(warehouse)
    failure_counts = quality.check_records(
        InputTables(spark, awkward).read("raw_records"), quarantine
    )
    counts_df = (
        quarantine.read().select(F.explode("failed_checks")).groupBy("col").count()
    )
    assert_same_rows(counts_df, failure_counts.items())
    records_by_id = {row["record_id"]: row for row in read_rows(awkward, "raw_records")}
    expected = [
        records_by_id[row.record_id]
        for row in quarantine.read().select("record_id").collect()
    ]
    assert_same_rows(quarantine.read().drop("failed_checks"), expected)


def test_ingest_changes_is_idempotent(spark, awkward, warehouse):
    records_df = InputTables(spark, awkward).read("raw_records")
    change_feed = text.change_feed_table(warehouse)
    assert text.ingest_changes(records_df, warehouse.text, change_feed) > 0
    assert text.ingest_changes(records_df, warehouse.text, change_feed) == 0


def test_reload_replaces_lexicon_only_if_file_is_readable(
    spark, warehouse, tmp_path, caplog
):
    def write_and_reload(config) -> int | None:
        write_json(tmp_path / "lexicon.json", config)
        revisions_df = read_revisions(spark, str(tmp_path / "lexicon.json"))
        return lexicon.reload_lexicon(revisions_df, warehouse.lexicon)

    caplog.set_level(logging.INFO, "textwarden")
    assert write_and_reload({"old": [{"pattern": "gone", "severity": "low"}]})
    assert write_and_reload(
        {"new": [{"pattern": " Kept "}, {"pattern": ""}, {}], "none": []}
    )
    assert write_and_reload('{"new": [{"pattern": "cut"}') is None
    assert_same_rows(warehouse.lexicon.read(), [("new", " Kept ", None)])
    assert "1 entries loaded, 2 rejected" in caplog.text and "unreadable" in caplog.text


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputTables(spark, str(tmp_path)).stream("text_table")


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        files = materialise(spark.range(3)).inputFiles()
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "rows")
