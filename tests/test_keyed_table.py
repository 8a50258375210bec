"""Tests for KeyedTable: upserts, write failures, change set merging and compaction."""

import random
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import create_df, utc
from tests.comparing import assert_same_rows, get_physical_plan, get_shuffled_columns
from textwarden.schemas import INT, STRING, TIMESTAMP, struct
from textwarden.sources import folders
from textwarden.sources.keyed_table import DayPartition, KeyedTable
from textwarden.sources.versions import VersionKind, Version, VersionListing

ROW_SCHEMA = "key string, time timestamp, value int"
DAYS = [utc(f"2025-03-0{day}T23:59") for day in range(1, 5)]


@pytest.fixture
def stored(warehouse) -> KeyedTable:
    schema = struct(key=STRING, time=TIMESTAMP, value=INT)
    return warehouse.table(
        "rows", schema, ["key"], partition=DayPartition("day", "time")
    )


def create_keyed_df(spark, *keys: str, value: int = 0):
    return create_df(spark, ROW_SCHEMA, [(key, DAYS[0], value) for key in keys])


@pytest.mark.parametrize(
    "sequence", [(), ("time",)], ids=["last written", "greatest time"]
)
def test_random_upserts_across_change_set_merges_and_compaction(
    spark, like_a_cluster, stored, sequence
):
    stored = replace(stored, sequence=sequence, max_change_sets=2)
    rng, expected = random.Random(5), {}

    def assert_expected_rows(table: KeyedTable) -> None:
        assert_same_rows(
            table.read(), [row for rows in expected.values() for row in rows]
        )

    for step in range(8):
        keys = rng.sample("abcdefghijkl", 8) if step != 3 else []
        timestamps = {key: rng.choice(DAYS) for key in keys}
        batch = {
            key: [(key, timestamp, step)] * rng.randint(1, 2)
            for key, timestamp in timestamps.items()
        }
        rows = [row for key_rows in batch.values() for row in key_rows]
        assert stored.upsert(create_df(spark, ROW_SCHEMA, rows)) == len(rows)
        for key, timestamp in timestamps.items():
            if not sequence or key not in expected or timestamp >= expected[key][0][1]:
                expected[key] = batch[key]
        if step == 5:
            assert_expected_rows(stored)
            stored.compact()
    assert_expected_rows(stored)
    for limit in (0, 1_000):
        assert_expected_rows(replace(stored, max_broadcast_bytes=limit))


def test_changed_keys_are_broadcast_only_within_threshold(
    spark, like_a_cluster, stored
):
    stored.upsert(create_keyed_df(spark, "a", "x" * 1_000))
    stored.upsert(create_keyed_df(spark, "x" * 1_000))
    broadcast_plan = get_physical_plan(
        replace(stored, max_broadcast_bytes=2_000).read()
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert "Broadcast" not in get_physical_plan(
        replace(stored, max_broadcast_bytes=1_000).read()
    )


@pytest.mark.parametrize(
    "sequence", [(), ("time",)], ids=["last written", "greatest time"]
)
@pytest.mark.parametrize("limit", [200, 10_000], ids=["few superseded", "few changed"])
def test_multi_batch_read_prunes_partitions_without_shuffling_values(
    spark, like_a_cluster, stored, sequence, limit
):
    stored = replace(stored, sequence=sequence, max_broadcast_bytes=limit)
    for value, keys in enumerate(["abc", "cdefg", "ghijk"]):
        stored.upsert(
            create_df(spark, ROW_SCHEMA, [(key, DAYS[value], value) for key in keys])
        )
    assert "value" not in get_shuffled_columns(stored.read())

    recent_df = stored.read_by_day().where(
        (F.col("day") > DAYS[0].date()) & (F.col("time") > DAYS[0])
    )
    scans = [
        node
        for node in get_physical_plan(recent_df).split("\n\n")
        if "value:int" in node
    ]
    pruning_pattern = r"(?s)PartitionFilters: \[isnotnull\(day.*GreaterThan\(time"
    assert len(scans) == 2 and all(re.search(pruning_pattern, scan) for scan in scans)
    assert_same_rows(
        recent_df.select("key", "value"), zip("cdefghijk", [1] * 4 + [2] * 5)
    )


@pytest.mark.parametrize(
    "sequence", [(), ("time",)], ids=["last written", "greatest time"]
)
def test_read_narrow_returns_current_rows_without_broadcast(spark, stored, sequence):
    stored = replace(stored, sequence=sequence)
    assert stored.read_narrow("value").isEmpty()
    stored.upsert(
        create_df(
            spark, ROW_SCHEMA, [("a", DAYS[2], 1), ("b", None, 2), ("c", None, 3)]
        )
    )
    stored.upsert(
        create_df(
            spark, ROW_SCHEMA, [("a", None, 4), ("b", DAYS[0], 5), ("b", DAYS[0], 6)]
        )
    )
    assert_same_rows(stored.read_narrow("value"), zip([1 if sequence else 4, 3, 5, 6]))
    assert "Broadcast" not in get_physical_plan(stored.read_narrow("value"))
    assert "value" not in get_shuffled_columns(stored.read_narrow("time"))


def test_snapshot_without_sequence_column_is_scanned_once(
    spark, like_a_cluster, stored
):
    stored = replace(stored, sequence=["value"])
    stored.replace(
        create_keyed_df(spark, "a", "a", "b", "c", "c", "", None).drop("value")
    )
    stored.upsert(create_keyed_df(spark, "a", "", None, value=2))
    stored.upsert(create_keyed_df(spark, "a", value=1))
    stored.upsert(
        create_df(spark, ROW_SCHEMA, [("a", None, 0), ("b", None, 0)]).drop("value")
    )

    expected_values = [
        ("a", 2),
        ("c", None),
        ("c", None),
        ("", 2),
        (None, None),
        (None, 2),
    ]
    expected = [(key, DAYS[0], value) for key, value in expected_values] + [
        ("b", None, None)
    ]
    assert_same_rows(stored.read(), expected)
    assert "LeftSemi" not in get_physical_plan(stored.read())


@pytest.mark.parametrize(
    "lacking", [[], ["value"]], ids=["whole sequence", "part of it"]
)
def test_stale_upsert_does_not_overwrite_newer_snapshot_row(spark, stored, lacking):
    stored = replace(stored, sequence=["time", "value"])
    stored.replace(create_df(spark, ROW_SCHEMA, [("a", DAYS[1], 0)]).drop(*lacking))
    stored.upsert(create_keyed_df(spark, "a", "b"))
    assert_same_rows(stored.read().drop("value"), [("a", DAYS[1]), ("b", DAYS[0])])


def test_compaction_preserves_sequence_column_missing_from_snapshot(spark, stored):
    stored = replace(stored, sequence=["value"])
    stored.replace(create_keyed_df(spark, "a").drop("value"))
    stored.upsert(create_keyed_df(spark, "a", value=2))
    stored.compact()
    stored.upsert(create_keyed_df(spark, "a", value=1))
    assert_same_rows(stored.read(), create_keyed_df(spark, "a", value=2))


def test_empty_upsert_creates_no_version(spark, stored):
    for keys in ("a", ""):
        stored.upsert(create_keyed_df(spark, *keys))
    assert len(list(Path(stored.path).glob("v*"))) == 1
    assert not list(Path(stored.path).glob("staging/*"))


def test_table_without_key_appends_and_reads_without_merge(spark, stored):
    stored = replace(stored, key=())
    for _ in range(2):
        stored.upsert(create_keyed_df(spark, "a"))
    assert "Join" not in get_physical_plan(stored.read()) and stored.read().count() == 2


@pytest.mark.parametrize("changed", ["ac", "d"], ids=["edits", "only an insert"])
def test_shuffle_merge_skips_unchanged_partitions(
    spark, like_a_cluster, stored, changed
):
    initial_rows = [
        ("a", DAYS[1], 0),
        ("b", DAYS[2], 0),
        ("c", None, 0),
        ("e", None, 0),
    ]
    stored.upsert(create_df(spark, ROW_SCHEMA, initial_rows))
    stored.upsert(create_keyed_df(spark, *changed, value=1))
    merged_df = replace(stored, max_broadcast_bytes=0).read()
    if changed == "d":
        assert "Join" not in get_physical_plan(merged_df)
    else:
        assert re.search(
            r"PartitionFilters: .*isnotnull\(day", get_physical_plan(merged_df)
        )
    unchanged_rows = [row for row in initial_rows if row[0] not in changed]
    assert_same_rows(merged_df, unchanged_rows + [(key, DAYS[0], 1) for key in changed])


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.upsert(create_keyed_df(spark, "a"))
    fails_on_b = F.assert_true(F.col("key") == "a").isNull()
    failing_df = create_keyed_df(spark, "a", "b").repartition(2).where(fails_on_b)
    for write in (stored.upsert, stored.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_same_rows(stored.read(), create_keyed_df(spark, "a"))


def test_detects_concurrent_writer(spark, stored, monkeypatch):
    listings = iter([[], ["v00000001-0b-snapshot"]])
    monkeypatch.setattr(folders, "names_in", lambda *_: next(listings))
    with pytest.raises(RuntimeError, match="another writer"):
        stored.replace(create_keyed_df(spark, "a"))


def test_compaction_repartitions_by_day_without_breaking_existing_readers(
    spark, stored
):
    stored.upsert(create_keyed_df(spark, "a", "b"))
    updated_rows = [("a", DAYS[1], 1), ("b", None, 1)]
    stored.upsert(create_df(spark, ROW_SCHEMA, updated_rows))
    pre_compaction_df = stored.read()
    for _ in range(2):
        stored.compact()

    assert_same_rows(pre_compaction_df, updated_rows)
    assert len(stored.superseded_paths()) == 2
    partitions = {path.name for path in Path(stored.path).glob("*-compacted/day=*")}
    assert partitions == {"day=2025-03-02", "day=__HIVE_DEFAULT_PARTITION__"}
    partition_df = stored.read_by_day().where(F.col("day") == date(2025, 3, 2))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(partition_df)
    assert_same_rows(partition_df.drop("day"), updated_rows[:1])


def test_compaction_preserves_concurrent_upserts_and_change_set_merge(
    spark, stored, monkeypatch
):
    def upsert_before_rename(*args) -> None:
        monkeypatch.undo()
        writer = replace(stored, max_change_sets=2)
        writer.upsert(create_keyed_df(spark, "c", "d", value=3))
        writer.upsert(create_keyed_df(spark, "d", value=4))
        folders.rename(*args)

    stored.upsert(create_keyed_df(spark, *"abcd", value=1))
    stored.upsert(create_keyed_df(spark, *"bcd", value=2))
    monkeypatch.setattr(folders, "rename", upsert_before_rename)
    stored.compact()
    assert_same_rows(stored.read().drop("time"), zip("abcd", (1, 2, 3, 4)))
    assert len(stored.superseded_paths()) == 3


def test_missing_table_reads_as_empty(stored):
    assert not stored.exists()
    assert stored.read().columns == stored.schema.names and stored.read().isEmpty()


def test_write_amplification_is_bounded_over_many_upserts():
    num_upserts, rewritten_bytes, versions = (
        3_000,
        0,
        VersionListing([Version(1, VersionKind.SNAPSHOT).name]),
    )

    def with_version(new_version: Version) -> VersionListing:
        return VersionListing(
            version.name
            for version in (versions.snapshot, *versions.change_sets, new_version)
        )

    for version_number in range(2, num_upserts + 2):
        versions = with_version(
            Version(version_number, VersionKind.CHANGES, key_bytes=1)
        )
        if len(versions.change_sets) >= KeyedTable.max_change_sets:
            to_merge = versions.worth_folding()
            merged_bytes = sum(version.key_bytes for version in to_merge)
            versions = with_version(
                Version(
                    version_number, VersionKind.FOLDED, to_merge[0].number, merged_bytes
                )
            )
            rewritten_bytes += merged_bytes
    assert sum(version.key_bytes for version in versions.change_sets) == num_upserts
    assert rewritten_bytes < 6 * num_upserts
