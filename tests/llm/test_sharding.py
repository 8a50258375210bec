"""Tests for lookup-table sharding. Inline test rows are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from tests.building import read_rows
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    create_corpus,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import queries
from textwarden.llm.sharding import ShardTable


def test_assigns_slots_round_robin_by_shard_preference():
    num_slots, shards, expected = 101, [2, 3, 11], {}
    preferences = {}
    for shard in shards:
        hash_high, hash_low = divmod(xxhash.xxh128_intdigest(str(shard)), 2**64)
        preferences[shard] = [
            (hash_high + rank * (hash_low % 100 + 1)) % num_slots
            for rank in range(num_slots)
        ]
    for shard in (shards * num_slots)[:num_slots]:
        expected[next(slot for slot in preferences[shard] if slot not in expected)] = (
            shard
        )
    assert dict(enumerate(ShardTable(shards[::-1], num_slots).owners())) == expected


def test_shards_are_balanced_and_removing_one_reassigns_few_other_slots():
    owners_before = ShardTable(range(64)).owners()
    owners_after = ShardTable(range(1, 64)).owners()
    assert set(Counter(owners_before).values()) == {1024, 1025}
    num_reassigned = sum(
        old not in (0, new) for old, new in zip(owners_before, owners_after)
    )
    assert num_reassigned < 0.01 * len(owners_before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1, 1], 7), ([1], 8), (range(9), 7)]
)
def test_rejects_invalid_shard_table_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_query_returns_every_document_from_its_shard(spark, sample):
    owners = ShardTable(range(queries.NUM_SHARDS)).owners()
    expected = []
    for row in read_rows(sample, "documents"):
        digest = xxhash.xxh64_digest(row["doc_id"].to_bytes(8, "little"), seed=42)
        slot = int.from_bytes(digest, signed=True) % len(owners)
        checksum = sha256(row["text"].encode()).hexdigest()
        expected.append((row["doc_id"], owners[slot], slot, checksum))
    assert_same_rows(queries.sharding(spark, sample), expected)


def test_shard_assignment_does_not_shuffle(spark):
    assert "hashpartitioning" not in get_physical_plan(
        ShardTable([1, 2], 7).place(spark.range(9), "id")
    )


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(
    spark, tmp_path
):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "long " * 500_000),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_with_ids(spark, rows), "shard", "SLOT"
    )
    sharded_df = ShardTable(range(5), 503).write(docs_df, str(tmp_path / "shards"))
    assert_same_rows(sharded_df.drop("shard", "slot"), rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 4


def test_handles_empty_input(spark, tmp_path):
    assert (
        ShardTable([0])
        .write(create_corpus(spark, []), str(tmp_path / "shards"))
        .isEmpty()
    )
