"""Test the generic operators against plain Python results on skewed data."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, get_physical_plan
from textwarden.operators import components
from textwarden.operators.components import connected_components
from textwarden.operators.dedupe import first_per_key, last_per_key
from textwarden.operators.heavy_hitters import heavy_hitters
from textwarden.operators.joins import lookup_join, prefilter_by_keys
from textwarden.operators.parallelism import repartition_if_underutilised
from textwarden.operators.paths import hop_counts
from textwarden.operators.percentiles import exact_percentiles
from textwarden.operators.sequences import RangePartitionedWindow
from textwarden.operators.upsert import upsert

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROW_SCHEMA = "key string, time int, value int"


def generate_skewed_rows(num_rows: int = 900) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 10 + [f"k{i}" for i in range(20)]
    return [(rng.choice(keys), time, rng.randint(-50, 400)) for time in range(num_rows)]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_df(
        spark, ROW_SCHEMA, [("a", 1, 5), ("a", 2, None), ("a", 2, None), (None, 1, 7)]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["time"]), [("a", 2, None), (None, 1, 7)]
    )
    assert_same_rows(first_per_key(df, ["key"], ["time"]), [("a", 1, 5), (None, 1, 7)])


@pytest.mark.parametrize("limit", [100, 1_000])
def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_rows(spark, limit):
    target_df = create_df(spark, ROW_SCHEMA, [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)])
    updates = [("a", 0, None), ("c", 1, 4)]
    merged_df = upsert(target_df, create_df(spark, ROW_SCHEMA, updates), ["key"], limit)
    assert ("Broadcast" in get_physical_plan(merged_df)) == (limit == 1_000)
    assert_same_rows(merged_df, [("b", 1, 3), *updates])


def test_lag_and_running_total_span_range_partitions(spark):
    rows = generate_skewed_rows()
    expected = []
    previous = {}
    totals = Counter()
    for key, time, value in rows:
        totals[key] += value
        expected.append((key, time, value, previous.get(key), totals[key]))
        previous[key] = value
    window = RangePartitionedWindow.of(
        create_df(spark, ROW_SCHEMA, rows + rows[:50]), ["key"], ["time"]
    )
    value = F.col("value")
    result = window.with_previous("previous", value).with_running_total("total", value)
    assert_same_rows(result.rows, expected)
    partitioned_rows = result.rows.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in partitioned_rows).values()) < len(rows) / 5


def test_exact_percentiles(spark):
    rows = generate_skewed_rows()
    values_by_key = defaultdict(list)
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    for key, _, value in rows:
        values_by_key[key].append(value)
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    with_nulls_df = create_df(
        spark, ROW_SCHEMA, [*rows, ("hot", 0, None), ("only null", 0, None)]
    )
    assert_same_rows(
        exact_percentiles(with_nulls_df, ["key"], "value", percentiles), expected
    )


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(40_000, numPartitions=8).withColumn("key", join_key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 4_000,
        36_000: 36_000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("max_keys, expected", [(3, [2, 4]), (2, range(6))])
def test_prefilter_broadcasts_only_within_key_limit(spark, max_keys, expected):
    keys_df = create_df(spark, "id long", [(2,), (4,), (4,)])
    filtered_df = prefilter_by_keys(spark.range(6), keys_df, ["id"], max_keys)
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (max_keys == 3)
    assert_same_rows(filtered_df, zip(expected))


@pytest.mark.parametrize("row_groups", [1, 500])
def test_repartitions_only_scans_with_few_row_groups(
    spark, settings, tmp_path, row_groups
):
    settings({"spark.sql.files.openCostInBytes": "1"})
    path = str(tmp_path / "rows.parquet")
    pq.write_table(
        pa.table({"id": range(100_000)}), path, row_group_size=100_000 // row_groups
    )
    is_shuffled = "Exchange" in get_physical_plan(
        repartition_if_underutilised(spark.read.parquet(path), "id")
    )
    assert is_shuffled == (
        row_groups == 1 and spark.sparkContext.defaultParallelism > 1
    )


@pytest.mark.parametrize("nodes_per_task", [8, 1_000])
def test_connected_components_of_chain_star_and_cycle(
    spark, settings, monkeypatch, nodes_per_task
):
    monkeypatch.setattr(components, "_NODES_PER_TASK", nodes_per_task)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    nodes = [f"n{i}" for i in range(260)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
    ]
    edges += [(star[0], node) for node in star] * 2
    result_df = connected_components(
        create_df(spark, "a string, b string", sorted(edges)), "a", "b"
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def test_hop_counts_agree_for_single_task_and_join_methods(spark):
    def make_chain_edges(graph_id: int, length: int) -> list[tuple]:
        nodes = [None, *map(str, range(1, length + 1))]
        extra_edges = [(nodes[-1], "2"), ("lost", "3"), ("x", "y"), ("y", "x")]
        return [(graph_id, *edge) for edge in (*zip(nodes, nodes[1:]), *extra_edges)]

    lengths = {1: 40, 2: 5}
    edges = [
        edge
        for graph_id, length in lengths.items()
        for edge in make_chain_edges(graph_id, length)
    ]
    result_df = hop_counts(
        create_df(spark, "graph int, origin string, target string", edges), 10
    )
    expected = [
        (graph_id, str(n), n)
        for graph_id, length in lengths.items()
        for n in range(1, length + 1)
    ]
    assert_same_rows(result_df, expected)


def test_heavy_hitters_when_cardinality_exceeds_counters(spark):
    id_col = F.col("id")
    rare_value = F.col("id").cast("string")
    value = (
        F.when(id_col % 3 == 0, "hot").when(id_col % 30 == 1, "").otherwise(rare_value)
    )
    columns_by_kind = {
        "value": F.array(value),
        "nothing": F.lit(None).cast("array<string>"),
    }
    result_rows = heavy_hitters(
        spark.range(90_000), columns_by_kind, 0.02, 0.005
    ).collect()
    estimates = {row.value: row.estimated_rows for row in result_rows}
    assert estimates == pytest.approx({"hot": 30_000, "": 3_000}, abs=90_000 * 0.005)
