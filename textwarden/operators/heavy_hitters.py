"""Find frequent values with sketches, avoiding a shuffle of the rare ones."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m counters has an error below 4 / m times the total value count.
_ERROR_FACTOR = 4
# Merge sketches in two stages so that no single task receives all of them.
_MERGE_GROUPS = 256


def _sketched_counts(values: DataFrame, num_counters: int) -> DataFrame:
    size = F.lit(num_counters)
    sketches = (
        values.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("kind", "group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("value"), size).alias(
                "sketch"
            )
        )
        .groupBy("kind")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), size).alias(
                "sketch"
            )
        )
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), size)
    return sketches.select("kind", F.inline(top_k).alias("value", "count"))


def heavy_hitters(
    df: DataFrame,
    values_by_kind: Mapping[str, Column],
    min_support: float,
    max_error: float,
) -> DataFrame:
    """Find values estimated to occur in at least a ``min_support`` fraction of the rows.

    Returns ``kind``, ``value`` and ``estimated_rows``. ``values_by_kind`` maps each kind to an array
    column of the row's distinct values; nulls are ignored. Estimates are within ``max_error`` times
    the row count. An initial pass counts the values to size the sketch for that bound; Spark
    rejects sketches with more than a million counters.
    """
    non_null = {
        kind: F.array_compact(values) for kind, values in values_by_kind.items()
    }
    count_exprs = (
        F.zeroifnull(F.sum(F.array_size(values))) for values in non_null.values()
    )
    row_count, *value_counts = df.agg(F.count("*"), *count_exprs).first()
    num_counters = math.ceil(
        _ERROR_FACTOR * max(1, *value_counts) / (max_error * max(1, row_count))
    )

    values_map = F.map_from_arrays(F.lit(list(non_null)), F.array(*non_null.values()))
    values = df.select(F.explode(values_map).alias("kind", "values")).select(
        "kind", F.explode("values").alias("value")
    )
    frequent = _sketched_counts(values, num_counters).where(
        F.col("count") >= min_support * row_count
    )
    return frequent.withColumnRenamed("count", "estimated_rows")
