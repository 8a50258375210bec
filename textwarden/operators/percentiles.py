"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.operators.joins import lookup_join
from textwarden.operators.sequences import RangePartitionedWindow


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the ``count`` of non-null values and one named column per percentile for each key.

    Uses the nearest-rank method: the smallest value with at least the given percentage of values
    at or below it. Spark's built-in exact percentiles buffer an entire group in one task, so ranks
    are computed with a distributed running total instead.
    """
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    window = RangePartitionedWindow.of(counts, key, [value_col])
    group_sizes = window.rows.groupBy(*key).agg(F.sum("_ties").alias("count"))
    ranked = lookup_join(
        window.with_running_total("_rank", F.col("_ties")).rows, group_sizes, key
    )

    def build_percentile_expr(percent: int) -> Column:
        return F.min(
            F.when(F.col("_rank") * 100 >= F.col("count") * percent, F.col(value_col))
        )

    agg_exprs = (
        build_percentile_expr(percent).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*key, "count").agg(*agg_exprs)
