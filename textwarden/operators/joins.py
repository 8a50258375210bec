"""Join helpers that handle skewed keys and avoid shuffling unneeded text."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 8-byte hashes of this many keys make a broadcast table of about 250 MB.
MAX_BROADCAST_KEYS = 4_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key`` using null-safe equality.

    Use this when ``df`` may be skewed on the join key. Adaptive query execution splits a skewed
    partition only if both sides come directly from a shuffle, which is not the case when a plain
    join reuses an aggregation's partitioning. Null-safe keys are hashed differently from grouping
    keys, so ``lookup_df`` always gets its own shuffle and skew join handling applies.
    """
    key_aliases = {name: f"_fact_{name}" for name in key}
    condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi join on key hashes, ahead of an exact join.

    ``keys_df`` is counted first. If it has more than ``max_keys`` rows, nothing is broadcast and
    ``df`` is returned unchanged.
    """
    if keys_df.count() > max_keys:
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(*key) == F.col("_wanted"), "left_semi")
