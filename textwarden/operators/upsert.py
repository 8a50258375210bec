"""Keyed upserts as plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 256 * 1024**2
# Per-row overhead in a broadcast hash table, excluding the key text.
_ROW_OVERHEAD_BYTES = 64


def key_bytes(key: Sequence[str]) -> Column:
    """Return an aggregate that estimates the broadcast size of the ``key`` columns in bytes."""
    key_text = F.concat_ws("", *(F.col(name).cast("string") for name in key))
    return F.zeroifnull(F.sum(F.octet_length(key_text) + _ROW_OVERHEAD_BYTES))


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing all rows for each matching key.

    New keys are inserted and other existing rows are kept. Key columns must not be null. The size
    of the incoming keys is estimated first; if they can be broadcast, ``existing`` isn't shuffled.
    """
    incoming_keys = incoming.select(*key)
    if incoming_keys.agg(key_bytes(key)).first()[0] <= max_broadcast_bytes:
        incoming_keys = F.broadcast(incoming_keys)
    unchanged = existing.join(incoming_keys, list(key), "left_anti")
    return unchanged.select(*existing.columns).unionByName(
        incoming.select(*existing.columns)
    )


def drop_superseded(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rows for which ``other_df`` has a row with the same key and greater ``order`` values."""
    other_versions = other_df.select(
        *(F.col(name).alias(f"_rival_{name}") for name in key),
        F.struct(*order).alias("_order"),
    )
    key_conditions = [F.col(name) == F.col(f"_rival_{name}") for name in key]
    return df.join(
        other_versions,
        [*key_conditions, F.struct(*order) < F.col("_order")],
        "left_anti",
    )
