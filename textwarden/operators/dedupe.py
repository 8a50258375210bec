"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in key))
    deduped = rows.groupBy(*key).agg(
        agg_func(payload, F.struct(*order)).alias("_chosen")
    )
    return deduped.select(
        *(name if name in key else f"_chosen.{name}" for name in rows.columns)
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to the ``order`` columns.

    Uses an aggregation instead of a window to handle skew: each task keeps one row per key before
    the shuffle, so a hot key costs no more than any other. Select only the columns you need first,
    as all of them are shuffled together.
    """
    return _select_row_per_key(rows, key, order, F.max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to ``order``; see ``last_per_key``."""
    return _select_row_per_key(rows, key, order, F.min_by)
