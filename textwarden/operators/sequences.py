"""Lag and running totals for keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import lookup_join
from textwarden.scratch import materialise

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Per-key window functions over ordered rows split into range partitions of similar size.

    A window partitioned by key alone sends all of a key's rows to one task. Partitioning by range
    and key spreads a hot key across tasks in proportion to its row count. Only the last key in a
    range can continue into the next, so one carry-over row per range is enough.
    """

    ranged: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedWindow:
        """Deduplicate and range-partition ``df`` on ``key`` and ``order``. Expects narrow rows."""
        # Range bounds come from sampled rows, so only the last range can be empty. The bounds vary
        # between evaluations, so materialise the result.
        partitioned = df.dropDuplicates([*key, *order]).repartitionByRange(*key, *order)
        materialised = materialise(
            partitioned.withColumn(_RANGE_COLUMN, F.spark_partition_id())
        )
        # Use one task per range; hash partitioning could co-locate several ranges of a hot key.
        num_partitions = max(1, len(materialised.inputFiles()))
        return cls(
            materialised.repartitionById(num_partitions, _RANGE_COLUMN),
            tuple(key),
            tuple(order),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.ranged.drop(_RANGE_COLUMN)

    def with_previous(self, name: str, value: Column) -> RangePartitionedWindow:
        """Add a column with the previous row's ``value``, or null for the first row of a key."""
        values = self.ranged.select(
            _RANGE_COLUMN, *self.key, *self.order, value.alias(_CARRY_COLUMN)
        )
        boundary_rows = last_per_key(
            values, [_RANGE_COLUMN], [*self.key, *self.order]
        ).drop(*self.order)
        window = self._window()
        is_first_row = F.row_number().over(window) == 1
        previous = F.when(is_first_row, F.col(_CARRY_COLUMN)).otherwise(
            F.lag(value).over(window)
        )
        return self._with_column(name, previous, boundary_rows)

    def with_running_total(self, name: str, value: Column) -> RangePartitionedWindow:
        """Add a per-key cumulative sum of the non-null ``value``, including the current row."""
        totals = self.ranged.groupBy(_RANGE_COLUMN, *self.key).agg(
            F.sum(value).alias(_CARRY_COLUMN)
        )
        boundary_rows = last_per_key(totals, [_RANGE_COLUMN], self.key).withColumn(
            _CARRY_COLUMN,
            F.sum(_CARRY_COLUMN).over(
                Window.partitionBy(*self.key).orderBy(_RANGE_COLUMN)
            ),
        )
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_column(
            name, F.sum(value).over(window) + F.zeroifnull(_CARRY_COLUMN), boundary_rows
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_RANGE_COLUMN, *self.key).orderBy(*self.order)

    def _with_column(
        self, name: str, column: Column, boundary_rows: DataFrame
    ) -> RangePartitionedWindow:
        # With one row per range, the broadcast size is bounded by the number of shuffle partitions.
        carry_over = F.broadcast(
            boundary_rows.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN) + 1)
        )
        joined = lookup_join(self.ranged, carry_over, [_RANGE_COLUMN, *self.key])
        return replace(self, ranged=joined.withColumn(name, column).drop(_CARRY_COLUMN))
