"""Document sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts therefore differ by at most one, and
adding or removing a shard moves few documents between the others. A document is assigned by hashing
its key to a slot and looking that slot up in the broadcast table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this size the table takes about 50 MB and supports 20,000 shards with 100 slots each.
_MAX_SLOTS = 2**21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


@dataclass(frozen=True)
class ShardTable:
    """A Maglev lookup table of size ``slots`` for the shard ids in ``shards``.

    Keep ``slots`` fixed when adding or removing shards, and at least 100 times the shard count.
    """

    shards: Sequence[int]
    slots: int = 65_537

    def __post_init__(self):
        if self.slots > _MAX_SLOTS or not _is_prime(self.slots):
            raise ValueError(
                f"the number of slots must be a prime of at most {_MAX_SLOTS}"
            )
        if not 0 < len(set(self.shards)) == len(self.shards) <= self.slots:
            raise ValueError(
                "shards must be distinct, at least one and no more than the slots"
            )

    def owners(self) -> list[int]:
        """Return the shard assigned to each slot."""
        # The table size is prime, so any step size visits every slot.
        next_slot, step = {}, {}
        for shard in self.shards:
            high, low = divmod(xxhash.xxh128_intdigest(str(shard).encode()), 2**64)
            next_slot[shard], step[shard] = (
                high % self.slots,
                low % (self.slots - 1) + 1,
            )
        slot_to_shard = [None] * self.slots
        for shard in islice(cycle(sorted(self.shards)), self.slots):
            while slot_to_shard[next_slot[shard]] is not None:
                next_slot[shard] = (next_slot[shard] + step[shard]) % self.slots
            slot_to_shard[next_slot[shard]] = shard
        return slot_to_shard

    def place(self, documents: DataFrame, key: Column | str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns without a shuffle.

        Assignment depends only on the key, not the text. Rows with equal keys, including null keys
        and duplicate rows, go to the same shard. Existing columns with these names are replaced,
        and empty input returns no rows.
        """
        assignments = {
            "slot": range(self.slots),
            "shard": pa.array(self.owners(), pa.int32()),
        }
        lookup_table = F.broadcast(
            documents.sparkSession.createDataFrame(pa.table(assignments))
        )
        with_slot = documents.withColumn(
            "slot", F.pmod(F.xxhash64(key), F.lit(self.slots))
        )
        return with_slot.drop("shard").join(lookup_table, "slot")

    def write(
        self, documents: DataFrame, path: str, key: Column | str = "doc_id"
    ) -> DataFrame:
        """Write Parquet partitioned by shard to a new directory at ``path``, and read it back.

        Rows in each file are sorted by slot, which gives a deterministic pseudorandom order. A
        shard too large for one task, e.g. due to a hot key, is split across several tasks.
        """
        sharded = self.place(documents, key)
        rebalanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "slot"
        )
        rebalanced.write.partitionBy("shard").parquet(path)
        return documents.sparkSession.read.schema(sharded.schema).parquet(path)
