"""Helpers for running streaming queries with ``foreachBatch``."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from textwarden.sources.folders import limit_listing_parallelism

log = logging.getLogger(__name__)

# Takes a micro-batch and its batch id, writes it, and returns the number of rows written.
BatchWriter = Callable[[DataFrame, int], int]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a checkpoint location and an optional trigger interval.

    Without ``interval`` it processes all available input and returns, which suits a scheduled
    job. With one, such as ``"30 seconds"``, it polls for new input until it is stopped.
    """

    checkpoint: str
    interval: str | None = None

    def run(self, name: str, stream: DataFrame, write_batch: BatchWriter) -> None:
        """Write each batch. A failure stops the query and propagates; a restart retries the batch.

        Projections and filters in ``write_batch`` are not pushed down to the scan, so apply them
        to ``stream`` first.
        """

        def write_and_log(batch: DataFrame, batch_id: int) -> None:
            log.info(
                "%s: batch %d wrote %d rows",
                name,
                batch_id,
                write_batch(batch, batch_id),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(write_and_log).trigger(**trigger)
        with limit_listing_parallelism(stream.sparkSession):
            query = writer.option("checkpointLocation", self.checkpoint).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
