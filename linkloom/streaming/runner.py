"""Helpers for running streaming jobs with exactly-once updates to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkloom.plans.lineage import materialize


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries. Call ``result`` to read its main table at any time."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries. The job can be restarted from its checkpoint."""
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as "1 minute".

    Without an interval, the query processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch, version)`` with the new or updated rows of each micro-batch.

    Versions start at 1; version 0 is reserved for a table's initial contents. After a failure,
    Spark retries the batch with the same version. A callback that reads tables at ``version - 1``
    and writes them at ``version`` is idempotent: a retry performs only the missing writes.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful operators require each batch to be consumed once and in full, even on a retry.
        process_batch(materialize(batch), batch_id + 1)

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    return start(writer, f"{path}/checkpoint", interval)
