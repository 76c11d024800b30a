"""Streaming sinks and helpers for starting, awaiting and stopping queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.scratch import discard, materialize

# Called with a micro-batch and its id. The last batch may be replayed after a restart.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunningJob:
    """A handle to a streaming job's queries. ``result()`` reads the output written so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop them all and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Outputs:
    """A streaming job's output directory and trigger interval.

    Without an ``interval``, queries process all available data and then terminate.
    """

    out_dir: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append ``df`` to the Parquet directory ``name`` with exactly-once semantics."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.path(name)), name
        )

    def on_updates(
        self, df: DataFrame, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with the aggregate rows updated by each micro-batch."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(handler), name
        )

    def on_new_rows(
        self, df: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Materialize each micro-batch and pass it to ``handler`` in the job's own session.

        Unlike a stateful query's session, it uses adaptive query execution to handle skewed joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df, "batch", reader=df.sparkSession)
            try:
                handler(materialized_df, batch_id)
            finally:
                discard(materialized_df)

        return self._start(
            df.writeStream.outputMode(mode).foreachBatch(process_batch), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.path(f"checkpoints/{name}")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )
