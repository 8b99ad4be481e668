"""Base class for the streaming jobs.

No job sets a watermark, so late-arriving rows are never dropped. Spark replays an unfinished
micro-batch from the checkpoint with the same batch ID, and writes are idempotent per batch ID, so a
restarted job neither loses nor double-counts rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.session import empty_df
from tastemill.sources.scratch import scratch_scope
from tastemill.sources.state import KeyedState
from tastemill.sources.stored import StoredTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one shared `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows to write. Called once per query start."""
        return stream_df

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the `_changes` stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all micro-batches written so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without `trigger_interval`, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query's session does not optimize skewed joins. Unioning the batch onto an
            # empty DataFrame from the job's session makes Spark plan it in that session instead.
            with scratch_scope(self.spark):
                self._store(
                    empty_df(self.spark, batch_df.schema).union(batch_df), batch_id
                )

        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the `result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema)

    def _state(
        self, name: str, schema: str, *key_cols: str, buckets: int = 1
    ) -> KeyedState:
        return KeyedState(
            self.spark, f"{self.folder}/{name}", schema, key_cols, buckets
        )
