"""Base class for streaming jobs.

No job sets a watermark, so late transactions are never dropped. Each job keeps its checkpoint and
its tables in one folder, and each table commits a batch at most once, so restarting a job on that
folder neither loses nor double-counts rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.session import settings_in_force
from creditloom.storage.keyed import UpsertTable
from creditloom.storage.scratch import checkpoint, scratch_scope
from creditloom.storage.tables import AppendTable

# State is never evicted, so it must be kept off-heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Materialises a stream as a table, one micro-batch at a time."""

    # The input table whose schema the stream is expected to match.
    input_name = "wallet_txns"
    # Jobs that aggregate in Spark's state store receive the rows updated by each batch.
    keeps_state = False
    # The output table, which is also the last table written in each batch.
    table: AppendTable | UpsertTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        """Update the job's tables with one micro-batch of transformed rows."""

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. '1 minute'), or if omitted, process the available input and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update" if self.keeps_state else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with settings_in_force(stream.sparkSession, self._state_settings()):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _state_settings(self) -> dict[str, str | int]:
        return {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }

    def _on_batch(self, rows: DataFrame, batch: int) -> None:
        with scratch_scope(self.spark):
            if self.keeps_state:
                # Evaluating the rows commits the state. This must happen exactly once, even for a replayed batch.
                rows = checkpoint(rows)
            if not self.table.has_reached(batch):
                self.apply_batch(rows, batch)
