"""Runner for streaming queries that apply batch operators through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickframe.sources.tables import StateTable

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval``, such as ``"60 seconds"``, it processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a failure."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def state(self, spark: SparkSession, name: str, schema: StructType) -> StateTable:
        """Return a table for cross-batch state, stored in the checkpoint and deleted with it."""
        return StateTable(spark, f"{self.checkpoint}/carried/{name}", schema)
