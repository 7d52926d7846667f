"""Source, checkpoint and trigger configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedledger.schemas import Schema
from feedledger.sources.tables import stream_parquet


@dataclass(frozen=True)
class StreamConfig:
    """Stream settings. ``every`` is the trigger interval, e.g. ``"1 minute"``; if unset, the stream stops once caught up."""

    source: str
    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return stream_parquet(spark, self.source, schema, self.files_per_batch)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
