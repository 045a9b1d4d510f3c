"""Base class for streaming jobs that read a landing folder and process it in micro-batches."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holderscope.sources.schemas import SOURCE_SCHEMAS
from holderscope.sources.tables import get_table_path


class StreamJob(ABC):
    """Merges each micro-batch into tables under ``output``, which also holds the checkpoint.

    Spark replays the last batch on restart, so :meth:`apply` must be idempotent.
    """

    sources: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def follow(
        self, folder: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start or resume the job, streaming Parquet files from the tables in a source folder."""
        streams = (
            self.spark.readStream.schema(SOURCE_SCHEMAS[source])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(get_table_path(folder, source))
            for source in self.sources
        )
        return self.start(*streams, interval=interval)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on the given streams, one per entry in ``sources``.

        With a trigger ``interval`` such as "10 minutes", the query runs until stopped. Otherwise
        it processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.combine(*streams)
            .writeStream.option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream to process. Jobs with multiple sources must override this."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the persisted tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last processed batch."""
