"""An append-only Parquet table with one partition per streaming micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holderscope.sources.storage import read_parquet_or_empty, save_parquet


@dataclass(frozen=True, eq=False)
class BatchLog:
    """A log with idempotent appends: a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, skipping it if empty."""
        if not df.isEmpty():
            save_parquet(
                df.to(self.schema).hint("rebalance"), f"{self.path}/batch={batch_id}"
            )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_parquet_or_empty(self.spark, self.path, self.schema).drop("batch")
