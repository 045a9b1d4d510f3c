"""Plain partitioned Parquet tables that support full overwrites and partition-level updates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holderscope.operators.joins import lookup_join
from holderscope.sources.completion import clear_completion_markers
from holderscope.sources.schemas import STRING
from holderscope.sources.storage import (
    StoragePath,
    create_literal_df,
    read_parquet_or_empty,
    save_parquet,
)

PARTITION_COLUMN = "part"

# Shuffle partitions are sized for a whole table, so a single quarter needs only a fraction of them.
QUARTERS_PER_TABLE = 16


def buckets_per_quarter(spark: SparkSession) -> int:
    """Return the number of task-sized buckets for one calendar quarter of a table."""
    return -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // QUARTERS_PER_TABLE)


def quarter_label(date_col: str) -> Column:
    """Format a date column as its calendar quarter, such as ``2024Q3``."""
    return F.concat(F.year(date_col), F.lit("Q"), F.quarter(date_col))


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A Parquet table partitioned by the ``partition`` expression.

    Each file is sorted by ``order``, so selective key lookups can skip most row groups.
    Concurrent writers are not supported. Any Parquet reader can read the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column
    order: Sequence[str] = ()

    @classmethod
    def by_quarter(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_col: str,
        sort_cols: Sequence[str] = (),
    ) -> Self:
        """Create a table partitioned by the calendar quarter of ``date_col``."""
        return cls(spark, path, schema, quarter_label(date_col), sort_cols)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        return self._scan()

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to."""
        return self._scan(self._parts(df))

    def replace(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire table with ``df``.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned by output file.
        """
        self._write(df, "static", gathered)

    def replace_partitions(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite only the partitions present in ``df``. Rerun the write if it is interrupted."""
        self._write(df, "dynamic", gathered)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, replacing all rows with the same key, which must determine the partition."""
        keys = df.select(*key_cols).distinct()
        self.revise(
            keys,
            lambda existing: lookup_join(existing, keys, key_cols, "anti").unionByName(
                df
            ),
        )

    def revise(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes``, applying ``merge_fn`` to their rows.

        The result is fully staged before any partition is overwritten, and a revision interrupted
        after staging is completed by the next one. Streaming callers pass ``batch_id`` so that a
        batch replayed after a restart is not merged twice.
        """
        self._publish_staged()
        if batch_id is not None and self._marker(f"_DONE-{batch_id}").exists():
            return
        partitions = self._parts(changes)
        if not partitions:
            return
        staged = save_parquet(
            merge_fn(self._scan(partitions)).to(self.schema), self._staging
        )
        for partition in set(partitions) - set(self._parts(staged)):
            if StoragePath(self.spark, self._folder(partition)).exists():
                self._marker(f"_EMPTY-{partition}").touch()
        self._marker(f"_READY-{batch_id}").touch()
        self._publish_staged()

    @property
    def _staging(self) -> str:
        return f"{self.path}/_revision/staged"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"

    def _marker(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._staging}/{name}")

    def _publish_staged(self) -> None:
        for ready_marker in self._marker("_READY-*").matches():
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(self._staging)
            )
            for empty_marker in self._marker("_EMPTY-*").matches():
                empty_df = create_literal_df(self.spark, [], self.schema)
                save_parquet(
                    empty_df, self._folder(empty_marker.removeprefix("_EMPTY-"))
                )
            self._marker(ready_marker).rename(ready_marker.replace("_READY", "_DONE"))

    def _scan(self, partitions: list[str] | None = None) -> DataFrame:
        schema = StructType([*self.schema, StructField(PARTITION_COLUMN, STRING)])
        df = read_parquet_or_empty(self.spark, self.path, schema)
        return (
            df
            if partitions is None
            else df.filter(F.col(PARTITION_COLUMN).isin(partitions))
        ).drop(PARTITION_COLUMN)

    def _parts(self, df: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in self._with_part(df)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self.partition.cast("string"))

    def _write(self, df: DataFrame, overwrite_mode: str, gathered: bool) -> None:
        clear_completion_markers(self.spark, self.path)
        with_partition = self._with_part(df.to(self.schema))
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        balanced_df = (
            with_partition
            if gathered
            else with_partition.hint("rebalance", PARTITION_COLUMN)
        )
        sorted_df = balanced_df.sortWithinPartitions(PARTITION_COLUMN, *self.order)
        writer = sorted_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode="overwrite", partitionBy=PARTITION_COLUMN)
