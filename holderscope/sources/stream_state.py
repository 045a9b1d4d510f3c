"""Streaming state stored as bucketed Parquet, so a batch processes only the buckets it affects."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holderscope.operators.joins import aggregate_by_keys
from holderscope.sources.saved_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    buckets_per_quarter,
    quarter_label,
)
from holderscope.sources.storage import StoragePath, create_literal_df


@dataclass(frozen=True, eq=False)
class StreamState:
    """A state store hash-bucketed by ``key``, within each calendar quarter of ``day`` if set.

    Buckets are double-buffered: a batch writes the inactive directory once, then commits a manifest
    with the batch ID and active slots, so a failure at any point leaves the previous state intact.
    The number of ``buckets`` is fixed by the first batch; by default it follows the session's
    shuffle partitions, like Spark's own streaming state.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    day: str | None = None
    buckets: int | None = None

    def read(self) -> DataFrame:
        """Read the full state as of the last committed batch."""
        return self._scan(self._last_record()["sides"])

    def keep_greatest(
        self, batch_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Run a :meth:`merge` that keeps one row per key, with the maximum of each other column.

        The aggregation and the write share a single shuffle by bucket.
        """
        max_aggs = {name: F.max(name) for name in self.schema.names if name not in keys}

        def merge_max(existing: DataFrame) -> DataFrame:
            combined = (
                existing.unionByName(batch_df)
                .withColumn(PARTITION_COLUMN, self.bucket())
                .repartition(PARTITION_COLUMN)
            )
            return (
                aggregate_by_keys(combined, [PARTITION_COLUMN, *keys], **max_aggs)
                if max_aggs
                else combined.distinct()
            )

        return self.merge(batch_df, merge_max, batch_id, gathered=True)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
        gathered: bool = False,
    ) -> DataFrame:
        """Rewrite the buckets affected by ``batch_df``, applying ``merge_fn`` to their rows.

        ``merge_fn`` must not leave any of them empty. A replayed batch is not merged again.
        The current contents of the affected buckets are returned in either case.
        """
        manifest = self._last_record()
        bucket = self.bucket()
        active_slots = manifest["sides"]
        affected_buckets = [
            name for (name,) in batch_df.select(bucket).distinct().collect()
        ]
        if affected_buckets and batch_id > manifest["batch"]:
            existing = self._scan(
                {
                    name: active_slots[name]
                    for name in affected_buckets
                    if name in active_slots
                }
            )
            active_slots |= {
                name: 1 - active_slots.get(name, 1) for name in affected_buckets
            }
            slot = bucket.isin(
                [name for name in affected_buckets if active_slots[name]]
            ).cast("int")
            table = PartitionedTable(
                self.spark, self.path, self.schema, F.concat_ws("-", bucket, slot)
            )
            table.replace_partitions(merge_fn(existing), gathered)
            manifest |= {"batch": batch_id, "file": 1 - manifest["file"]}
            self._record_file(manifest["file"]).write_text(json.dumps(manifest))
        return self._scan({name: active_slots[name] for name in affected_buckets})

    def bucket(self) -> Column:
        """Return an expression for each row's bucket name, such as ``2024Q3-17``."""
        bucket_id = F.pmod(F.xxhash64(self.key), F.lit(self._last_record()["buckets"]))
        return F.concat_ws(
            "-", *([quarter_label(self.day)] if self.day else []), bucket_id
        )

    def _last_record(self) -> dict:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = self.buckets or (
            buckets_per_quarter(self.spark) if self.day else num_partitions
        )
        manifests = [{"batch": -1, "file": 1, "buckets": num_buckets, "sides": {}}]
        for file in map(self._record_file, (0, 1)):
            # Ignore a manifest truncated by an interrupted write and fall back to the other one.
            with suppress(json.JSONDecodeError):
                manifests += [json.loads(file.read_text())] if file.exists() else []
        return max(manifests, key=lambda manifest: manifest["batch"])

    def _record_file(self, index: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_state-{index}.json")

    def _scan(self, active_slots: Mapping[str, int]) -> DataFrame:
        if not active_slots:
            return create_literal_df(self.spark, [], self.schema)
        paths = (
            f"{self.path}/{PARTITION_COLUMN}={name}-{slot}"
            for name, slot in active_slots.items()
        )
        return self.spark.read.schema(self.schema).parquet(*paths)
