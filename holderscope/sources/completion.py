"""Marker files that record the period for which an output was fully built."""

from pyspark.sql import SparkSession

from holderscope.period import Period
from holderscope.sources.storage import StoragePath


def get_completion_marker(
    spark: SparkSession, path: str, period: Period
) -> StoragePath:
    """Return the path of the file that marks an output as complete for the period."""
    return StoragePath(spark, f"{path}/_COMPLETE_{period.start}_{period.end}")


def clear_completion_markers(spark: SparkSession, path: str) -> None:
    """Invalidate an output's completion markers. Call this before modifying its data."""
    for name in StoragePath(spark, f"{path}/_COMPLETE_*").matches():
        StoragePath(spark, f"{path}/{name}").rename(
            name.replace("_COMPLETE", "_OUTDATED")
        )
