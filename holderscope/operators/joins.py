"""Many-to-one join and aggregation helpers for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLIMITED_PARTITIONS = 2**31 - 1

# A task can aggregate this many narrow rows in a few hundred megabytes of memory.
TARGET_ROWS_PER_PARTITION = 2_000_000


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], estimated_rows: int = 0
) -> DataFrame:
    """Hash-partition rows by the given keys.

    Uses more than ``spark.sql.shuffle.partitions`` partitions if ``estimated_rows`` requires it.
    """
    num_partitions = -(-estimated_rows // TARGET_ROWS_PER_PARTITION)
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any data.

    Adaptive query execution (AQE) only splits a skewed join partition if both sides read directly
    from a shuffle and nothing downstream relies on the join's partitioning. An adjacent
    aggregation on the same key would share the join's stage and prevent the split.
    """
    return rows.coalesce(UNLIMITED_PARTITIONS)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table whose size grows with the data.

    Spark broadcasts the table if it is below the session's broadcast threshold. Otherwise it
    shuffles both sides and splits skewed partitions.
    """
    return rows.join(clear_output_partitioning(table), list(keys), how)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables, allowing AQE to split skewed partitions."""
    return lookup_join(clear_output_partitioning(left).hint("merge"), right, keys, how)


def add_match_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's key is in ``table``, which may have duplicates."""
    distinct_keys = table.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, distinct_keys, keys).fillna(False, flag_col)


def lookup_by_date(
    rows: DataFrame, table: DataFrame, keys: Sequence[str] = ("rdate",)
) -> DataFrame:
    """Broadcast and left-join a table that stays small because its row count per date is fixed."""
    return rows.join(F.broadcast(table), list(keys), "left")


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str | Column], **aggregates: Column
) -> DataFrame:
    """Group by the keys and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates to each row. Avoids a window, which sends a whole group to one task."""
    return lookup_join(rows, aggregate_by_keys(rows, keys, **aggregates), keys)


def with_date_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all rows with the same report date."""
    return lookup_by_date(rows, aggregate_by_keys(rows, ["rdate"], **aggregates))
