"""Exact row numbers, quantiles and quantile bins using a distributed sort.

A window partitioned by quarter would sort each quarter in a single task. These operators use range
partitioning instead, which keeps partitions balanced regardless of group size.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holderscope.operators.joins import lookup_join, lookup_by_date, aggregate_by_keys
from holderscope.sources.schemas import BIGINT, INT, make_schema
from holderscope.sources.storage import checkpoint, create_literal_df


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a 1-based global row number, ascending by ``order_by``, which must be a unique key.

    The result is sorted both across and within partitions. Materialize floating-point sums before
    ordering by them: a task retry could round a sum differently and move its row to another range
    partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Collect one row per partition. IDs are consecutive within each, so an offset makes them global.
    partition_stats = sorted(
        aggregate_by_keys(
            partitioned, ["_range"], size=F.count("*"), first=F.min("_id")
        ).collect()
    )
    starts = accumulate((row.size for row in partition_stats), initial=1)
    offsets = create_literal_df(
        df.sparkSession,
        [
            (row["_range"], start - row.first)
            for row, start in zip(partition_stats, starts)
        ],
        make_schema(_range=INT, _shift=BIGINT),
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range", "left")
    return with_offsets.select(
        (F.col("_id") + F.col("_shift")).alias(output_col), *df.columns
    )


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    join_fn: Callable = lookup_by_date,
) -> DataFrame:
    """Add ``place``, the 1-based ascending row number within each group, and ``group_size``.

    ``join_fn`` joins the per-group statistics. Pass ``lookup_join`` if the number of groups grows
    with the data.
    """
    numbered = add_global_row_number(df, [*group_by, *order_by], "_number")
    group_stats = aggregate_by_keys(
        numbered, group_by, _first=F.min("_number"), group_size=F.count("*")
    )
    row_number = F.col("_number") - F.col("_first") + 1
    return join_fn(numbered, group_stats, group_by).select(
        *df.columns, row_number.alias("place"), "group_size"
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the sum of an integer ``value`` over the preceding rows in each group.

    ``bucket`` subdivides each group and must be non-decreasing in the sort order. A window
    partition holds either one bucket's rows or one group's bucket totals, so the ideal bucket count
    is about the square root of the group size.
    """
    input_cols = df.columns
    df = df.withColumns({"_section": bucket, "_value": value})
    bucket_keys = [*group_by, "_section"]

    def prefix_sum(keys: Sequence[str], sort_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(window) - F.col("_value")

    bucket_totals = aggregate_by_keys(df, bucket_keys, _value=F.sum("_value"))
    offsets = bucket_totals.select(
        *bucket_keys, prefix_sum(group_by, ["_section"]).alias("_start")
    )
    with_offsets = lookup_join(
        df.withColumn("before", prefix_sum(bucket_keys, order_by)),
        offsets,
        bucket_keys,
        "inner",
    )
    return with_offsets.select(
        *input_cols, (F.col("_start") + F.col("before")).alias("before")
    )


def quantile_rank(numerator: int, denominator: int) -> Column:
    """Return ``ceil(group_size * numerator / denominator)`` using exact integer arithmetic."""
    return F.expr(f"(group_size * {numerator} + {denominator - 1}) div {denominator}")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of :func:`add_group_row_number` to the value at the given rank."""
    return F.max(F.when(F.col("place") == rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate the output of :func:`add_group_row_number` to the exact median."""
    lower_rank = quantile_rank(1, 2)
    return (
        value_at_rank(value_col, lower_rank)
        + value_at_rank(value_col, F.col("group_size") + 1 - lower_rank)
    ) / 2


def lowest_rank(bins: int) -> Column:
    """Return the 0-based bin index, using the minimum rank for tied values."""
    return F.expr(f"{bins} * smaller div group_size")


def middle_rank(bins: int) -> Column:
    """Return the 0-based bin index, using the midpoint of the ranks for tied values."""
    return F.expr(f"{bins} * (2 * smaller + equal) div (2 * group_size)")


def assign_quantile_bins(
    df: DataFrame,
    id_col: str,
    value_col: str,
    bins: int,
    bin_rule: Callable[[int], Column],
    group_by: Sequence[str] = ("rdate",),
) -> DataFrame:
    """Add each row's quantile ``bin`` within its group, from 1 (smallest values) to ``bins``.

    Ties share a bin. The number of groups per report date must be fixed.
    """
    ranked = add_group_row_number(df, group_by, [value_col, id_col])
    value_counts = aggregate_by_keys(
        ranked,
        [*group_by, "group_size", value_col],
        smaller=F.min("place") - 1,
        equal=F.count("*"),
    )
    binned = value_counts.withColumn("bin", (bin_rule(bins) + 1).cast("int"))
    bin_bounds = aggregate_by_keys(
        binned, [*group_by, "bin"], _low=F.min(value_col), _high=F.max(value_col)
    )
    in_range = F.col(value_col).between(F.col("_low"), F.col("_high"))
    return (
        lookup_by_date(ranked, bin_bounds, group_by)
        .filter(in_range)
        .select(*df.columns, "bin")
    )


def find_nearest_by_value(
    df: DataFrame, candidates: DataFrame, id_col: str, value_col: str
) -> DataFrame:
    """Find the candidate ``nearest`` in value for each ID on the same report date.

    Dates without candidates are dropped, and ties go to the smallest ID. Both inputs are sorted
    together, so each row is only compared with the candidates immediately below and above it.
    """
    unique_candidates = aggregate_by_keys(
        candidates, ["rdate", value_col], **{id_col: F.min(id_col)}, offered=F.lit(1)
    )
    combined = unique_candidates.union(df.select("rdate", value_col, id_col, F.lit(0)))
    numbered = add_global_row_number(combined, combined.columns, "place")
    indexed = add_exclusive_prefix_sum(
        numbered, ["rdate"], F.shiftright("place", 16), ["place"], F.col("offered")
    )
    adjacent_indices = F.explode(F.array(F.col("before") - 1, "before"))
    queries = indexed.filter("offered = 0").withColumn("before", adjacent_indices)
    candidate_lookup = indexed.filter("offered = 1").select(
        "rdate", "before", id_col, value_col
    )
    candidate_lookup = candidate_lookup.toDF("rdate", "before", "other", "its")
    pairs = lookup_join(queries, candidate_lookup, ["rdate", "before"], "inner")
    closest = F.min(F.struct(F.abs(F.col("its") - F.col(value_col)), "other"))
    return aggregate_by_keys(pairs, [id_col, "rdate"], nearest=closest["other"])
