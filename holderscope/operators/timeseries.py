"""Time series operators for panel data with gaps.

Inputs must have at most one row per entity and date, so the number of dates bounds the size of
each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holderscope.functions.dates import quarter_end, quarter_index
from holderscope.functions.numbers import to_indicator
from holderscope.operators.joins import repartition_by_keys, aggregate_by_keys


def entity_window(*entity_cols: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by report date."""
    return Window.partitionBy(*entity_cols).orderBy("rdate")


def quarter_range_window(
    entity_cols: Sequence[str], start: int, end: int
) -> WindowSpec:
    """Return a per-entity window from ``start`` to ``end`` quarters relative to the current row."""
    return (
        Window.partitionBy(*entity_cols)
        .orderBy(quarter_index("rdate"))
        .rangeBetween(start, end)
    )


def quarters_since_previous(*entity_cols: str) -> Column:
    """Return the calendar quarters since the entity's previous row, or null for its first row."""
    return quarter_index("rdate") - quarter_index(
        F.lag("rdate").over(entity_window(*entity_cols))
    )


def quarters_until_next(*entity_cols: str) -> Column:
    """Return the calendar quarters until the entity's next row, or null for its last row."""
    return quarter_index(
        F.lead("rdate").over(entity_window(*entity_cols))
    ) - quarter_index("rdate")


def is_run_start(*entity_cols: str) -> Column:
    """Return whether the row is the entity's first or follows a missing quarter."""
    return F.coalesce(quarters_since_previous(*entity_cols) > 1, F.lit(True))


def is_run_end(*entity_cols: str) -> Column:
    """Return whether the row is the entity's last or precedes a missing quarter."""
    return F.coalesce(quarters_until_next(*entity_cols) > 1, F.lit(True))


def lag_quarter(column: str, *entity_cols: str) -> Column:
    """Return the entity's value in the previous calendar quarter, or null if it is missing."""
    return F.when(
        quarters_since_previous(*entity_cols) == 1,
        F.lag(column).over(entity_window(*entity_cols)),
    )


def lead_quarter(column: str, *entity_cols: str) -> Column:
    """Return the entity's value in the next calendar quarter, or null if it is missing."""
    return F.when(
        quarters_until_next(*entity_cols) == 1,
        F.lead(column).over(entity_window(*entity_cols)),
    )


def pair_with_previous_quarter(
    df: DataFrame,
    entity_cols: Sequence[str],
    *value_cols: str,
    together: Sequence[str] = (),
    size: int = 0,
) -> DataFrame:
    """Pair previous and current quarter values as ``<value>_before`` and ``<value>_now``.

    Equivalent to a full outer join of quarter-end rows with the previous quarter's, in one shuffle.
    If ``together`` is given, the data is partitioned by those columns and the quarter's ``year``,
    which is also returned, so aggregating by them needs no further shuffle. Only Q4 rows are then
    shuffled twice. ``size`` is the estimated row count, used to keep those partitions small.

    Multiple rows per entity and date are allowed here; the maximum of each value is used.
    """
    if together:
        return _pair_within_years(df, entity_cols, value_cols, together, size)
    quarters = F.posexplode(F.array("rdate", quarter_end("rdate", 1))).alias(
        "_age", "rdate"
    )
    exploded = df.select(quarters, *value_cols, *entity_cols)
    aggregates = {
        f"{value_col}_{suffix}": F.max(F.when(F.col("_age") == lag, F.col(value_col)))
        for value_col in value_cols
        for suffix, lag in (("before", 1), ("now", 0))
    }
    return aggregate_by_keys(exploded, [*entity_cols, "rdate"], **aggregates)


def _pair_within_years(
    df: DataFrame,
    entity_cols: Sequence[str],
    value_cols: Sequence[str],
    keys: Sequence[str],
    size: int,
) -> DataFrame:
    """Pair quarters by pivoting each entity-year to five quarter ends, from the prior December."""
    year = F.year("rdate")
    quarter_offset = F.col("_end")
    years = F.sequence(year, year + to_indicator(F.quarter("rdate") == 4))
    exploded = df.withColumn("year", F.explode(years)).select(
        "year",
        *entity_cols,
        (quarter_index("rdate") - 4 * F.col("year")).alias("_end"),
        *value_cols,
    )
    aggregates = {
        f"{v}_{n}": F.max(F.when(quarter_offset == n, F.col(v)))
        for v in value_cols
        for n in range(5)
    }
    yearly = aggregate_by_keys(
        repartition_by_keys(exploded, [*keys, "year"], size),
        [*entity_cols, "year"],
        _filled=F.bit_or(F.expr("shiftleft(1, _end)")),
        **aggregates,
    )

    def build_quarter_struct(n: int) -> Column:
        offsets = (("before", n - 1), ("now", n))
        return F.struct(
            F.last_day(F.make_date("year", F.lit(3 * n), F.lit(1))).alias("rdate"),
            *(
                F.col(f"{v}_{offset}").alias(f"{v}_{suffix}")
                for v in value_cols
                for suffix, offset in offsets
            ),
            (F.col("_filled").bitwiseAND(0b11 << (n - 1)) > 0).alias("_has_row"),
        )

    quarters = F.inline(F.array(*map(build_quarter_struct, (1, 2, 3, 4))))
    return (
        yearly.select(*entity_cols, "year", quarters)
        .filter("_has_row")
        .drop("_has_row")
    )


def consecutive_run_id(*entity_cols: str) -> Column:
    """Return an ID for each run of consecutive quarters. Assumes one row per entity and quarter."""
    return quarter_index("rdate") - F.row_number().over(entity_window(*entity_cols))


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    entity_col: str,
    row_time: Column,
    fact_time: Column,
) -> DataFrame:
    """Join each row to its entity's latest fact record at or before ``row_time``.

    Both inputs are unioned and whole fact records are forward-filled, so each row matches at most
    one fact. Unmatched rows get nulls.
    """
    fact_cols = [name for name in facts.columns if name != entity_col]
    left = df.select(
        entity_col, row_time.alias("_time"), F.struct(*df.columns).alias("_row")
    )
    right = facts.select(
        entity_col, fact_time.alias("_time"), F.struct(*fact_cols).alias("_fact")
    )
    window = (
        Window.partitionBy(entity_col)
        .orderBy("_time", F.col("_fact").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_fact", F.last("_fact", ignorenulls=True).over(window))
        .filter(F.col("_row").isNotNull())
        .select("_row.*", "_fact.*")
    )
