"""Top-N selection per group, with map-side pruning before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(df.columns)


def select_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows for each key in the given order, with a 1-based rank.

    Spark also applies the limit map-side, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def select_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return select_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
