"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.operators.joins import lookup_join
from holderscope.sources.schemas import DOUBLE

# Floating-point sums vary slightly with summation order; do not treat that as a change.
RELATIVE_TOLERANCE = 1e-12


def label_changes(
    before: DataFrame,
    after: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return ``after`` with a ``change_type`` of 'inserted', 'updated' or 'unchanged'.

    ``before`` must have one row per key. Only differences in ``compare_cols`` count as updates.
    """
    previous = before.select(*key_cols, F.struct(*compare_cols).alias("_before"))
    all_equal = reduce(
        and_,
        (
            _is_unchanged(name, after.schema[name].dataType == DOUBLE)
            for name in compare_cols
        ),
    )
    change_type = (
        F.when(F.isnull("_before"), "inserted")
        .when(all_equal, "unchanged")
        .otherwise("updated")
    )
    return lookup_join(after, previous, key_cols).select(
        *after.columns, change_type.alias("change_type")
    )


def get_changed_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after`` that are new or differ from ``before`` in any column."""
    value_cols = [name for name in after.columns if name not in key_cols]
    labelled = label_changes(before, after, key_cols, value_cols)
    return labelled.filter(F.col("change_type") != "unchanged").drop("change_type")


def _is_unchanged(col_name: str, use_tolerance: bool) -> Column:
    new = F.col(col_name)
    old = F.col("_before")[col_name]
    if use_tolerance:
        return new.eqNullSafe(old) | (
            F.abs(new - old) <= RELATIVE_TOLERANCE * F.abs(old)
        )
    return new.eqNullSafe(old)
