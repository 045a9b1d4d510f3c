"""Numeric expressions with explicit null and NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.expr(f"nanvl({column}, NULL)")


def all_present(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_positive(column: str) -> Column:
    """Return whether a raw value is positive. Excludes NaN, which Spark ranks above all numbers."""
    return F.expr(f"{column} IS NOT NULL AND {column} > 0 AND NOT isnan({column})")


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def square(value: Column | str) -> Column:
    """Return the square of the value."""
    column = F.col(value) if isinstance(value, str) else value
    return column * column


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def logit(proportion: Column) -> Column:
    """Return the log odds of a proportion strictly between 0 and 1."""
    return F.log(proportion / (1 - proportion))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two numeric arrays."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows that match the condition, returning zero if there are none."""
    return or_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean over rows with a non-null value and weight, or null if none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
