"""Manager trading classes and helpers for joining them to holdings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.functions.numbers import all_present
from holderscope.operators.joins import lookup_join, aggregate_by_keys

# Dedicated, quasi-indexing and transient investors.
TRADING_CLASSES = ("DED", "QIX", "TRA")
MANAGER_YEAR_KEY = ("mgrno", "year")


def class_column_name(prefix: str, trading_class: str) -> str:
    """Return the name of a per-class column, such as ``io_ded``."""
    return f"{prefix}_{trading_class.lower()}"


def filter_valid_classes(classes: DataFrame) -> DataFrame:
    """Keep rows with a non-null manager and year and a recognised trading class."""
    return classes.filter(
        all_present(*MANAGER_YEAR_KEY) & F.col("tqi").isin(*TRADING_CLASSES)
    )


def get_unambiguous_classes(classes: DataFrame) -> DataFrame:
    """Return the trading class of each manager-year, excluding those with conflicting classes."""
    class_bounds = aggregate_by_keys(
        filter_valid_classes(classes),
        MANAGER_YEAR_KEY,
        tqi=F.min("tqi"),
        other=F.max("tqi"),
    )
    return class_bounds.filter(F.col("tqi") == F.col("other")).drop("other")


def join_by_report_year(
    df: DataFrame, manager_years: DataFrame, how: str = "left"
) -> DataFrame:
    """Join manager-year attributes on the manager and the year of the report date."""
    with_year = df.withColumn("year", F.year("rdate"))
    return lookup_join(with_year, manager_years, MANAGER_YEAR_KEY, how).drop("year")


def with_class_counts(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``rows_ded``, ``rows_qix`` and ``rows_tra``, the manager-year's row count in each class.

    A manager listed twice in a year counts twice in the class ratios. Joining counts instead of the
    raw class rows avoids join fan-out, so duplicates do not affect other metrics.
    """
    counts = {
        class_column_name("rows", name): F.count_if(F.col("tqi") == name)
        for name in TRADING_CLASSES
    }
    joined = join_by_report_year(
        df, aggregate_by_keys(filter_valid_classes(classes), MANAGER_YEAR_KEY, **counts)
    )
    return joined.fillna(0, list(counts))


def class_share_aggregates() -> dict[str, Column]:
    """Return aggregates that sum adjusted shares per class over holdings with class counts."""
    return {
        class_column_name("shares", name): F.sum(
            F.col("shares_adj") * F.col(class_column_name("rows", name))
        )
        for name in TRADING_CLASSES
    }
