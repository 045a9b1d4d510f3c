"""Pipeline steps that transform raw monthly rows into the quarter-end market table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions import dates
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans import market
from holderscope.sources.tables import cast_to_source_schema, read_table, get_table_path


def _read_monthly_market(spark: SparkSession, folder: str) -> DataFrame:
    return cast_to_source_schema(
        read_table(spark, folder, "market_monthly"), "market_monthly"
    )


def typed_market_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly rows and cast them to the source schema, converting NaN to null."""
    return cast_to_source_schema(
        spark.read.parquet(get_table_path(folder, "market_monthly")), "market_monthly"
    )


def quote_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the six monthly columns used to compute the market metrics."""
    return _read_monthly_market(spark, folder).select(*market.QUOTE_COLUMNS)


def common_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rows for US common stocks across the full history."""
    return _read_monthly_market(spark, folder).filter(market.is_common_stock())


def period_rows(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the monthly rows within the period for all security types."""
    return _read_monthly_market(spark, folder).filter(period.contains("mthcaldt"))


def market_observations(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the eligible monthly rows with all derived columns."""
    return market.build_observations(
        read_table(spark, folder, "market_monthly"), period
    )


def month_ends(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Map each trading date to its calendar month end."""
    observations = market_observations(spark, folder, period)
    return observations.select(
        "permno", "mthcaldt", dates.month_end("mthcaldt").alias("mdate")
    )


def quarter_ends(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Map each trading date to its calendar quarter end."""
    return market_observations(spark, folder, period).select(
        "permno", "mthcaldt", "qdate"
    )


def adjusted_prices(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the split-adjusted price for each eligible row."""
    return market_observations(spark, folder, period).select("permno", "mthcaldt", "p")


def share_counts(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the split-adjusted shares outstanding for each eligible row."""
    return market_observations(spark, folder, period).select(
        "permno", "mthcaldt", "tso"
    )


def market_values(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the market value for each eligible row, in millions of dollars."""
    return market_observations(spark, folder, period).select("permno", "mthcaldt", "me")


def factor_effects(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return unadjusted market value and its relative drift from unequal price and share factors."""
    quotes = market.select_common_stock_quotes(
        _read_monthly_market(spark, folder), period
    )
    unadjusted_value = F.abs("mthprc") * F.col("shrout") / 1000
    drift = F.try_divide("mthcumfacshr", "mthcumfacpr") - 1
    return quotes.select(
        "permno", "mthcaldt", unadjusted_value.alias("raw_me"), drift.alias("drift")
    )


def last_months(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the latest observation per security and quarter, including its trading date."""
    return market.select_latest_per_quarter(market_observations(spark, folder, period))


def vintage_factors(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the quarter-end market table with columns renamed for the join to positions."""
    return market.key_by_vintage(
        market.build_quarterly_market(_read_monthly_market(spark, folder), period)
    )
