"""Ownership time series: point-in-time history, monthly as-of values and rolling statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.timeseries import as_of_join, quarter_range_window
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import build_monthly_market

# Managers have this many days after a quarter's end to file their holdings.
FILING_DEADLINE_DAYS = 45


def build_ownership_history(holdings: DataFrame) -> DataFrame:
    """Compute cumulative owners and shares per security-quarter at each vintage that adds holdings.

    Each row is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive), which is null
    for the latest row.
    """
    per_vintage = aggregate_by_keys(
        holdings,
        [*SECURITY_DATE_KEY, "fdate"],
        owners=F.count("*"),
        shares=F.sum("shares_adj"),
    )
    vintage_window = Window.partitionBy(*SECURITY_DATE_KEY).orderBy("fdate")
    return per_vintage.select(
        *SECURITY_DATE_KEY,
        F.col("fdate").alias("known_from"),
        F.lead("fdate").over(vintage_window).alias("known_until"),
        F.sum("owners").over(vintage_window).alias("numowners"),
        F.sum("shares").over(vintage_window).alias("io_total"),
    )


def join_lagged_ownership(
    monthly_market: DataFrame, panel: DataFrame, lag_days: int = FILING_DEADLINE_DAYS
) -> DataFrame:
    """As-of join each security-month to its latest panel row that is at least ``lag_days`` old.

    All measures come from that one row, including any nulls.
    """
    return as_of_join(
        monthly_market.select("permno", "mdate"),
        panel.select(*SECURITY_DATE_KEY, "numowners", "ior", "ioc_hhi", "dbreadth"),
        "permno",
        row_time=F.col("mdate"),
        fact_time=F.date_add("rdate", lag_days),
    )


def compute_rolling_ownership(panel: DataFrame, quarters: int = 8) -> DataFrame:
    """Compute the ownership ratio's quarter and year lags, rolling mean and standard deviation.

    Windows are measured in calendar quarters, so a gap is never filled by an older row.
    """
    trailing_window = quarter_range_window(["permno"], 1 - quarters, 0)
    return panel.select(
        *SECURITY_DATE_KEY,
        "ior",
        F.max("ior")
        .over(quarter_range_window(["permno"], -1, -1))
        .alias("ior_quarter_ago"),
        F.max("ior")
        .over(quarter_range_window(["permno"], -4, -4))
        .alias("ior_year_ago"),
        F.count("*").over(trailing_window).cast("int").alias("quarter_count"),
        F.avg("ior").over(trailing_window).alias("ior_mean"),
        F.stddev_samp("ior").over(trailing_window).alias("ior_stddev"),
    )


def ownership_point_in_time(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return point-in-time ownership at each vintage, for backtesting without look-ahead bias."""
    return build_ownership_history(Build.from_folder(spark, folder, period).held)


def monthly_ownership_asof(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each security-month with the latest ownership measures past their filing deadline."""
    build = Build.from_folder(spark, folder, period)
    monthly_market = build_monthly_market(build.tables["market_monthly"], period)
    return join_lagged_ownership(monthly_market, build.base_panel)


def ownership_rolling_stability(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the trailing two-year level and volatility of each security's ownership ratio."""
    return compute_rolling_ownership(
        Build.from_folder(spark, folder, period).base_panel
    )
