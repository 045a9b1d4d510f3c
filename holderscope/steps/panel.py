"""Pipeline steps from holdings to the panel. Each returns one row per security and report date."""

from pyspark.sql import DataFrame, SparkSession

from holderscope.functions.numbers import or_zero
from holderscope.operators.joins import aggregate_by_keys
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import class_share_aggregates
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.panel import (
    OWNERSHIP_COLUMNS,
    class_ratio_columns,
    join_to_market_spine,
    aggregate_security_totals,
)


def _select_metrics(
    spark: SparkSession, folder: str, period: Period, *columns: str
) -> DataFrame:
    return Build.from_folder(spark, folder, period).metrics.select(
        *SECURITY_DATE_KEY, *columns
    )


def _select_panel_columns(
    spark: SparkSession, folder: str, period: Period, *columns: str
) -> DataFrame:
    return Build.from_folder(spark, folder, period).base_panel.select(
        *SECURITY_DATE_KEY, *columns
    )


def holding_totals(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute all counts and sums over the holdings in a single aggregation."""
    return aggregate_security_totals(Build.from_folder(spark, folder, period).held)


def owner_counts(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the number of managers holding each security."""
    return _select_metrics(spark, folder, period, "numowners")


def possible_owners(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the number of potential holders, i.e. all managers reporting on each date."""
    return _select_metrics(spark, folder, period, "numinst")


def entrants_and_exits(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the counts of holders starting and ending a run of consecutive filings."""
    return _select_metrics(spark, folder, period, "newinst", "oldinst")


def shares_held(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the total split-adjusted shares held across all managers."""
    return _select_metrics(spark, folder, period, "io_total")


def squared_shares(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the sum of squared holdings used to compute concentration."""
    return _select_metrics(spark, folder, period, "io_ss")


def concentration(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the Herfindahl index across institutional holders."""
    return _select_metrics(spark, folder, period, "ioc_hhi")


def staying_owners(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the number of holders that file again in the next quarter."""
    return _select_metrics(spark, folder, period, "d_owner")


def earlier_terms(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return filer and continuing-holder counts from the previous date the security was held."""
    return _select_metrics(spark, folder, period, "lag_numinst", "lag_d_owner")


def breadth_changes(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the change in breadth of ownership."""
    return _select_metrics(spark, folder, period, "dbreadth")


def metrics_on_spine(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join the metrics to the market spine, keeping security-quarters with no holdings."""
    return Build.from_folder(spark, folder, period).base_panel.drop(*OWNERSHIP_COLUMNS)


def shares_or_zero(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the shares held as used in the ratios, defaulting to zero when none are reported."""
    totals = _select_panel_columns(spark, folder, period, "io_total")
    return totals.withColumn("shares_held", or_zero("io_total"))


def owned_fractions(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the fraction of shares outstanding held by institutions."""
    return _select_panel_columns(spark, folder, period, "ior")


def quality_flags(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the data quality flags for missing ownership and ownership above 100%."""
    return _select_panel_columns(spark, folder, period, "io_missing", "io_g1")


def missing_flags(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return total shares held and the derived flag for securities with no reported holdings."""
    return _select_panel_columns(spark, folder, period, "io_total", "io_missing")


def above_one_flags(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ownership ratio and the derived flag for holdings above shares outstanding."""
    return _select_panel_columns(spark, folder, period, "ior", "io_g1")


def shares_by_class(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the split-adjusted shares held by each trading class."""
    holdings = Build.from_folder(spark, folder, period).held_with_classes
    return aggregate_by_keys(holdings, SECURITY_DATE_KEY, **class_share_aggregates())


def classes_on_spine(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join the class totals to the market spine, keeping security-quarters with no holdings."""
    market = Build.from_folder(spark, folder, period).market
    return join_to_market_spine(shares_by_class(spark, folder, period), market)


def ratios_by_class(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the fraction of shares outstanding held by each trading class."""
    return Build.from_folder(spark, folder, period).panel.select(
        *SECURITY_DATE_KEY, *class_ratio_columns()
    )
