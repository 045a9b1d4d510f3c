"""Pipeline steps that transform raw positions into split-adjusted holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import is_positive
from holderscope.operators.joins import aggregate_by_keys
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import (
    MANAGER_YEAR_KEY,
    TRADING_CLASSES,
    join_by_report_year,
)
from holderscope.plans.holdings import HOLDING_KEY, assign_to_reports, map_to_securities
from holderscope.plans.identifiers import get_code_spans
from holderscope.sources.storage import materialize
from holderscope.sources.tables import read_table


def positive_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return positions with a positive share count."""
    return read_table(spark, folder, "positions").filter(is_positive("shares"))


def coded_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return identifier history rows that have both a code and a security."""
    return get_code_spans(read_table(spark, folder, "id_history"))


def code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (code, security) pairs."""
    return Build.from_folder(spark, folder).codes


def reported_positions(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join positions, as filed, to every report that uses their vintage."""
    calendar = materialize(Build.from_folder(spark, folder, period).calendar)
    return assign_to_reports(positive_positions(spark, folder), calendar)


def mapped_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Join positions to every security that their code maps to."""
    return map_to_securities(
        positive_positions(spark, folder), code_pairs(spark, folder)
    )


def kept_lines(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return position lines deduplicated by manager, vintage and security."""
    return Build.from_folder(spark, folder, period).lines


def lines_with_factors(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the deduplicated lines joined to the market data for their vintage."""
    return Build.from_folder(spark, folder, period).vintage_holdings.drop("shares_adj")


def split_adjustments(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each holding's reported shares, split factor and split-adjusted shares."""
    holdings = Build.from_folder(spark, folder, period).holdings
    return holdings.select(*HOLDING_KEY, "shares", "cfacshr", "shares_adj")


def tagged_holdings(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join valid holdings to each of their manager's classes, with a listing count per class."""
    build = Build.from_folder(spark, folder, period)
    listing_counts = aggregate_by_keys(
        build.tables["manager_classes"],
        [*MANAGER_YEAR_KEY, "tqi"],
        listings=F.count("*"),
    )
    return join_by_report_year(
        build.held.select(*HOLDING_KEY, "shares_adj"), listing_counts
    ).fillna(0, "listings")


def classified_holdings(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the tagged holdings that contribute to one of the three class ratios."""
    return tagged_holdings(spark, folder, period).filter(
        F.col("tqi").isin(*TRADING_CLASSES)
    )
