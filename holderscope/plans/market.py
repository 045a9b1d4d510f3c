"""Monthly and quarterly split-adjusted market data for US common stocks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.dates import is_quarter_end, month_end, quarter_end
from holderscope.functions.measures import (
    adjusted_price,
    adjusted_shares_outstanding,
    market_value,
)
from holderscope.functions.numbers import all_present, nan_to_null
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.selection import select_max_per_key
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.sources.tables import read_table

# Codes that identify ordinary shares of a corporation incorporated in the United States.
COMMON_STOCK_FILTERS = {
    "sharetype": ("NS",),
    "securitytype": ("EQTY",),
    "securitysubtype": ("COM",),
    "usincflg": ("Y",),
    "issuertype": ("ACOR", "CORP"),
}
QUOTE_COLUMNS = (
    "permno",
    "mthcaldt",
    "shrout",
    "mthprc",
    "mthcumfacpr",
    "mthcumfacshr",
)
MARKET_VALUE_COLUMNS = ("cfacshr", "p", "tso", "me")

# Ordering for the latest observation per month or quarter: the date, then tie-breakers.
RECENCY_COLUMNS = ("mthcaldt", "tso", "p", "cfacshr")


def is_common_stock() -> Column:
    """Return a predicate for monthly rows of US common stocks. Codes must match exactly."""
    return reduce(
        and_, (F.col(name).isin(*codes) for name, codes in COMMON_STOCK_FILTERS.items())
    )


def select_common_stock_quotes(monthly: DataFrame, period: Period) -> DataFrame:
    """Filter to the period's common-stock rows and select the columns the pipeline uses."""
    return monthly.filter(is_common_stock() & period.contains("mthcaldt")).select(
        *QUOTE_COLUMNS
    )


def build_observations(monthly: DataFrame, period: Period) -> DataFrame:
    """Return eligible monthly rows with their quarter, adjusted price, shares and market value."""
    # Filter qdate here: joins would infer these predicates on only some branches, preventing scan reuse.
    return (
        select_common_stock_quotes(monthly, period)
        .select(
            "permno",
            quarter_end("mthcaldt").alias("qdate"),
            "mthcaldt",
            nan_to_null("mthcumfacshr").alias("cfacshr"),
            adjusted_price().alias("p"),
            adjusted_shares_outstanding().alias("tso"),
        )
        .withColumn("me", market_value())
        .filter(all_present("permno", "qdate") & is_quarter_end("qdate"))
    )


def select_latest_per_quarter(observations: DataFrame) -> DataFrame:
    """Return the entire latest row per security and quarter, even if its values are null."""
    return select_max_per_key(observations, ["permno", "qdate"], RECENCY_COLUMNS)


def build_quarterly_market(monthly: DataFrame, period: Period) -> DataFrame:
    """Build one row per security and quarter. A stock delisted in October uses that row for Q4."""
    return select_latest_per_quarter(build_observations(monthly, period)).drop(
        "mthcaldt"
    )


def build_monthly_market(monthly: DataFrame, period: Period) -> DataFrame:
    """Build one row per security and month, dated at calendar month end. Gaps are not filled."""
    observations = build_observations(monthly, period).withColumn(
        "mdate", month_end("mthcaldt")
    )
    latest = select_max_per_key(observations, ["permno", "mdate"], RECENCY_COLUMNS)
    return latest.select("permno", "mdate", "qdate", *MARKET_VALUE_COLUMNS)


def key_by_vintage(market: DataFrame) -> DataFrame:
    """Rename ``qdate`` to ``fdate`` so that quarterly rows can be joined on vintage date."""
    return market.withColumnRenamed("qdate", "fdate")


def build_quote_histories(market: DataFrame) -> DataFrame:
    """Build one ``quotes`` map per security, from quarter end to ``cfacshr``, ``p`` and ``tso``."""
    quote = F.struct("qdate", F.struct("cfacshr", "p", "tso"))
    quotes = F.map_from_entries(F.sort_array(F.collect_list(quote)))
    # Reduce shuffle size: raw rows are smaller than partial lists, and sorted maps than unsorted.
    return aggregate_by_keys(market.repartition("permno"), ["permno"], quotes=quotes)


def filter_with_shares_outstanding(market: DataFrame) -> DataFrame:
    """Return security-quarters with positive shares outstanding, keyed by report date."""
    return market.filter("tso > 0").withColumnRenamed("qdate", "rdate")


def filter_priced_securities(market: DataFrame) -> DataFrame:
    """Return security-quarters with positive shares outstanding and price, keyed by report date."""
    return filter_with_shares_outstanding(market).filter("p > 0")


def market_month_ends(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the split-adjusted monthly market table from a source folder."""
    return build_monthly_market(read_table(spark, folder, "market_monthly"), period)
