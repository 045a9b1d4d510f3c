"""Manager portfolio analytics: size, concentration, active share and returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.holders import BLOCK_STAKE
from holderscope.functions.numbers import square, sum_if, weighted_mean
from holderscope.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    aggregate_by_keys,
    with_date_aggregates,
)
from holderscope.operators.selection import select_top_n_per_key
from holderscope.operators.timeseries import lead_quarter
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import filter_priced_securities


def describe_portfolios(
    valued_holdings: DataFrame, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """Compute portfolio size, value, concentration and block holdings per manager and quarter.

    If the holdings are already partitioned by columns that are functionally dependent on the
    report key, pass those columns as ``gathered_by`` to aggregate without repartitioning.
    """
    total_value = F.sum("value_usd")
    # Repartition first: a portfolio has few rows per partition, so shuffling partial aggregates
    # would cost more than shuffling the rows themselves.
    portfolio_stats = aggregate_by_keys(
        valued_holdings if gathered_by else valued_holdings.repartition(*REPORT_KEY),
        list(dict.fromkeys([*REPORT_KEY, *gathered_by])),
        holding_count=F.count("*"),
        portfolio_value=total_value,
        weight_hhi=F.sum(square("value_usd")) / square(total_value),
        mean_stake=F.avg("stake"),
        block_weight=sum_if(F.col("stake") >= BLOCK_STAKE, "value_usd") / total_value,
    )
    top10_holdings = select_top_n_per_key(
        valued_holdings.select(*REPORT_KEY, "value_usd"),
        REPORT_KEY,
        [F.desc("value_usd")],
        10,
    )
    top10_totals = aggregate_by_keys(
        top10_holdings, REPORT_KEY, top10_value=total_value
    )
    return portfolio_stats.join(top10_totals, list(REPORT_KEY), "left").select(
        *REPORT_KEY,
        "holding_count",
        "portfolio_value",
        "weight_hhi",
        (F.col("top10_value") / F.col("portfolio_value")).alias("top10_weight"),
        "mean_stake",
        "block_weight",
    )


def measure_active_share(valued_holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute active share: half the total absolute difference of portfolio and market weights.

    The measure follows Cremers and Petajisto (2009), "How active is your fund manager?". Both
    sets of weights sum to one, so it equals the sum of the overweights, which occur only in
    securities that the manager holds.
    """
    benchmark = with_date_aggregates(
        filter_priced_securities(market), market_value=F.sum("me")
    ).select(
        *SECURITY_DATE_KEY, (F.col("me") / F.col("market_value")).alias("market_weight")
    )
    active_weight = F.col("weight") - F.col("market_weight")
    return aggregate_by_keys(
        lookup_join(valued_holdings, benchmark, SECURITY_DATE_KEY),
        REPORT_KEY,
        active_share=sum_if(active_weight > 0, active_weight),
        market_coverage=F.sum("market_weight"),
    )


def compute_forward_returns(market: DataFrame) -> DataFrame:
    """Compute each security's price return to the next quarter end, excluding dividends."""
    prices = market.select(
        "permno",
        F.col("qdate").alias("rdate"),
        F.when(F.col("p") > 0, F.col("p")).alias("price"),
    )
    next_return = lead_quarter("price", "permno") / F.col("price") - 1
    return prices.select(*SECURITY_DATE_KEY, next_return.alias("next_return"))


def compute_portfolio_returns(
    valued_holdings: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each portfolio's quarterly buy-and-hold gross return, ignoring null returns."""
    has_return = F.isnotnull("next_return")
    return aggregate_by_keys(
        lookup_join(
            clear_output_partitioning(valued_holdings), returns, SECURITY_DATE_KEY
        ),
        REPORT_KEY,
        covered_count=F.count_if(has_return),
        covered_weight=sum_if(has_return, "value_usd") / F.sum("value_usd"),
        gross_return=weighted_mean(1 + F.col("next_return"), F.col("value_usd")),
    )


def manager_portfolios(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row of portfolio statistics per manager and quarter."""
    return describe_portfolios(Build.from_folder(spark, folder, period).valued)


def manager_active_share(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each portfolio's active share, which distinguishes indexers from stock pickers."""
    build = Build.from_folder(spark, folder, period)
    return measure_active_share(build.valued, build.market)


def quarterly_returns(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each security-quarter's split-adjusted price return over the following quarter."""
    returns = compute_forward_returns(Build.from_folder(spark, folder, period).market)
    return returns.withColumnRenamed("rdate", "qdate")


def manager_holding_returns(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each reported portfolio's buy-and-hold return over the next quarter."""
    build = Build.from_folder(spark, folder, period)
    return compute_portfolio_returns(
        build.valued, compute_forward_returns(build.market)
    )
