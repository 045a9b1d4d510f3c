"""Holder analytics per security: top holders, blockholders and common ownership."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.functions.numbers import square, sum_if
from holderscope.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    aggregate_by_keys,
    with_date_aggregates,
    with_group_aggregates,
)
from holderscope.operators.selection import select_top_n_per_key
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import filter_with_shares_outstanding
from holderscope.plans.panel import join_to_market_spine
from holderscope.sources.storage import materialize

BLOCK_STAKE = 0.05


def rank_holders(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each security's ``top_n`` holders with their share of its institutional holdings."""
    shares = holdings.select(*SECURITY_DATE_KEY, "mgrno", "shares_adj")
    order = [F.desc("shares_adj"), "mgrno"]
    largest_holders = select_top_n_per_key(
        shares, SECURITY_DATE_KEY, order, top_n, "holder_rank"
    )
    cumulative_window = Window.partitionBy(*SECURITY_DATE_KEY).orderBy("holder_rank")
    security_totals = aggregate_by_keys(
        shares, SECURITY_DATE_KEY, io_total=F.sum("shares_adj")
    )
    holder_share = F.col("shares_adj") / F.col("io_total")
    return largest_holders.join(security_totals, list(SECURITY_DATE_KEY)).select(
        *SECURITY_DATE_KEY,
        "holder_rank",
        "mgrno",
        "shares_adj",
        holder_share.alias("holder_share"),
        F.sum(holder_share).over(cumulative_window).alias("cumulative_share"),
    )


def count_blockholders(
    holdings: DataFrame, market: DataFrame, min_stake: float = BLOCK_STAKE
) -> DataFrame:
    """Count and sum stakes of at least ``min_stake`` per security-quarter.

    Also returns the largest stake, whether or not it meets the threshold.
    """
    holdings_with_tso = lookup_join(
        holdings.select(*SECURITY_DATE_KEY, "shares_adj"),
        filter_with_shares_outstanding(market),
        SECURITY_DATE_KEY,
        "inner",
    )
    stake = F.col("shares_adj") / F.col("tso")
    block_stats = aggregate_by_keys(
        clear_output_partitioning(holdings_with_tso),
        SECURITY_DATE_KEY,
        block_count=F.count_if(stake >= min_stake),
        block_ratio=sum_if(stake >= min_stake, stake),
        largest_stake=F.max(stake),
    )
    return (
        join_to_market_spine(block_stats, market).select(block_stats.columns).fillna(0)
    )


def compute_profit_weights(valued_holdings: DataFrame) -> DataFrame:
    """Compute the mean weight that a company's holders place on each other company's profits.

    The weights follow Backus, Conlon and Sinkinson (2021), "Common ownership in America".
    Their sum over all other companies requires only each manager's total stake, which avoids a
    pairwise join of securities.
    """
    per_security = aggregate_by_keys(
        with_group_aggregates(valued_holdings, REPORT_KEY, all_stakes=F.sum("stake")),
        SECURITY_DATE_KEY,
        stake_hhi=F.sum(square("stake")),
        elsewhere=F.sum(F.col("stake") * (F.col("all_stakes") - F.col("stake"))),
    )
    mean_weight = F.try_divide(F.col("elsewhere"), F.col("stake_hhi") * F.col("others"))
    return with_date_aggregates(
        materialize(per_security), others=F.count("*") - 1
    ).select(*SECURITY_DATE_KEY, "stake_hhi", mean_weight.alias("mean_profit_weight"))


def top_holders(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ten largest institutional holders per security and report date."""
    return rank_holders(Build.from_folder(spark, folder, period).held_by_position)


def blockholder_summary(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the count and combined stake of holders owning at least 5% of each security."""
    build = Build.from_folder(spark, folder, period)
    return count_blockholders(build.held, build.market)


def common_ownership_weights(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the mean common ownership profit weight for each held security and quarter."""
    return compute_profit_weights(Build.from_folder(spark, folder, period).valued)
