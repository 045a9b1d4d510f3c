"""Attribution of manager returns to style and stock selection.

The benchmarks follow Daniel, Grinblatt, Titman and Wermers (1997), "Measuring mutual fund
performance with characteristic-based benchmarks", with size and momentum as the characteristics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.portfolios import compute_forward_returns
from holderscope.functions.numbers import sum_if, weighted_mean
from holderscope.operators.joins import lookup_join, lookup_by_date, aggregate_by_keys
from holderscope.operators.ranking import lowest_rank, assign_quantile_bins
from holderscope.operators.timeseries import quarter_range_window
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.sources.storage import materialize

QUINTILES = 5
MOMENTUM_QUARTERS = 4
BENCHMARK_KEYS = ("rdate", "size_bin", "bin")


def compute_style_benchmarks(market: DataFrame) -> DataFrame:
    """Return each security's ``next_return`` and its size and momentum ``benchmark`` return.

    Securities are sorted into quintiles by market value, and within each by the past year's price
    change. Securities without a forward return are included in the sort to avoid look-ahead bias.
    """
    year_ago_window = quarter_range_window(
        ["permno"], -MOMENTUM_QUARTERS, -MOMENTUM_QUARTERS
    )
    priced = market.filter("p > 0").withColumnRenamed("qdate", "rdate")
    characteristics = (
        priced.withColumn("momentum", F.col("p") / F.max("p").over(year_ago_window))
        .filter("tso > 0 AND momentum IS NOT NULL")
        .select(*SECURITY_DATE_KEY, "me", "momentum")
    )
    size_binned = assign_quantile_bins(
        characteristics, "permno", "me", QUINTILES, lowest_rank
    )
    size_binned = materialize(size_binned.withColumnRenamed("bin", "size_bin"))
    style_binned = assign_quantile_bins(
        size_binned, "permno", "momentum", QUINTILES, lowest_rank, BENCHMARK_KEYS[:2]
    )
    with_returns = materialize(
        lookup_join(
            style_binned,
            compute_forward_returns(market).dropna(),
            SECURITY_DATE_KEY,
            "inner",
        )
    )
    benchmarks = aggregate_by_keys(
        with_returns,
        BENCHMARK_KEYS,
        benchmark=weighted_mean(F.col("next_return"), F.col("me")),
    )
    with_benchmarks = lookup_by_date(with_returns, benchmarks, BENCHMARK_KEYS)
    return with_benchmarks.select(*SECURITY_DATE_KEY, "next_return", "benchmark")


def attribute_returns(valued_holdings: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Compute each portfolio's style and selection returns over holdings that have a benchmark.

    ``covered_weight`` is those holdings' share of the portfolio value.
    """
    value = F.col("value_usd")
    benchmark = F.col("benchmark")
    return aggregate_by_keys(
        lookup_join(valued_holdings, benchmarks, SECURITY_DATE_KEY),
        REPORT_KEY,
        covered_weight=sum_if(benchmark.isNotNull(), value) / F.sum(value),
        style_return=weighted_mean(benchmark, value),
        selection_return=weighted_mean(F.col("next_return") - benchmark, value),
    ).dropna(subset="style_return")


def manager_return_attribution(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Attribute each manager's next-quarter return to style and stock selection."""
    build = Build.from_folder(spark, folder, period)
    return attribute_returns(build.valued, compute_style_benchmarks(build.market))
