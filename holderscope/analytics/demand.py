"""Institutional demand persistence and stock price fragility."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.portfolios import compute_forward_returns
from holderscope.analytics.trading import MIN_TRADERS, position_changes
from holderscope.functions.dates import quarter_index
from holderscope.functions.numbers import or_zero, square, weighted_mean
from holderscope.operators.joins import (
    lookup_join,
    aggregate_by_keys,
    with_date_aggregates,
)
from holderscope.operators.timeseries import lag_quarter, quarter_range_window
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.sources.storage import materialize

FLOW_QUARTERS = 8


def decompose_persistence(
    trades: DataFrame, min_traders: int = MIN_TRADERS
) -> DataFrame:
    """Compute the cross-sectional correlation of the share of buyers with its one-quarter lag.

    As in Sias (2004), "Institutional herding", it is decomposed into ``own_part``, from managers
    repeating their own trades, and ``others_part``. All three are null if demand has zero variance.
    """
    current_shares = F.col("shares_now")
    previous_shares = F.col("shares_before")
    directions = trades.filter(current_shares != previous_shares).withColumn(
        "buys", (current_shares > previous_shares).cast("int")
    )
    directions = directions.withColumn("bought", lag_quarter("buys", "mgrno", "permno"))
    # The counts of managers who trade in both quarters are inputs to the own-trade covariance.
    per_security = aggregate_by_keys(
        directions,
        SECURITY_DATE_KEY,
        traders=F.count("*"),
        demand=F.avg("buys"),
        repeaters=F.count("bought"),
        buy_now=F.count_if(F.isnotnull("bought") & (F.col("buys") == 1)),
        buy_before=F.count_if(F.col("bought") == 1),
        buy_twice=F.count_if(F.col("buys") + F.col("bought") == 2),
    )
    lagged_columns = {
        f"past_{name}": lag_quarter(name, "permno") for name in ("traders", "demand")
    }
    actively_traded = per_security.filter(F.col("traders") >= min_traders).withColumns(
        lagged_columns
    )
    actively_traded = materialize(actively_traded.dropna(subset="past_traders"))
    own_term = F.expr(
        "(buy_twice - past_mean * buy_now - mean * buy_before + repeaters * mean * past_mean)"
        " / traders / past_traders"
    )
    has_variance = (F.min("demand") < F.max("demand")) & (
        F.min("past_demand") < F.max("past_demand")
    )
    stddev_product = F.when(
        has_variance, F.stddev_pop("demand") * F.stddev_pop("past_demand")
    )
    return aggregate_by_keys(
        with_date_aggregates(
            actively_traded, mean=F.avg("demand"), past_mean=F.avg("past_demand")
        ),
        ["rdate"],
        security_count=F.count("*"),
        persistence=F.covar_pop("demand", "past_demand") / stddev_product,
        own_part=F.avg(own_term) / stddev_product,
    ).withColumn("others_part", F.col("persistence") - F.col("own_part"))


def compute_implied_flows(valued_holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each portfolio's ``flow`` as its quarterly growth net of holding returns."""
    portfolios = aggregate_by_keys(
        lookup_join(valued_holdings, returns, SECURITY_DATE_KEY),
        REPORT_KEY,
        value=F.sum("value_usd"),
        grown=F.sum("value_usd")
        * weighted_mean(1 + F.col("next_return"), F.col("value_usd")),
    )
    flow = F.try_divide("value", lag_quarter("grown", "mgrno")) - 1
    return portfolios.select(*REPORT_KEY, flow.alias("flow"))


def measure_fragility(
    valued_holdings: DataFrame, flows: DataFrame, start: date
) -> DataFrame:
    """Compute each security's flow-induced trading variance from its current holders' past flows.

    The measure follows Greenwood and Thesmar (2011), "Stock price fragility", over up to eight
    trailing quarters after the quarter of ``start``. Missing flows are treated as zero.
    ``independent_fragility`` assumes that holders' flows are uncorrelated. Summing stake-weighted
    flows per date first captures all covariances between holders without a self-join.
    """
    lags = range(FLOW_QUARTERS)
    quarter_count = F.least(
        quarter_index("rdate") - quarter_index(F.lit(start)), F.lit(FLOW_QUARTERS)
    )
    lagged_flows = [
        or_zero(F.max("flow").over(quarter_range_window(["mgrno"], -lag, -lag)))
        for lag in lags
    ]
    flow_histories = flows.select(*REPORT_KEY, F.array(*lagged_flows).alias("flows"))
    flow_histories = flow_histories.withColumn(
        "variance", _sample_variance(F.col("flows"), quarter_count)
    )
    per_security = aggregate_by_keys(
        lookup_join(valued_holdings, flow_histories, REPORT_KEY),
        SECURITY_DATE_KEY,
        pressures=F.array(
            *(F.sum(F.col("stake") * F.col("flows")[lag]) for lag in lags)
        ),
        independent_fragility=F.sum(square("stake") * F.col("variance")),
    )
    return per_security.select(
        *SECURITY_DATE_KEY,
        quarter_count.alias("quarter_count"),
        _sample_variance(F.col("pressures"), quarter_count).alias("fragility"),
        "independent_fragility",
    )


def _sample_variance(values: Column, count: Column) -> Column:
    """Return the sample variance of the first ``count`` array elements, or null if fewer than two."""
    sample = F.slice(values, 1, count)
    mean = F.aggregate(sample, F.lit(0.0), lambda acc, x: acc + x) / count
    sum_of_squares = F.aggregate(
        sample, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2)
    )
    return F.when(count > 1, sum_of_squares / (count - 1))


def demand_persistence(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return quarter-over-quarter demand persistence with its own-trade and herding components."""
    return decompose_persistence(position_changes(spark, folder, period))


def security_fragility(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each security's exposure to forced trading caused by its holders' fund flows."""
    build = Build.from_folder(spark, folder, period)
    flows = compute_implied_flows(build.valued, compute_forward_returns(build.market))
    return measure_fragility(build.valued, flows, period.start)
