"""Quarterly cross-sectional analytics: winsorization, size deciles and portfolio sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.portfolios import compute_forward_returns
from holderscope.functions.numbers import clip, or_zero, weighted_mean
from holderscope.operators.joins import lookup_by_date, aggregate_by_keys
from holderscope.operators.ranking import (
    quantile_rank,
    lowest_rank,
    middle_rank,
    add_group_row_number,
    assign_quantile_bins,
    value_at_rank,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.sources.storage import materialize

WINSORIZED_MEASURES = ("ior", "ioc_hhi", "dbreadth")


def winsorize(
    panel: DataFrame, measures: Sequence[str] = WINSORIZED_MEASURES, percent: int = 1
) -> DataFrame:
    """Add ``<measure>_w`` columns clipped to each quarter's exact lower and upper percentiles."""
    panel = materialize(panel)
    unpivoted = panel.unpivot(
        SECURITY_DATE_KEY, list(measures), "measure", "value"
    ).dropna(subset="value")
    ranked = add_group_row_number(unpivoted, ["rdate", "measure"], ["value", "permno"])
    bound_ranks = {
        "low": quantile_rank(percent, 100),
        "high": quantile_rank(100 - percent, 100),
    }
    bounds = {
        f"{name}_{side}": value_at_rank("value", F.when(F.col("measure") == name, rank))
        for name in measures
        for side, rank in bound_ranks.items()
    }
    clipped_columns = (
        clip(F.col(name), F.col(f"{name}_low"), F.col(f"{name}_high")).alias(
            f"{name}_w"
        )
        for name in measures
    )
    with_bounds = lookup_by_date(panel, aggregate_by_keys(ranked, ["rdate"], **bounds))
    return with_bounds.select(*panel.columns, *clipped_columns)


def summarize_by_size_decile(panel: DataFrame) -> DataFrame:
    """Compute mean ownership, owner count and concentration per quarter and market value decile."""
    eligible = panel.filter(F.col("me") > 0).select(
        *SECURITY_DATE_KEY, "me", "ior", "numowners", "ioc_hhi"
    )
    return aggregate_by_keys(
        assign_quantile_bins(eligible, "permno", "me", 10, lowest_rank),
        ["rdate", F.col("bin").alias("decile")],
        security_count=F.count("*"),
        min_me=F.min("me"),
        max_me=F.max("me"),
        mean_ior=F.avg("ior"),
        mean_owners=F.avg(or_zero("numowners")),
        mean_hhi=F.avg("ioc_hhi"),
    )


def compute_breadth_quintile_returns(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute next-quarter equal- and value-weighted returns per quintile of change in breadth.

    Securities without a forward return are included in the sort to avoid look-ahead bias.
    """
    eligible = (
        panel.select(*SECURITY_DATE_KEY, "dbreadth", "me").filter("me > 0").dropna()
    )
    with_returns = eligible.join(returns, list(SECURITY_DATE_KEY), "left")
    gross_return = 1 + F.col("next_return")
    return aggregate_by_keys(
        assign_quantile_bins(with_returns, "permno", "dbreadth", 5, middle_rank),
        ["rdate", F.col("bin").alias("quintile")],
        security_count=F.count("*"),
        min_dbreadth=F.min("dbreadth"),
        max_dbreadth=F.max("dbreadth"),
        return_count=F.count("next_return"),
        equal_gross_return=F.avg(gross_return),
        value_gross_return=weighted_mean(gross_return, F.col("me")),
    )


def panel_winsorized(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the panel's measures winsorized at each quarter's 1st and 99th percentiles."""
    panel = Build.from_folder(spark, folder, period).base_panel
    return winsorize(panel.select(*SECURITY_DATE_KEY, *WINSORIZED_MEASURES)).drop(
        *WINSORIZED_MEASURES
    )


def ownership_by_size_decile(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return ownership by company size decile for each quarter."""
    return summarize_by_size_decile(Build.from_folder(spark, folder, period).base_panel)


def breadth_sorted_returns(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the returns of quintile portfolios formed each quarter on the change in breadth."""
    build = Build.from_folder(spark, folder, period)
    return compute_breadth_quintile_returns(
        build.base_panel, compute_forward_returns(build.market)
    )
