"""Regressions of ownership on size, and of returns on ownership."""

import math
import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.cross_section import WINSORIZED_MEASURES, winsorize
from holderscope.analytics.portfolios import compute_forward_returns
from holderscope.functions.numbers import clip, logit, or_zero
from holderscope.operators.joins import lookup_by_date, with_date_aggregates
from holderscope.operators.regression import fit_by_date, fit_two_way_fixed_effects
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.sources.schemas import DATE, DOUBLE, INT, STRING, make_schema
from holderscope.sources.storage import create_literal_df, materialize

# Clip ratios to this range so the logit is defined for unheld and over-reported securities.
RATIO_RANGE = (0.0001, 0.9999)
RETURN_PREDICTORS = ("dbreadth_w", "ior_w", "log_me")


def _with_log_market_cap(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("me") > 0).withColumn("log_me", F.log("me"))


def compute_residual_ownership(panel: DataFrame) -> DataFrame:
    """Return residuals from quarterly quadratic regressions of logit ownership on log market cap.

    This is the residual ownership of Nagel (2005), "Short sales, institutional investors and the
    cross-section of stock returns".
    """
    logit_ior = logit(clip(F.col("ior"), *RATIO_RANGE)).alias("logit_ior")
    inputs = materialize(
        _with_log_market_cap(panel).select(*SECURITY_DATE_KEY, logit_ior, "log_me")
    )
    # Min-max scaling gives the same fitted curve but avoids near-collinearity when sizes are close.
    with_bounds = with_date_aggregates(
        inputs, low=F.min("log_me"), high=F.max("log_me")
    )
    features = with_bounds.withColumn(
        "size", or_zero(F.expr("try_divide(log_me - low, high - low)"))
    )
    features = features.withColumn("arch", F.col("size") * (1 - F.col("size")))
    fits = fit_by_date(features, "logit_ior", ["size", "arch"])
    coefficients = create_literal_df(
        panel.sparkSession,
        [(fit.rdate, *fit.coefficients) for fit in fits],
        make_schema(rdate=DATE, level=DOUBLE, slope=DOUBLE, bend=DOUBLE),
    )
    return (
        lookup_by_date(features, coefficients)
        .withColumn("fitted", F.expr("level + slope * size + bend * arch"))
        .selectExpr(
            *SECURITY_DATE_KEY, "logit_ior", "fitted", "logit_ior - fitted AS residual"
        )
    )


def run_fama_macbeth_regression(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Average the quarterly regressions of next quarter's return on breadth, ownership and size.

    Follows Fama and MacBeth (1973), "Risk, return, and equilibrium". Quarters whose coefficients
    are not unique are skipped.
    """
    winsorized = winsorize(
        panel.select(*SECURITY_DATE_KEY, "me", "dbreadth", "ior"), ["dbreadth", "ior"]
    )
    dataset = (
        _with_log_market_cap(winsorized).join(returns, list(SECURITY_DATE_KEY)).dropna()
    )
    fits = [
        fit
        for fit in fit_by_date(dataset, "next_return", RETURN_PREDICTORS)
        if fit.unique
    ]
    summary = []
    for idx, term in enumerate(("intercept", *RETURN_PREDICTORS)):
        coefs = [fit.coefficients[idx] for fit in fits]
        mean = statistics.fmean(coefs) if coefs else None
        std_error = (
            statistics.stdev(coefs) / math.sqrt(len(coefs)) if len(coefs) > 1 else None
        )
        summary.append((term, len(coefs), mean, std_error))
    schema = make_schema(
        term=STRING, quarter_count=INT, mean_coefficient=DOUBLE, std_error=DOUBLE
    )
    return create_literal_df(panel.sparkSession, summary, schema)


def estimate_fixed_effects_slopes(panel: DataFrame) -> DataFrame:
    """Regress each winsorized measure on log market cap with security and quarter fixed effects."""
    outcomes = [f"{name}_w" for name in WINSORIZED_MEASURES]
    winsorized = _with_log_market_cap(
        winsorize(panel.select(*SECURITY_DATE_KEY, "me", *WINSORIZED_MEASURES))
    )
    regressor = F.col("log_me").alias("x")
    unpivoted = winsorized.unpivot(
        [*SECURITY_DATE_KEY, regressor], outcomes, "outcome", "y"
    )
    slopes = fit_two_way_fixed_effects(materialize(unpivoted.dropna()), "permno")
    all_outcomes = create_literal_df(
        panel.sparkSession, zip(outcomes), make_schema(outcome=STRING)
    )
    return all_outcomes.join(slopes, "outcome", "left").fillna(0, "row_count")


def residual_ownership(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute institutional ownership adjusted for company size."""
    return compute_residual_ownership(
        Build.from_folder(spark, folder, period).base_panel
    )


def breadth_return_regression(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate whether the change in breadth predicts next quarter's return."""
    build = Build.from_folder(spark, folder, period)
    return run_fama_macbeth_regression(
        build.base_panel, compute_forward_returns(build.market)
    )


def ownership_fixed_effects(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate how a company's ownership, concentration and breadth vary with its size."""
    return estimate_fixed_effects_slopes(
        Build.from_folder(spark, folder, period).base_panel
    )
