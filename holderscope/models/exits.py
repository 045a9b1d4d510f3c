"""Predict which holdings will be closed within a quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import to_indicator, logit, or_zero
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.operators.timeseries import (
    is_run_end,
    lag_quarter,
    quarter_range_window,
    is_run_start,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import SECURITY_DATE_KEY, filter_quarter_ends
from holderscope.plans.market import filter_priced_securities
from holderscope.sources.storage import materialize

LAST_TRAINING_DATE = date(2023, 12, 31)
HISTORY_QUARTERS = 8

# Smooth each manager's exit rate with a prior of 1 exit in 8 holdings to stabilize short histories.
PRIOR_EXITS = 1
PRIOR_HOLDINGS = 8


def _build_feature_columns() -> list[Column]:
    exit_rate = (or_zero("past_exits") + PRIOR_EXITS) / (
        or_zero("past_holdings") + PRIOR_HOLDINGS
    )
    shares = F.col("shares_adj")
    prev_shares = F.col("shares_before")
    return [
        logit(exit_rate),
        F.log("holding_count"),
        F.log(shares / F.col("tso")),
        F.log("me"),
        to_indicator(F.col("manager_is_new")),
        to_indicator(F.isnull(prev_shares)),
        or_zero(to_indicator(shares < prev_shares)),
        or_zero(to_indicator(shares > prev_shares)),
    ]


def build_exit_examples(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Build an example for each priced holding whose manager has holdings in the next quarter.

    The label is ``exited``. ``features`` cover the manager's exit history, position size, company
    size and the latest trade. They use no data dated after the holding's report date.
    """
    positions = materialize(
        filter_quarter_ends(holdings).withColumns(
            {
                "exited": to_indicator(is_run_end("mgrno", "permno")),
                "shares_before": lag_quarter("shares_adj", "mgrno", "permno"),
            }
        )
    )
    lookback_window = quarter_range_window(["mgrno"], -HISTORY_QUARTERS, -1)
    manager_history = (
        aggregate_by_keys(
            positions, REPORT_KEY, holding_count=F.count("*"), exits=F.sum("exited")
        )
        .withColumns(
            {"manager_is_new": is_run_start("mgrno"), "unobserved": is_run_end("mgrno")}
        )
        .filter(~F.col("unobserved"))
        .select(
            *REPORT_KEY,
            "holding_count",
            "manager_is_new",
            F.sum("exits").over(lookback_window).alias("past_exits"),
            F.sum("holding_count").over(lookback_window).alias("past_holdings"),
        )
    )
    observed_positions = lookup_join(
        positions, materialize(manager_history), REPORT_KEY, "inner"
    )
    examples = lookup_join(
        observed_positions, filter_priced_securities(market), SECURITY_DATE_KEY, "inner"
    )
    return examples.select(
        *REPORT_KEY,
        "permno",
        "exited",
        F.array(_build_feature_columns()).alias("features"),
    )


def predict_exits(
    examples: DataFrame, last_training_date: date = LAST_TRAINING_DATE
) -> DataFrame:
    """Fit a logistic regression up to a cutoff date and predict ``exit_probability`` after it."""
    dataset = materialize(examples).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    is_training = F.col("rdate") <= last_training_date
    train_df = dataset.filter(is_training)
    test_df = dataset.filter(~is_training)
    base_rate = train_df.agg(F.avg("exited")).first()[0]
    if base_rate in (None, 0, 1):
        probability = F.lit(base_rate).cast("double")
    else:
        estimator = LogisticRegression(labelCol="exited", regParam=1e-4, tol=1e-5)
        test_df = estimator.fit(train_df).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        *REPORT_KEY, "permno", "exited", probability.alias("exit_probability")
    )


def position_exit_prediction(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the next-quarter exit probability and actual outcome for each recent holding."""
    build = Build.from_folder(spark, folder, period)
    return predict_exits(build_exit_examples(build.held_by_position, build.market))
