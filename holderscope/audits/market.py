"""Audits of the split adjustment factors in the market data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.market import market_month_ends


def find_splits(monthly_market: DataFrame) -> DataFrame:
    """Return the months in which a security's share factor differs from its last known value.

    A correct factor keeps adjusted shares outstanding stable, so ``tso_ratio`` should be near 1.
    """
    window = Window.partitionBy("permno").orderBy("mdate")
    with_previous = monthly_market.filter(F.col("cfacshr") > 0).withColumns(
        {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("mdate", "cfacshr", "tso")
        }
    )
    tso = F.col("tso")
    previous_tso = F.col("previous_tso")
    return with_previous.filter(F.col("cfacshr") != F.col("previous_cfacshr")).select(
        "permno",
        "mdate",
        "previous_mdate",
        (F.col("previous_cfacshr") / F.col("cfacshr")).alias("split_ratio"),
        F.when((tso > 0) & (previous_tso > 0), tso / previous_tso).alias("tso_ratio"),
    )


def split_events(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Infer splits from share factors, with a shares outstanding ratio to detect bad factors."""
    return find_splits(market_month_ends(spark, folder, period))
