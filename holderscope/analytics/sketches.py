"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.dates import quarter_end
from holderscope.operators.joins import aggregate_by_keys
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import is_valid_position
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import BIGINT, BINARY, INT, STRING, make_schema
from holderscope.sources.storage import new_temp_path
from holderscope.sources.tables import read_table

HOLDER_SKETCH_SCHEMA = make_schema(
    cusip=STRING, year=INT, position_count=BIGINT, holders=BINARY
)

# A theta sketch of 2^12 entries is exact up to 4,096 managers and has a 1.6% standard error beyond.
THETA_LG_NOM_ENTRIES = 12

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0005

# This many counters keeps the frequency error below 0.0004 of the row count.
MAX_TRACKED_CODES = 10_000


def build_holder_sketches(positions: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of the distinct managers per CUSIP and filing year.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and
    duplicate rows.
    """
    return aggregate_by_keys(
        positions.filter(is_valid_position()),
        ["cusip", F.year("fdate").alias("year")],
        position_count=F.count("*"),
        holders=F.theta_sketch_agg("mgrno", THETA_LG_NOM_ENTRIES),
    )


def estimate_holders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct managers per CUSIP from the sketches, by year and across all years."""
    by_year = sketches.withColumn("time_span", F.col("year").cast("string")).drop(
        "year"
    )
    all_years = aggregate_by_keys(
        sketches,
        ["cusip"],
        time_span=F.lit("all"),
        position_count=F.sum("position_count"),
        holders=F.theta_union_agg("holders", THETA_LG_NOM_ENTRIES),
    )
    estimate = F.theta_sketch_estimate("holders").alias("holder_estimate")
    return by_year.unionByName(all_years).select(
        "cusip", "time_span", "position_count", estimate
    )


def estimate_quantiles(valued_holdings: DataFrame) -> DataFrame:
    """Estimate quarterly percentiles of position value and stake. Each is an observed value."""
    measures = ("value_usd", "stake")
    fractions = [pct / 100 for pct in PERCENTILES]
    per_quarter = aggregate_by_keys(
        valued_holdings,
        ["rdate"],
        holding_count=F.count("*"),
        **{
            name: F.percentile_approx(name, fractions, int(1 / RANK_ERROR))
            for name in measures
        },
    )
    by_measure = per_quarter.unpivot(
        ["rdate", "holding_count"], measures, "measure_name", "estimates"
    )
    per_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
    return by_measure.select("*", per_percentile.alias("pct", "estimate")).select(
        "rdate", "measure_name", "pct", "holding_count", "estimate"
    )


def find_frequent_codes(positions: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return approximate counts for CUSIPs in at least ``min_support`` of a quarter's raw rows.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = min_support - 4 / MAX_TRACKED_CODES
    if threshold * MAX_TRACKED_CODES < 4:
        raise ValueError(
            f"a share of {min_support} is too small for {MAX_TRACKED_CODES} counters"
        )
    top_k = F.call_function(
        "approx_top_k",
        F.col("cusip"),
        F.lit(2 * math.ceil(1 / threshold)),
        F.lit(MAX_TRACKED_CODES),
    )
    per_quarter = aggregate_by_keys(
        positions.dropna(subset=["fdate", "cusip"]),
        [quarter_end("fdate").alias("qdate")],
        quarter_rows=F.count("*"),
        leaders=top_k,
    )
    candidates = per_quarter.select(
        "*", F.inline("leaders").alias("cusip", "count_estimate")
    )
    return candidates.filter(
        F.col("count_estimate") >= threshold * F.col("quarter_rows")
    ).select("qdate", "cusip", "quarter_rows", "count_estimate")


def approx_distinct_holders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a holder sketch per CUSIP and year, then estimate distinct holders from the sketches."""
    path = f"{output or new_temp_path(spark, 'output')}/holder_sketches"
    table = PartitionedTable(spark, path, HOLDER_SKETCH_SCHEMA, F.col("year"))
    table.replace(build_holder_sketches(read_table(spark, folder, "positions")))
    return estimate_holders(table.read())


def approx_position_quantiles(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return approximate percentiles of position value and stake for each quarter."""
    return estimate_quantiles(Build.from_folder(spark, folder, period).valued)


def approx_frequent_cusips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarter's most frequent raw CUSIPs, whether widely held or invalid."""
    return find_frequent_codes(read_table(spark, folder, "positions"))
