"""Audits of filed positions: rows dropped while building the holdings, and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import all_present, is_positive
from holderscope.functions.text import repair_cusip
from holderscope.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    add_match_flag,
    aggregate_by_keys,
)
from holderscope.operators.timeseries import lead_quarter, lag_quarter
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import VINTAGE_KEY
from holderscope.plans.holdings import (
    HOLDING_KEY,
    adjust_for_splits,
    assign_to_reports,
    filter_quarter_ends,
    map_to_securities,
)
from holderscope.plans.market import key_by_vintage

SPIKE_FACTOR = 100


def count_position_attrition(
    positions: DataFrame, calendar: DataFrame, cusip_map: DataFrame, market: DataFrame
) -> DataFrame:
    """Count each vintage's raw positions by the first build step that rejects them.

    Every row is counted exactly once, even if it matches several reports or securities.
    """
    early_reject_reason = (
        F.when(~all_present(*VINTAGE_KEY, "cusip"), "null_key")
        .when(~is_positive("shares"), "bad_shares")
        .when(~F.col("reported"), "no_report")
    )
    # Pre-aggregate, since the remaining checks depend only on CUSIP and vintage.
    cusip_counts = aggregate_by_keys(
        add_match_flag(positions, calendar, VINTAGE_KEY, "reported"),
        ["fdate", "cusip", early_reject_reason.alias("early_loss")],
        lines=F.count("*"),
    )
    market_cusips = lookup_join(cusip_map, key_by_vintage(market), ["permno"], "inner")
    flagged = add_match_flag(cusip_counts, cusip_map, ["cusip"], "mapped")
    flagged = add_match_flag(flagged, market_cusips, ["cusip", "fdate"], "listed")
    late_reject_reason = F.when(~F.col("mapped"), "unmapped").when(
        ~F.col("listed"), "no_market"
    )
    outcome = F.coalesce("early_loss", late_reject_reason, F.lit("matched"))
    return aggregate_by_keys(
        flagged, ["fdate", outcome.alias("outcome")], position_count=F.sum("lines")
    )


def find_unmapped_codes(positions: DataFrame, cusip_map: DataFrame) -> DataFrame:
    """Return unmapped CUSIPs with usage statistics and a repaired CUSIP where one matches."""
    known_cusips = cusip_map.select("cusip").distinct()
    valid_positions = positions.filter(is_positive("shares") & F.isnotnull("cusip"))
    usage = aggregate_by_keys(
        clear_output_partitioning(
            lookup_join(valid_positions, known_cusips, ["cusip"], "anti")
        ),
        ["cusip"],
        position_count=F.count("*"),
        manager_count=F.count_distinct("mgrno"),
        first_fdate=F.min("fdate"),
        last_fdate=F.max("fdate"),
    )
    repair_lookup = known_cusips.select(
        F.col("cusip").alias("guess"), F.col("cusip").alias("repaired_cusip")
    )
    candidates = usage.withColumn("guess", repair_cusip("cusip"))
    return lookup_join(candidates, repair_lookup, ["guess"]).drop("guess")


def measure_dropped_lines(
    mapped_positions: DataFrame, calendar: DataFrame, market: DataFrame
) -> DataFrame:
    """Sum the unadjusted shares on all but the largest row of each holding filed on several rows.

    Exact duplicates count once; the same amount under a different CUSIP is a separate row.
    """
    # Sum integer and fractional parts separately to avoid precision loss next to very large values.
    integer_part = F.rint("shares")
    fractional_part = F.col("shares") - F.rint("shares")
    multi_row_positions = aggregate_by_keys(
        clear_output_partitioning(mapped_positions).distinct(),
        [*VINTAGE_KEY, "permno"],
        line_count=F.count("*"),
        cusip_count=F.count_distinct("cusip"),
        shares=F.max("shares"),
        dropped_shares=sum(
            F.sum(part) - F.max_by(part, "shares")
            for part in (integer_part, fractional_part)
        ),
    ).filter("line_count > 1")
    kept_shares = F.col("shares").alias("kept_shares")
    holdings = assign_to_reports(
        adjust_for_splits(multi_row_positions, market), calendar
    )
    return holdings.select(
        *HOLDING_KEY, "line_count", "cusip_count", kept_shares, "dropped_shares"
    )


def find_spikes(holdings: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return holdings at least ``factor`` times as large as in both adjacent quarters."""
    with_adjacent = filter_quarter_ends(holdings).withColumns(
        {
            "shares_before": lag_quarter("shares_adj", "permno", "mgrno"),
            "shares_after": lead_quarter("shares_adj", "permno", "mgrno"),
        }
    )
    baseline = F.greatest("shares_before", "shares_after")
    return (
        with_adjacent.dropna(subset=["shares_before", "shares_after"])
        .filter(F.col("shares_adj") >= factor * baseline)
        .withColumn("spike_ratio", F.col("shares_adj") / baseline)
    )


def position_attrition(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count matched and rejected raw positions per vintage, by rejection reason."""
    build = Build.from_folder(spark, folder, period)
    return count_position_attrition(
        build.tables["positions"], build.calendar, build.codes, build.market
    )


def unmapped_cusips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filed CUSIPs that are missing from the identifier history."""
    build = Build.from_folder(spark, folder)
    return find_unmapped_codes(build.tables["positions"], build.codes)


def dropped_position_shares(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the shares dropped by deduplicating a manager's positions in a security."""
    build = Build.from_folder(spark, folder, period)
    mapped_positions = map_to_securities(build.positions, build.codes)
    return measure_dropped_lines(mapped_positions, build.calendar, build.market)


def position_spikes(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find single-quarter spikes, likely unit errors that push ownership ratios above one."""
    return find_spikes(Build.from_folder(spark, folder, period).held_by_position)
