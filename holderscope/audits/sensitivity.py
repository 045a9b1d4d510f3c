"""Sensitivity analysis: how the measures change when one build rule is replaced by an alternative.

Each comparison computes both variants in a single pass over the positions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.dates import is_quarter_end, quarter_end, quarter_index
from holderscope.functions.numbers import or_zero, sum_if
from holderscope.operators.joins import lookup_by_date, aggregate_by_keys
from holderscope.operators.timeseries import is_run_end, is_run_start
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY, VINTAGE_KEY, filter_valid_filings
from holderscope.plans.holdings import (
    SECURITY_DATE_KEY,
    adjust_for_splits,
    assign_to_reports,
    filter_valid_holdings,
    map_to_securities,
)
from holderscope.plans.identifiers import get_code_spans
from holderscope.plans.panel import join_to_market_spine


def compare_vintage_rules(build: Build) -> DataFrame:
    """Compare owner counts and shares held using each report's first and latest vintage."""
    period_filings = filter_valid_filings(build.tables["filings"]).filter(
        build.period.contains("rdate")
    )
    vintage_bounds = aggregate_by_keys(
        period_filings, REPORT_KEY, first=F.min("fdate"), latest=F.max("fdate")
    )
    calendar = vintage_bounds.withColumn(
        "fdate", F.explode(F.array_distinct(F.array("first", "latest")))
    )
    measures = {}
    for rule in ("first", "latest"):
        matches_rule = F.col("fdate") == F.col(rule)
        measures[f"numowners_{rule}"] = F.count_if(matches_rule)
        measures[f"io_total_{rule}"] = sum_if(matches_rule, "shares_adj")
    return aggregate_by_keys(build.held_under(calendar), SECURITY_DATE_KEY, **measures)


def build_code_validity_map(id_history: DataFrame, period: Period) -> DataFrame:
    """Build the CUSIP-to-security map with a ``valid_in`` array of quarter indexes.

    The array lists the period's quarters for which the mapping was valid at quarter end.
    """
    first_quarter = quarter_index(F.greatest("namedt", F.lit(period.start)))
    last_quarter = F.least(
        quarter_index(F.date_add("nameendt", 1)) - 1, quarter_index(F.lit(period.end))
    )
    valid_quarters = F.explode_outer(
        F.when(first_quarter <= last_quarter, F.sequence(first_quarter, last_quarter))
    )
    by_quarter = get_code_spans(id_history).select(
        "cusip", "permno", valid_quarters.alias("quarter")
    )
    return aggregate_by_keys(
        by_quarter, ["cusip", "permno"], valid_in=F.collect_set("quarter")
    )


def compare_code_rules(build: Build) -> DataFrame:
    """Compare owner counts and shares held under undated and point-in-time CUSIP mappings."""
    cusip_map = build_code_validity_map(build.tables["id_history"], build.period)
    is_active = F.array_contains("valid_in", quarter_index("fdate"))
    deduplicated = aggregate_by_keys(
        map_to_securities(build.positions, cusip_map),
        [*VINTAGE_KEY, "permno"],
        shares=F.max("shares"),
        dated_shares=F.max(F.when(is_active, F.col("shares"))),
    )
    return aggregate_by_keys(
        filter_valid_holdings(
            assign_to_reports(
                adjust_for_splits(deduplicated, build.market), build.calendar
            )
        ),
        SECURITY_DATE_KEY,
        numowners=F.count("*"),
        io_total=F.sum("shares_adj"),
        numowners_dated=F.count("dated_shares"),
        io_total_dated=or_zero(F.sum(F.col("dated_shares") * F.col("cfacshr"))),
    )


def compute_adjacent_quarter_breadth(build: Build) -> DataFrame:
    """Compute the change in breadth between adjacent quarters among managers who report in both.

    Follows Chen, Hong and Stein (2002), "Breadth of ownership and stock returns".
    """
    calendar = build.calendar.filter(is_quarter_end("rdate")).withColumns(
        {"filed_before": ~is_run_start("mgrno"), "files_next": ~is_run_end("mgrno")}
    )
    filer_counts = aggregate_by_keys(
        calendar, ["rdate"], filer_count=F.count_if("filed_before")
    )
    owner_counts = aggregate_by_keys(
        build.held_under(calendar),
        SECURITY_DATE_KEY,
        arrived=F.count_if("filed_before"),
        staying=F.count_if("files_next"),
    )
    unpivoted = owner_counts.unpivot(
        SECURITY_DATE_KEY, ["arrived", "staying"], "side", "owners"
    )
    is_current = F.col("side") == "arrived"
    comparison_date = F.when(is_current, F.col("rdate")).otherwise(
        quarter_end("rdate", 1)
    )
    paired_counts = aggregate_by_keys(
        unpivoted,
        ["permno", comparison_date.alias("rdate")],
        owners_now=sum_if(is_current, "owners"),
        owners_before=sum_if(~is_current, "owners"),
    )
    count_cols = ["filer_count", "owners_now", "owners_before"]
    change = F.try_divide(
        F.col("owners_now") - F.col("owners_before"), F.col("filer_count")
    )
    spine = lookup_by_date(
        join_to_market_spine(paired_counts, build.market), filer_counts
    ).fillna(0, count_cols)
    return spine.select(*SECURITY_DATE_KEY, *count_cols, change.alias("breadth_change"))


def ownership_latest_vintage(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure the effect of restated reports on owner counts and shares held."""
    return compare_vintage_rules(Build.from_folder(spark, folder, period))


def ownership_dated_ids(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure how much of each security's ownership comes from CUSIPs not valid at the time."""
    return compare_code_rules(Build.from_folder(spark, folder, period))


def breadth_continuing_filers(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the change in breadth for every security-quarter, using adjacent quarters only."""
    return compute_adjacent_quarter_breadth(Build.from_folder(spark, folder, period))
