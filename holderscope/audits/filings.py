"""Audits of the filing calendar: unused vintages, and filer entries and exits by type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.functions.numbers import is_positive
from holderscope.operators.joins import add_match_flag, aggregate_by_keys
from holderscope.operators.timeseries import (
    quarters_since_previous,
    quarters_until_next,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.filings import (
    REPORT_KEY,
    VINTAGE_KEY,
    filter_valid_filings,
    reports,
)
from holderscope.sources.tables import read_table


def audit_vintages(
    filings: DataFrame, positions: DataFrame, period: Period
) -> DataFrame:
    """Count the reports per date with each issue that the first-vintage rule masks.

    A report is late if its first vintage is after its report date, restated if it has later
    vintages, and shared if another report uses the same first vintage. It is empty if that vintage
    has no position with positive shares, and recoverable if a later vintage has one.
    """
    period_filings = filter_valid_filings(filings).filter(period.contains("rdate"))
    per_report = aggregate_by_keys(
        add_match_flag(
            period_filings,
            positions.filter(is_positive("shares")),
            VINTAGE_KEY,
            "filled",
        ),
        REPORT_KEY,
        fdate=F.min("fdate"),
        latest=F.max("fdate"),
        first_filled=F.min(F.when(F.col("filled"), F.col("fdate"))),
    ).withColumn("reports_served", F.count("*").over(Window.partitionBy(*VINTAGE_KEY)))
    return aggregate_by_keys(
        per_report,
        ["rdate"],
        report_count=F.count("*"),
        late_count=F.count_if(F.col("fdate") > F.col("rdate")),
        restated_count=F.count_if(F.col("latest") > F.col("fdate")),
        shared_count=F.count_if(F.col("reports_served") > 1),
        empty_count=F.count_if(~F.col("first_filled").eqNullSafe(F.col("fdate"))),
        recoverable_count=F.count_if(F.col("first_filled") > F.col("fdate")),
    )


def count_filer_entries_and_exits(all_reports: DataFrame, period: Period) -> DataFrame:
    """Count total, first-time and returning filers, and final and temporary exits, per date."""
    gaps = all_reports.withColumns(
        {
            "before": quarters_since_previous("mgrno"),
            "after": quarters_until_next("mgrno"),
        }
    )
    return aggregate_by_keys(
        gaps.filter(period.contains("rdate")),
        ["rdate"],
        num_inst=F.count("*"),
        first_time=F.count_if(F.isnull("before")),
        returned=F.count_if(F.col("before") > 1),
        final_exits=F.count_if(F.isnull("after")),
        paused=F.count_if(F.col("after") > 1),
    )


def filing_vintage_audit(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count late, restated, shared and empty vintages per report date."""
    filings = read_table(spark, folder, "filings")
    return audit_vintages(filings, read_table(spark, folder, "positions"), period)


def filer_universe(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count filers, entries and exits per report date."""
    return count_filer_entries_and_exits(
        reports(read_table(spark, folder, "filings")), period
    )
