"""The filing calendar: report dates and vintages for each manager."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.functions.dates import quarter_index
from holderscope.functions.numbers import all_present, to_indicator
from holderscope.functions.text import clean_name
from holderscope.operators.joins import lookup_by_date, aggregate_by_keys
from holderscope.operators.timeseries import (
    is_run_end,
    entity_window,
    quarters_since_previous,
    is_run_start,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.sources.tables import read_table

REPORT_KEY = ("mgrno", "rdate")
VINTAGE_KEY = ("mgrno", "fdate")


def filter_valid_filings(filings: DataFrame) -> DataFrame:
    """Keep filings with a non-null manager, report date and vintage."""
    return filings.filter(all_present("mgrno", "rdate", "fdate"))


def reports(filings: DataFrame) -> DataFrame:
    """Return the earliest vintage for each manager and report date, ignoring restatements."""
    return aggregate_by_keys(
        filter_valid_filings(filings), REPORT_KEY, fdate=F.min("fdate")
    )


def build_filing_calendar(all_reports: DataFrame, period: Period) -> DataFrame:
    """Return the period's reports with entry and exit flags and the filer count per report date.

    ``first_report`` and ``last_report`` flag the start and end of each run of consecutive quarters.
    They are computed over the full history, so period boundaries do not create false entries or
    exits. ``num_inst`` counts all filers, including those with no usable positions.
    """
    flagged = all_reports.withColumns(
        {
            "first_report": to_indicator(is_run_start("mgrno")),
            "last_report": to_indicator(is_run_end("mgrno")),
        }
    )
    in_period = period.contains("rdate")
    filer_counts = aggregate_by_keys(
        all_reports.filter(in_period), ["rdate"], num_inst=F.count("*")
    )
    return lookup_by_date(flagged.filter(in_period), filer_counts).select(
        *flagged.columns, "num_inst"
    )


def number_reports(all_reports: DataFrame) -> DataFrame:
    """Add forward and reverse sequence numbers per manager and quarters since the prior report."""
    report_count = F.count("*").over(
        entity_window("mgrno").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    seq_no = F.row_number().over(entity_window("mgrno"))
    return all_reports.withColumns(
        {
            "seq_no": seq_no,
            "seq_from_end": (report_count - seq_no + 1).cast("int"),
            "quarter_index": quarter_index("rdate"),
            "quarters_since_previous": quarters_since_previous("mgrno"),
        }
    )


def build_manager_directory(filings: DataFrame) -> DataFrame:
    """Return each manager's latest cleaned name, distinct name count and report date range."""
    name_variants = aggregate_by_keys(
        filter_valid_filings(filings),
        ["mgrno", "mgrname"],
        last_used=F.max(F.struct("fdate", "rdate")),
    )
    latest = F.max(F.when(F.isnotnull("name"), F.struct("last_used", "name")))
    names = aggregate_by_keys(
        name_variants.withColumn("name", clean_name("mgrname")),
        ["mgrno"],
        latest_name=latest["name"],
        name_count=F.count_distinct("name"),
    )
    report_stats = aggregate_by_keys(
        reports(filings),
        ["mgrno"],
        first_rdate=F.min("rdate"),
        last_rdate=F.max("rdate"),
        report_count=F.count("*"),
    )
    return names.join(report_stats, "mgrno")


def manager_quarters(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the filing calendar from a source folder."""
    return build_filing_calendar(reports(read_table(spark, folder, "filings")), period)


def report_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report with its sequence number in the manager's full history."""
    return number_reports(reports(read_table(spark, folder, "filings")))


def manager_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per manager, with a display name for labelling results."""
    return build_manager_directory(read_table(spark, folder, "filings"))
