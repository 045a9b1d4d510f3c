"""Intermediate steps from raw filings to the filing calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.filings import (
    REPORT_KEY,
    manager_quarters,
    report_sequence,
    reports,
)
from holderscope.sources.tables import read_table


def distinct_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings with exact duplicates removed."""
    return read_table(spark, folder, "filings").distinct()


def unnamed_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings without the manager name column, which no pipeline output uses."""
    return read_table(spark, folder, "filings").drop("mgrname")


def first_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest vintage of every report ever filed."""
    return reports(read_table(spark, folder, "filings"))


def reports_oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports sorted by manager, then by ascending report date."""
    return first_vintages(spark, folder).orderBy(*REPORT_KEY)


def reports_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports sorted by manager, then by descending report date."""
    return first_vintages(spark, folder).orderBy("mgrno", F.desc("rdate"))


def report_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report with the calendar year and quarter of its report date."""
    date_parts = {"year": F.year("rdate"), "quarter": F.quarter("rdate")}
    return first_vintages(spark, folder).withColumns(date_parts)


def quarter_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's quarter index, used to measure gaps between reports."""
    return report_sequence(spark, folder).select(*REPORT_KEY, "quarter_index")


def entry_flags(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag whether each report starts a run of consecutive quarters."""
    return manager_quarters(spark, folder, period).select(*REPORT_KEY, "first_report")


def exit_flags(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag whether each report ends a run of consecutive quarters."""
    return manager_quarters(spark, folder, period).select(*REPORT_KEY, "last_report")


def filer_counts(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each report with the number of managers reporting on the same date."""
    return manager_quarters(spark, folder, period).select(*REPORT_KEY, "num_inst")
