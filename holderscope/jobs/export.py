"""Export holdings as globally sorted files, for tools that depend on row order."""

from pyspark.sql import DataFrame, SparkSession

from holderscope.operators.ranking import add_global_row_number
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import HOLDING_KEY
from holderscope.sources.storage import new_temp_path, save_parquet

# Spark puts a five-digit task number in file names, so only this many files sort correctly by name.
MAX_FILES = 100_000


def export_sorted(holdings: DataFrame, output: str) -> DataFrame:
    """Number the holdings by security, date and manager, write Parquet and return the saved data.

    Reading the files in filename order yields rows in ascending ``row_no``.
    """
    numbered = add_global_row_number(
        holdings.select(*HOLDING_KEY, "fdate", "shares", "shares_adj"), HOLDING_KEY
    )
    if numbered.rdd.getNumPartitions() > MAX_FILES:
        numbered = numbered.repartitionByRange(
            MAX_FILES, "row_no"
        ).sortWithinPartitions("row_no")
    return save_parquet(numbered, f"{output}/sorted_holdings")


def holdings_sorted_export(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Build the holdings from a source folder and export them in sorted order."""
    holdings = Build.from_folder(spark, folder, period).holdings
    return export_sorted(holdings, output or new_temp_path(spark, "output"))
