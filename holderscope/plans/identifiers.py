"""Map the CUSIPs that managers file to permanent security numbers (PERMNOs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import all_present
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.sources.tables import read_table


def get_code_spans(id_history: DataFrame) -> DataFrame:
    """Return history rows with both identifiers, renaming ``ncusip`` to match the positions."""
    return id_history.filter(all_present("ncusip", "permno")).withColumnRenamed(
        "ncusip", "cusip"
    )


def build_code_map(id_history: DataFrame) -> DataFrame:
    """Return distinct CUSIP-security pairs across all dates. A reused CUSIP has several pairs."""
    return get_code_spans(id_history).select("cusip", "permno").distinct()


def count_code_links(code_map: DataFrame) -> DataFrame:
    """Add the number of securities per CUSIP and of CUSIPs per security to each pair."""
    by_cusip = aggregate_by_keys(code_map, ["cusip"], securities_for_code=F.count("*"))
    by_security = aggregate_by_keys(
        code_map, ["permno"], codes_for_security=F.count("*")
    )
    return lookup_join(
        lookup_join(code_map, by_cusip, ["cusip"]), by_security, ["permno"]
    ).select(
        F.col("cusip").alias("ncusip"),
        "permno",
        "securities_for_code",
        "codes_for_security",
    )


def security_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CUSIP map with counts showing where a position fans out to several securities."""
    return count_code_links(build_code_map(read_table(spark, folder, "id_history")))
