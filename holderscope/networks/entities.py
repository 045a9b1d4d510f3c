"""Entity resolution for reorganised securities and renumbered managers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import or_zero
from holderscope.functions.text import clean_name
from holderscope.operators.components import group_by_shared_keys
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.plans.identifiers import get_code_spans
from holderscope.sources.tables import read_table


def resolve_security_entities(id_history: DataFrame) -> DataFrame:
    """Assign securities to connected components by shared CUSIP, with security and CUSIP counts."""
    components = group_by_shared_keys(id_history, "permno", "ncusip")
    # Securities sharing a CUSIP are in the same component, so pick one to count the CUSIP once.
    cusip_permnos = aggregate_by_keys(
        get_code_spans(id_history), ["cusip"], permno=F.min("permno")
    )
    code_counts = aggregate_by_keys(
        lookup_join(cusip_permnos, components, ["permno"]),
        ["root"],
        code_count=F.count("*"),
    )
    return lookup_join(components, code_counts, ["root"]).select(
        "permno",
        F.col("root").alias("root_permno"),
        F.col("size").alias("security_count"),
        or_zero("code_count").alias("code_count"),
    )


def resolve_manager_entities(filings: DataFrame, classes: DataFrame) -> DataFrame:
    """Map each manager number to a firm by matching on shared names and permanent keys."""
    distinct_names = filings.select("mgrno", "mgrname").distinct()
    name_keys = distinct_names.select(
        "mgrno", F.concat(F.lit("name "), clean_name("mgrname")).alias("mark")
    )
    permanent_keys = classes.select(
        "mgrno", F.concat(F.lit("key "), "permkey").alias("mark")
    )
    families = group_by_shared_keys(
        name_keys.unionByName(permanent_keys), "mgrno", "mark"
    )
    return families.withColumnsRenamed({"root": "family_mgrno", "size": "family_size"})


def security_id_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group securities linked by historical CUSIPs through any chain of reorganisations."""
    return resolve_security_entities(read_table(spark, folder, "id_history"))


def manager_families(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve manager numbers into firms to distinguish renumbering from entry and exit."""
    filings = read_table(spark, folder, "filings")
    return resolve_manager_entities(
        filings, read_table(spark, folder, "manager_classes")
    )
