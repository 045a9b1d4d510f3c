"""Data quality checks on the raw sources. The build tolerates invalid rows; this job reports them."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.dates import is_quarter_end
from holderscope.functions.numbers import all_present, is_positive, nan_to_null, or_zero
from holderscope.functions.text import is_well_formed_cusip
from holderscope.sources.storage import new_temp_path, save_parquet
from holderscope.sources.tables import require_schema, get_table_path

CHECKED_SOURCES = (
    "market_monthly",
    "filings",
    "positions",
    "id_history",
    "manager_classes",
)


def rules() -> dict[str, dict[str, Column]]:
    """Return each source's validation rules as a mapping of rule name to failure condition."""
    return {
        "market_monthly": {
            "market_key": ~all_present("permno", "mthcaldt"),
            "market_price": or_zero(nan_to_null("mthprc")) == 0,
            "market_shares": ~is_positive("shrout"),
            "market_factor": ~is_positive("mthcumfacpr") | ~is_positive("mthcumfacshr"),
        },
        "filings": {
            "filing_key": ~all_present("mgrno", "rdate", "fdate"),
            "filing_quarter_end": ~is_quarter_end("rdate") | ~is_quarter_end("fdate"),
            "filing_order": F.col("fdate") < F.col("rdate"),
        },
        "positions": {
            "position_key": ~all_present("mgrno", "fdate", "cusip"),
            "position_shares": ~is_positive("shares"),
            "position_cusip": ~is_well_formed_cusip("cusip"),
        },
        "id_history": {"id_key": ~all_present("permno", "ncusip")},
        "manager_classes": {"class_key": ~all_present("mgrno", "year")},
    }


def find_invalid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any rule, with the failed rule names in ``broken_rules``."""
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    invalid_rows = df.filter(reduce(or_, checks.values()))
    return invalid_rows.withColumn("broken_rules", F.array_compact(failed_rules))


def validate(tables: Mapping[str, DataFrame], quarantine_path: str) -> DataFrame:
    """Quarantine each source's invalid rows and return checked and failed row counts per rule.

    Nothing is written if any source has a missing column or a type mismatch.
    """
    for name, df in tables.items():
        require_schema(name, df.schema)
    checks = rules()
    summaries = (
        _validate_source(tables[name], checks[name], f"{quarantine_path}/{name}")
        for name in tables
    )
    return reduce(DataFrame.unionByName, summaries)


def _validate_source(
    df: DataFrame, checks: Mapping[str, Column], quarantine_path: str
) -> DataFrame:
    quarantined = save_parquet(find_invalid_rows(df, checks), quarantine_path)
    rows_checked = F.lit(df.count()).cast("bigint").alias("rows_checked")
    rule_metrics = (
        F.struct(
            F.lit(name).alias("rule_name"),
            rows_checked,
            F.count_if(F.array_contains("broken_rules", name)).alias("rows_failed"),
        )
        for name in checks
    )
    return quarantined.agg(F.array(*rule_metrics).alias("rules")).select(
        F.inline("rules")
    )


def source_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the five raw tables in a source folder, using the schemas stored in their files."""
    tables = {
        name: spark.read.parquet(get_table_path(folder, name))
        for name in CHECKED_SOURCES
    }
    return validate(tables, f"{output or new_temp_path(spark, 'output')}/quarantine")
