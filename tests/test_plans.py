"""Test the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from holderscope import Build
from holderscope.catalog import jobs
from holderscope.operators.joins import (
    clear_output_partitioning,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.plans.market import COMMON_STOCK_FILTERS, QUOTE_COLUMNS
from holderscope.sources.storage import materialize
from tests.compare import get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

# Jobs that build a single lazy plan from the raw tables to the result.
LAZY_JOBS = [
    "security_metrics",
    "position_attrition",
    "ownership_dated_ids",
    "class_ratios_carried_forward",
    "monthly_ownership_asof",
    "manager_active_share",
    "manager_year_traits",
    "investor_horizon",
    "ownership_value_rollup",
    "top_holders",
]


def find_table_scans(plan: str, table: str) -> list[str]:
    return [block for block in plan.split("\n\n") if f"/{table}.parquet" in block]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(Build.from_folder(spark, small).panel)
    [positions_scan] = find_table_scans(plan, "positions")
    assert "GreaterThan(shares,0.0)" in positions_scan
    assert "GreaterThanOrEqual(fdate,2020-01-01)" in positions_scan
    assert "LessThanOrEqual(fdate,2025-12-31)" in positions_scan
    assert all(
        "EqualTo(sharetype,NS)" in scan
        for scan in find_table_scans(plan, "market_monthly")
    )
    assert "mgrname" not in plan
    assert "namedt" not in plan


def test_unused_flags_and_weights_are_pruned(spark, small):
    plan = get_physical_plan(Build.from_folder(spark, small).valued.select("value_usd"))
    assert (
        len(find_table_scans(plan, "positions"))
        == len(find_table_scans(plan, "filings"))
        == 1
    )
    assert "Window" not in plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, small, name):
    plan = get_physical_plan(jobs()[name](spark, small))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_only_per_date_tables_have_broadcast_hints(spark, small, configure, name):
    configure(NO_BROADCAST_CONF)
    plan = get_physical_plan(jobs()[name](spark, small))
    join_keys = re.findall(r"\) BroadcastHashJoin\nLeft keys \[\d+\]: \[(.*)\]", plan)
    assert all(re.fullmatch(r"rdate#\d+", key) for key in join_keys)


def test_top_holders_applies_partial_limit_before_shuffle(spark, small):
    assert "row_number(), 10, Partial" in get_physical_plan(
        jobs()["top_holders"](spark, small)
    )


def test_skew_join_applies_between_aggregations_on_same_key(
    spark, configure, many_partitions
):
    configure(SKEW_JOIN_CONF)
    skewed_key = F.expr("if(id % 3 = 0, 0, id)")
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", skewed_key)
    with_size_df = with_group_aggregates(df, ["key"], size=F.count("*"))
    actual_df = aggregate_by_keys(
        clear_output_partitioning(with_size_df),
        ["key"],
        checksum=F.sum(F.expr("id / size")),
    )
    assert len(actual_df.collect()) == 60_001
    assert "SortMergeJoin(skew=true)" in get_physical_plan(actual_df)


def test_positions_are_shuffled_three_times_before_final_aggregation(
    spark, small, configure
):
    configure(NO_BROADCAST_CONF)
    plan = get_physical_plan(Build.from_folder(spark, small).panel)
    exchanges = [
        block for block in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", block)
    ]
    position_pattern = r"shares(_adj)?#|permno#\w+, fdate#\w+, mgrno#"
    assert (
        sum(bool(re.search(position_pattern, exchange)) for exchange in exchanges) == 3
    )


def test_panel_uses_skew_joins_for_hot_manager_and_cusip_keys(
    spark, configure, many_partitions
):
    configure(SKEW_JOIN_CONF)
    day = "DATE '2020-03-31'"
    ids_df = spark.range(0, 60_000, numPartitions=8)
    stock_type_exprs = [
        f"'{codes[0]}' AS {name}" for name, codes in COMMON_STOCK_FILTERS.items()
    ]
    quote_exprs = [f"1D AS {name}" for name in QUOTE_COLUMNS[2:]]
    skewed_key_exprs = [
        "if(id % 3 = 1, 0, id) AS mgrno",
        "string(if(id % 3 = 2, 0, id)) AS cusip",
    ]
    tables = {
        "positions": ids_df.selectExpr(
            *skewed_key_exprs, f"{day} AS fdate", "id + 1D AS shares"
        ),
        "filings": ids_df.selectExpr(
            "id AS mgrno", f"{day} AS rdate", f"{day} AS fdate"
        ),
        "id_history": ids_df.selectExpr("id AS permno", "string(id) AS ncusip"),
        "market_monthly": ids_df.selectExpr(
            "id AS permno", f"{day} AS mthcaldt", *quote_exprs, *stock_type_exprs
        ),
    }
    panel_df = Build({name: materialize(df) for name, df in tables.items()}).base_panel
    assert max(row.numowners or 0 for row in panel_df.collect()) == 20_001
    skew_key_pattern = r"SortMergeJoin\(skew=true\).*\nLeft keys \[2\]: \[(\w+)#"
    assert sorted(re.findall(skew_key_pattern, get_physical_plan(panel_df))) == [
        "cusip",
        "mgrno",
    ]
