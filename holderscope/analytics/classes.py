"""Ownership by manager class, and manager transitions between classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.functions.measures import ownership_ratio
from holderscope.functions.numbers import sum_if
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.operators.ranking import add_global_row_number
from holderscope.operators.selection import select_first_per_key
from holderscope.operators.timeseries import as_of_join
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import (
    MANAGER_YEAR_KEY,
    TRADING_CLASSES,
    get_unambiguous_classes,
    join_by_report_year,
    class_column_name,
    filter_valid_classes,
)
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import filter_with_shares_outstanding
from holderscope.plans.panel import join_to_market_spine
from holderscope.sources.schemas import MANAGER_TRAIT_COLUMNS, REPORTS_SCHEMA
from holderscope.sources.storage import materialize
from holderscope.sources.tables import read_table

# Grouping columns for each subtotal of the value rollup. Entries must stay in grouping id order.
GROUPING_SETS = {
    "type_tqi": ("type", "tqi"),
    "type": ("type",),
    "tqi": ("tqi",),
    "total": (),
}


def aggregate_ownership_by_trait(build: Build) -> DataFrame:
    """Compute the owner count and ownership ratio for each code of the nine manager traits.

    As in the panel, a manager listed twice contributes its shares twice but counts as one owner.
    Trait codes are dictionary-encoded as an integer array on each holding and exploded only after
    the last shuffle.
    """
    trait_key = ["trait", "trait_code"]
    codes = (
        build.tables["manager_classes"]
        .unpivot(MANAGER_YEAR_KEY, MANAGER_TRAIT_COLUMNS, *trait_key)
        .dropna()
    )
    code_lookup = materialize(
        add_global_row_number(codes.select(trait_key).distinct(), trait_key, "number")
    )
    code_counts = aggregate_by_keys(
        lookup_join(codes, code_lookup, trait_key),
        [*MANAGER_YEAR_KEY, "number"],
        times=F.count("*"),
    )
    sorted_codes = F.sort_array(F.collect_list(F.struct("number", "times")))
    manager_traits = aggregate_by_keys(
        code_counts, MANAGER_YEAR_KEY, listed=sorted_codes
    ).select(
        *MANAGER_YEAR_KEY,
        F.col("listed.number").cast("array<int>").alias("numbers"),
        F.when(F.array_max("listed.times") > 1, F.col("listed.times")).alias("repeats"),
    )
    holdings = build.held_under(
        join_by_report_year(build.calendar, manager_traits, "inner")
    )
    holdings_with_tso = lookup_join(
        holdings.drop("tso"),
        filter_with_shares_outstanding(build.market),
        SECURITY_DATE_KEY,
        "inner",
    )
    by_code = aggregate_by_keys(
        holdings_with_tso.select("*", F.posexplode("numbers").alias("place", "number")),
        [*SECURITY_DATE_KEY, "number"],
        owner_count=F.count("*"),
        shares=F.sum(
            F.col("shares_adj") * F.coalesce(F.get("repeats", "place"), F.lit(1))
        ),
        tso=F.max("tso"),
    )
    io_ratio = ownership_ratio("shares").alias("io_ratio")
    decoded = lookup_join(by_code, code_lookup, ["number"])
    return decoded.select(*SECURITY_DATE_KEY, *trait_key, "owner_count", io_ratio)


def forward_fill_classes(calendar: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each report its manager's latest trading class as of the report year."""
    yearly_classes = select_first_per_key(
        filter_valid_classes(classes),
        MANAGER_YEAR_KEY,
        [F.desc_nulls_last("mgrver"), "tqi"],
    )
    return as_of_join(
        calendar.select(REPORTS_SCHEMA.names),
        yearly_classes.select(*MANAGER_YEAR_KEY, "tqi"),
        "mgrno",
        row_time=F.year("rdate"),
        fact_time=F.col("year"),
    ).drop("year")


def compute_exclusive_class_ratios(
    holdings_with_class: DataFrame, market: DataFrame
) -> DataFrame:
    """Compute class ratios that sum to the ownership ratio, given at most one ``tqi`` per holding."""
    class_filters = {
        class_column_name("io", name): F.col("tqi") == name for name in TRADING_CLASSES
    }
    class_filters["io_unclassified"] = F.isnull("tqi")
    share_sums = {
        name: sum_if(condition, "shares_adj")
        for name, condition in class_filters.items()
    }
    spine = join_to_market_spine(
        aggregate_by_keys(holdings_with_class, SECURITY_DATE_KEY, **share_sums), market
    )
    return spine.select(
        *SECURITY_DATE_KEY,
        *(ownership_ratio(name).alias(name) for name in class_filters),
    )


def count_transitions(classes: DataFrame) -> DataFrame:
    """Compute the yearly trading class transition matrix, excluding gaps and ambiguous years."""
    manager_window = Window.partitionBy("mgrno").orderBy("year")
    transitions = get_unambiguous_classes(classes).select(
        F.col("year").alias("from_year"),
        F.col("tqi").alias("from_class"),
        F.lead("tqi").over(manager_window).alias("to_class"),
        F.try_subtract(F.lead("year").over(manager_window), F.col("year")).alias("gap"),
    )
    origin_key = ["from_year", "from_class"]
    counts = aggregate_by_keys(
        transitions.filter("gap = 1"),
        [*origin_key, "to_class"],
        manager_count=F.count("*"),
    )
    origin_total = F.sum("manager_count").over(Window.partitionBy(*origin_key))
    return counts.withColumn("transition_share", F.col("manager_count") / origin_total)


def roll_up_value(valued_holdings: DataFrame, classes: DataFrame) -> DataFrame:
    """Sum dollar value per quarter by institution type and trading class, with subtotals and a total.

    Holdings are pre-aggregated to one row per manager and one per security within each type and
    class, so the grouping sets and exact distinct counts expand those rows instead of all holdings.
    """
    dedup_order = [
        F.desc_nulls_last("mgrver"),
        F.asc_nulls_last("type"),
        F.asc_nulls_last("tqi"),
    ]
    yearly_classes = select_first_per_key(
        classes, MANAGER_YEAR_KEY, dedup_order
    ).select(*MANAGER_YEAR_KEY, "type", "tqi")
    group_key = ["rdate", "type", "tqi"]
    pre_aggregated = (
        join_by_report_year(valued_holdings, yearly_classes)
        .groupingSets(
            [[*group_key, "mgrno"], [*group_key, "permno"]],
            *group_key,
            "mgrno",
            "permno",
        )
        .agg(F.sum("value_usd").alias("value_usd"))
    )
    grouping_sets = [["rdate", *columns] for columns in GROUPING_SETS.values()]
    rollup = pre_aggregated.groupingSets(grouping_sets, *group_key).agg(
        F.lit(list(GROUPING_SETS))[F.grouping_id()].alias("breakdown"),
        F.count("mgrno").alias("manager_count"),
        F.count_distinct("permno").alias("security_count"),
        sum_if(F.isnotnull("mgrno"), "value_usd").alias("value_usd"),
    )
    return rollup.select(
        "rdate",
        "breakdown",
        "type",
        "tqi",
        "manager_count",
        "security_count",
        "value_usd",
    )


def ownership_by_manager_trait(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return ownership by institution type, trading class, investment style and tax sensitivity."""
    return aggregate_ownership_by_trait(Build.from_folder(spark, folder, period))


def class_ratios_carried_forward(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return additive class ratios, forward-filling classes into years with no classification."""
    build = Build.from_folder(spark, folder, period)
    calendar = forward_fill_classes(build.calendar, build.tables["manager_classes"])
    return compute_exclusive_class_ratios(build.held_under(calendar), build.market)


def class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year manager transitions between trading classes."""
    return count_transitions(read_table(spark, folder, "manager_classes"))


def ownership_value_rollup(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the dollar value held per quarter by institution type and trading class."""
    build = Build.from_folder(spark, folder, period)
    return roll_up_value(build.valued, build.tables["manager_classes"])
