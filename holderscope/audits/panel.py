"""Coverage and data quality audits of the final panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.measures import ownership_ratio
from holderscope.functions.numbers import sum_if, weighted_mean
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.ranking import median, add_group_row_number
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import TRADING_CLASSES, class_column_name
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import filter_with_shares_outstanding
from holderscope.sources.storage import materialize


def reconcile_class_ratios(
    holdings_with_classes: DataFrame, market: DataFrame
) -> DataFrame:
    """Reconcile the class ratios of every held security with its ownership ratio.

    ``ior`` equals the three class ratios plus ``io_unclassified`` minus ``io_overcounted``.
    """
    class_row_count = sum(
        F.col(class_column_name("rows", name)) for name in TRADING_CLASSES
    )
    coverage = aggregate_by_keys(
        holdings_with_classes,
        SECURITY_DATE_KEY,
        io_total=F.sum("shares_adj"),
        unclassified_owners=F.count_if(class_row_count == 0),
        unclassified=sum_if(class_row_count == 0, "shares_adj"),
        overcounted=sum_if(
            class_row_count > 1, (class_row_count - 1) * F.col("shares_adj")
        ),
    )
    return coverage.join(
        filter_with_shares_outstanding(market), list(SECURITY_DATE_KEY)
    ).select(
        *SECURITY_DATE_KEY,
        ownership_ratio("io_total").alias("ior"),
        "unclassified_owners",
        ownership_ratio("unclassified").alias("io_unclassified"),
        ownership_ratio("overcounted").alias("io_overcounted"),
    )


def summarize_quality(panel: DataFrame) -> DataFrame:
    """Compute quarterly row and flag counts, and mean, exact median and value-weighted ``ior``."""
    projected = panel.select(
        *SECURITY_DATE_KEY, "ior", "io_missing", "io_g1", "p", "dbreadth", "me"
    )
    return aggregate_by_keys(
        add_group_row_number(materialize(projected), ["rdate"], ["ior", "permno"]),
        ["rdate"],
        security_count=F.count("*"),
        missing_count=F.sum("io_missing"),
        above_one_count=F.sum("io_g1"),
        no_price_count=F.count_if(F.isnull("p")),
        no_breadth_count=F.count_if(F.isnull("dbreadth")),
        mean_ior=F.avg("ior"),
        median_ior=median("ior"),
        weighted_ior=weighted_mean(F.col("ior"), F.when(F.col("me") > 0, F.col("me"))),
    )


def class_coverage_gap(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Attribute gaps between class and ownership ratios to missing or duplicate classifications."""
    build = Build.from_folder(spark, folder, period)
    return reconcile_class_ratios(build.held_with_classes, build.market)


def panel_quality_by_quarter(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row of coverage and data quality metrics per quarter of the panel."""
    return summarize_quality(Build.from_folder(spark, folder, period).base_panel)
