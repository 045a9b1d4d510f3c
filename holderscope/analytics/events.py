"""Event studies of ownership changes against size-matched control securities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.audits.market import split_events
from holderscope.functions.dates import quarter_end, quarter_index
from holderscope.functions.numbers import or_zero
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.operators.ranking import find_nearest_by_value
from holderscope.operators.timeseries import quarter_range_window
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.sources.storage import materialize

MIN_SPLIT_RATIO = 1.25
EVENT_QUARTERS = 4


def run_split_event_study(panel: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute difference-in-differences in owner count and ownership ratio around each split.

    Changes are measured from the quarter end before the split, for up to four quarters either side.
    The control is the security closest in market value on that date whose share factor does not
    change in the split's quarter. Ties are broken by the smallest ``permno``.
    """
    snapshot = F.struct("rdate", or_zero("numowners").alias("owners"), "ior")
    event_window = quarter_range_window(
        ["permno"], 1 - EVENT_QUARTERS, 1 + EVENT_QUARTERS
    )
    with_snapshots = panel.withColumns(
        {"base": snapshot, "track": F.collect_list(snapshot).over(event_window)}
    )
    base_date = quarter_end("mdate", -1).alias("rdate")
    upcoming_splits = aggregate_by_keys(
        splits, ["permno", base_date], ratio=F.max("split_ratio")
    )
    eligible = with_snapshots.filter("me > 0").select(
        *SECURITY_DATE_KEY, "me", "base", "track"
    )
    eligible = materialize(lookup_join(eligible, upcoming_splits, SECURITY_DATE_KEY))
    events = eligible.filter(F.col("ratio") >= MIN_SPLIT_RATIO)
    matched_pairs = find_nearest_by_value(
        events, eligible.filter("ratio IS NULL"), "permno", "me"
    )

    def build_delta_entry(observation: Column) -> Column:
        offset = quarter_index(observation["rdate"]) - quarter_index("rdate") - 1
        changes = (
            (observation[name] - F.col("base")[name]).alias(name)
            for name in ("owners", "ior")
        )
        return F.struct(offset, F.struct(*changes))

    deltas = eligible.select(
        *SECURITY_DATE_KEY, F.map_from_entries(F.transform("track", build_delta_entry))
    )
    event_deltas = lookup_join(
        matched_pairs,
        deltas.toDF(*SECURITY_DATE_KEY, "own"),
        SECURITY_DATE_KEY,
        "inner",
    )
    paired_deltas = lookup_join(
        event_deltas,
        deltas.toDF("nearest", "rdate", "control"),
        ["nearest", "rdate"],
        "inner",
    )
    offsets = F.explode(F.array_intersect(F.map_keys("own"), F.map_keys("control")))
    effects = (
        F.expr(
            f"own[quarter_offset].{name} - control[quarter_offset].{name} AS {name}_effect"
        )
        for name in ("owners", "ior")
    )
    return paired_deltas.withColumn("quarter_offset", offsets).select(
        "permno",
        quarter_end("rdate", 1).alias("event_qdate"),
        "quarter_offset",
        F.col("nearest").alias("control_permno"),
        *effects,
    )


def split_event_study(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the effect of stock splits on the investor base using size-matched controls."""
    panel = Build.from_folder(spark, folder, period).base_panel
    return run_split_event_study(panel, split_events(spark, folder, period))
