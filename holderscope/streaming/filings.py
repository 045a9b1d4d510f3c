"""Streaming jobs that maintain the filing calendar and managers' runs of consecutive reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holderscope.functions.dates import quarter_end, quarter_index
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.filings import (
    filter_valid_filings,
    build_filing_calendar,
    reports,
)
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import (
    BIGINT,
    CALENDAR_SCHEMA,
    DATE,
    INT,
    REPORTS_SCHEMA,
    make_schema,
)
from holderscope.sources.stream_state import StreamState
from holderscope.streaming.job import StreamJob

RUNS_SCHEMA = make_schema(
    mgrno=BIGINT,
    start_rdate=DATE,
    end_rdate=DATE,
    quarter_count=INT,
    filing_count=BIGINT,
)


class LiveCalendar(StreamJob):
    """Maintains the filing calendar. Late filings can change first vintages, flags and filer counts.

    A report only affects flags within one quarter of it, so each batch recomputes those quarters
    from the stored reports within two quarters, without scanning the rest of the history.
    """

    sources = ("filings",)

    def __init__(
        self, spark: SparkSession, output: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        super().__init__(spark, output)
        self.period = period
        self.reports = PartitionedTable.by_quarter(
            spark, f"{output}/reports", REPORTS_SCHEMA, "rdate"
        )
        self.calendar = PartitionedTable.by_quarter(
            spark, f"{output}/calendar", CALENDAR_SCHEMA, "rdate"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        filings = filter_valid_filings(batch).select(REPORTS_SCHEMA.names)
        self.reports.revise(
            filings, lambda existing: reports(existing.unionByName(filings)), batch_id
        )
        nearby_reports = self.reports.read_partitions(_get_nearby_quarters(filings, 2))
        recomputed = build_filing_calendar(nearby_reports, self.period).withColumn(
            "end", quarter_end("rdate")
        )
        affected_quarters = _get_nearby_quarters(filings, 1)
        updates = lookup_join(
            recomputed, affected_quarters.toDF("end"), ["end"], "semi"
        )
        self.calendar.revise(affected_quarters, lambda _: updates, batch_id)

    def read(self) -> DataFrame:
        return self.calendar.read()


def _get_nearby_quarters(df: DataFrame, max_offset: int) -> DataFrame:
    quarter_ends = [
        quarter_end("rdate", offset) for offset in range(-max_offset, max_offset + 1)
    ]
    return (
        df.select("rdate")
        .distinct()
        .select(F.explode(F.array(quarter_ends)).alias("rdate"))
    )


def merge_runs(date_ranges: DataFrame) -> DataFrame:
    """Merge each manager's report date ranges that overlap or fall in adjacent quarters."""
    window = Window.partitionBy("mgrno").orderBy("start_rdate", "end_rdate")
    previous_max_end = F.max("end_rdate").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = quarter_index("start_rdate") - quarter_index(previous_max_end) > 1
    flagged_ranges = date_ranges.withColumn("after_gap", after_gap)
    start = F.min("start_rdate")
    end = F.max("end_rdate")
    return aggregate_by_keys(
        flagged_ranges.withColumn("run", F.count_if("after_gap").over(window)),
        ["mgrno", "run"],
        start_rdate=start,
        end_rdate=end,
        quarter_count=quarter_index(end) - quarter_index(start) + 1,
        filing_count=F.sum("filing_count"),
    ).drop("run")


class FilingRuns(StreamJob):
    """Tracks each manager's runs of consecutive reporting quarters; filling a gap merges two runs.

    Each batch reads only the buckets for its managers and merges only those managers' runs.
    """

    sources = ("filings",)

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output)
        self.state = StreamState(
            spark, f"{output}/runs", RUNS_SCHEMA, "mgrno", buckets=buckets
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        range_bounds = [
            F.col("rdate").alias(name) for name in ("start_rdate", "end_rdate")
        ]
        new_ranges = aggregate_by_keys(
            filter_valid_filings(batch),
            ["mgrno", *range_bounds],
            filing_count=F.count("*"),
        )
        managers = new_ranges.select("mgrno").distinct()

        def merge_batch(existing: DataFrame) -> DataFrame:
            affected, unaffected = (
                lookup_join(existing, managers, ["mgrno"], how)
                for how in ("semi", "anti")
            )
            return unaffected.unionByName(
                merge_runs(affected.drop("quarter_count").unionByName(new_ranges))
            )

        self.state.merge(managers, merge_batch, batch_id)

    def read(self) -> DataFrame:
        return self.state.read()
