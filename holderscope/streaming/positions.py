"""Streaming jobs for position ingestion, reconciliation and ownership metrics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holderscope.functions.measures import concentration
from holderscope.functions.numbers import square
from holderscope.operators.joins import aggregate_by_keys
from holderscope.plans.build import Build
from holderscope.plans.filings import VINTAGE_KEY, filter_valid_filings
from holderscope.plans.holdings import (
    HOLDING_KEY,
    SECURITY_DATE_KEY,
    filter_valid_holdings,
    is_valid_position,
    join_codes_to_market,
    build_report_holdings,
    filter_usable_positions,
)
from holderscope.sources.batch_log import BatchLog
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import (
    BIGINT,
    DATE,
    HOLDINGS_SCHEMA,
    PANEL_SCHEMA,
    POSITIONS_SCHEMA,
    REPORTS_SCHEMA,
    STRING,
    make_schema,
)
from holderscope.sources.storage import materialize, release_materialized, save_parquet
from holderscope.sources.stream_state import StreamState
from holderscope.streaming.job import StreamJob

MATCHES_SCHEMA = make_schema(
    mgrno=BIGINT,
    fdate=DATE,
    report_dates=ArrayType(DATE),
    report_count=BIGINT,
    position_count=BIGINT,
    status=STRING,
)
HELD_SHARES_SCHEMA = StructType(
    [HOLDINGS_SCHEMA[name] for name in (*HOLDING_KEY, "shares_adj")]
)
METRICS_SCHEMA = StructType(
    [
        PANEL_SCHEMA[name]
        for name in (*SECURITY_DATE_KEY, "numowners", "io_total", "ioc_hhi")
    ]
)


class PositionIntake(StreamJob):
    """Deduplicates and stores valid positions, no matter how late a duplicate arrives.

    Invalid rows are quarantined. Duplicates are detected against the stored positions:
    each batch reads only the buckets for its managers and quarters, and shuffles them once.
    """

    sources = ("positions",)

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output)
        self.state = StreamState(
            spark, f"{output}/positions", POSITIONS_SCHEMA, "mgrno", "fdate", buckets
        )
        self.quarantine = BatchLog(spark, f"{output}/quarantine", POSITIONS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.filter(~is_valid_position()), batch_id)
        self.state.keep_greatest(
            batch.filter(is_valid_position()), POSITIONS_SCHEMA.names, batch_id
        )

    def read(self) -> DataFrame:
        """Return the line count, distinct CUSIP count and total shares per manager and vintage."""
        return aggregate_by_keys(
            self.state.read().repartition(*VINTAGE_KEY),
            VINTAGE_KEY,
            line_count=F.count("*"),
            cusip_count=F.count_distinct("cusip"),
            total_shares=F.sum("shares"),
        )


class VintageMatcher(StreamJob):
    """Counts reports and positions per vintage, and flags vintages that are missing either.

    Unions the filings and positions streams and stores one row per manager and vintage.
    A stream-stream join would have to keep every position in state.
    """

    sources = ("filings", "positions")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = PartitionedTable.by_quarter(
            spark, f"{output}/vintages", MATCHES_SCHEMA, "fdate"
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        filings, positions = streams
        valid_filings = filter_valid_filings(filings).select(*VINTAGE_KEY, "rdate")
        return valid_filings.unionByName(
            positions.select(*VINTAGE_KEY).dropna(), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_position = F.isnull("rdate")
        counts = aggregate_by_keys(
            batch, [*VINTAGE_KEY, "rdate"], position_count=F.count_if(is_position)
        )
        updates = counts.select(
            *VINTAGE_KEY, F.array("rdate").alias("report_dates"), "position_count"
        )
        status = (
            F.when(F.col("position_count") == 0, "no_positions")
            .when(F.col("report_count") == 0, "no_filing")
            .otherwise("matched")
        )

        def merge_batch(existing: DataFrame) -> DataFrame:
            dates = F.array_compact(
                F.array_distinct(F.flatten(F.collect_list("report_dates")))
            )
            return aggregate_by_keys(
                existing.select(updates.columns).union(updates),
                VINTAGE_KEY,
                report_dates=dates,
                report_count=F.size(dates),
                position_count=F.sum("position_count"),
            ).withColumn("status", status)

        self.table.revise(batch, merge_batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("report_dates")


class LiveOwnership(StreamJob):
    """Maintains owner count, shares held and concentration per security and report date.

    ``static`` supplies the filings, identifiers and market data, which are prepared once. Holdings
    are bucketed by quarter and security, and each batch recomputes metrics for the affected
    buckets. A manager's larger position thus replaces its smaller one without accumulating error.
    """

    sources = ("positions",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        static: Build,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.static = static
        path = f"{output}/holdings"
        self.state = StreamState(
            spark, path, HELD_SHARES_SCHEMA, "permno", "rdate", buckets
        )

    @cached_property
    def _lookups(self) -> list[DataFrame]:
        """The split factor and calendar lookup tables, written on the first batch after each start."""
        factors = self.static.market.select("permno", "qdate", "cfacshr")
        tables = {
            "factors": join_codes_to_market(self.static.codes, factors),
            "calendar": self.static.calendar.select(REPORTS_SCHEMA.names),
        }
        return [
            save_parquet(df, f"{self.output}/static/{name}")
            for name, df in tables.items()
        ]

    @property
    def measures(self) -> PartitionedTable:
        """The persisted metrics table, with the same partitioning as the holdings."""
        return PartitionedTable(
            self.spark, f"{self.output}/measures", METRICS_SCHEMA, self.state.bucket()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        factors, calendar = self._lookups
        holdings = build_report_holdings(
            filter_usable_positions(batch, self.static.period), calendar, factors
        )
        updates = materialize(
            filter_valid_holdings(holdings).select(HELD_SHARES_SCHEMA.names)
        )
        totals = aggregate_by_keys(
            self.state.keep_greatest(updates, HOLDING_KEY, batch_id),
            SECURITY_DATE_KEY,
            numowners=F.count("*"),
            io_total=F.sum("shares_adj"),
            io_ss=F.sum(square("shares_adj")),
        )
        self.measures.replace_partitions(totals.withColumn("ioc_hhi", concentration()))
        release_materialized(updates)

    def read(self) -> DataFrame:
        return self.measures.read()
