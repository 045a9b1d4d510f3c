"""Streaming job that maintains the quarter-end market table from monthly rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.market import select_latest_per_quarter, build_observations
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import MARKET_MONTHLY_SCHEMA, MARKET_QUARTERLY_SCHEMA
from holderscope.streaming.job import StreamJob

# Store the trading date so that incoming rows can be compared with the existing row.
OBSERVATIONS_SCHEMA = StructType(
    [*MARKET_QUARTERLY_SCHEMA, MARKET_MONTHLY_SCHEMA["mthcaldt"]]
)


class LiveMarket(StreamJob):
    """Upserts the latest row per security and quarter, using the batch build's ordering."""

    sources = ("market_monthly",)

    def __init__(
        self, spark: SparkSession, output: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        super().__init__(spark, output)
        self.period = period
        self.table = PartitionedTable.by_quarter(
            spark, f"{output}/market", OBSERVATIONS_SCHEMA, "qdate"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = build_observations(batch, self.period)
        self.table.revise(
            updates,
            lambda existing: select_latest_per_quarter(existing.unionByName(updates)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(MARKET_QUARTERLY_SCHEMA.names)
