"""Incremental updates to saved tables: new vintages, period extensions and classification editions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.functions.numbers import all_present
from holderscope.jobs.outputs import OutputFolder
from holderscope.operators.changes import get_changed_rows, label_changes
from holderscope.operators.joins import (
    lookup_join,
    lookup_by_date,
    add_match_flag,
    aggregate_by_keys,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import MANAGER_YEAR_KEY, class_share_aggregates
from holderscope.plans.filings import REPORT_KEY, build_filing_calendar, reports
from holderscope.plans.holdings import SECURITY_DATE_KEY, build_bucketed_holdings
from holderscope.plans.panel import build_panel_from_totals, aggregate_security_totals
from holderscope.sources.class_file import class_file_load
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import MANAGER_CLASSES_SCHEMA, REPORTS_SCHEMA
from holderscope.sources.storage import materialize, new_temp_path
from holderscope.sources.tables import SourceFolder, read_table

REPORT_FLAG_COLUMNS = ("first_report", "last_report")
CALENDAR_COLUMNS = (*REPORT_FLAG_COLUMNS, "num_inst")
LAST_PUBLISHED = date(2024, 12, 31)
DELIVERY_CUTOFFS = (LAST_PUBLISHED, date(2025, 6, 30))


class IncrementalHoldingsTable:
    """A holdings table that merges new vintages without rereading earlier positions.

    A delivery is a :class:`Build` containing the filings and positions of the delivered vintages,
    each of which must be complete. A companion table stores the first vintage of every report seen
    so far and is used to find existing rows whose flags or filer count a delivery changes.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.holdings = output.holdings
        self.reports = PartitionedTable(
            output.spark, f"{output.path}/reports", REPORTS_SCHEMA, F.year("rdate")
        )

    def start(self, build: Build) -> None:
        """Overwrite the holdings and reports tables from a full build."""
        self.holdings.replace(build.holdings_to_save, gathered=True)
        self.reports.replace(reports(build.tables["filings"]))

    def merge(self, delivery: Build) -> None:
        """Upsert a delivery by key, rewriting only the affected quarters.

        Reports are written last, so an interrupted merge is safe to retry. The merge is
        idempotent: repeating a delivery finds no changed reports and writes no holdings.
        """
        incoming = reports(delivery.tables["filings"])
        existing = self.reports.read()
        current = build_filing_calendar(
            reports(existing.unionByName(incoming)), delivery.period
        )
        previous = build_filing_calendar(existing, delivery.period)
        changed = lookup_join(
            current, previous, [*REPORTS_SCHEMA.names, *REPORT_FLAG_COLUMNS], "anti"
        )
        changed = materialize(
            add_match_flag(changed, existing, REPORTS_SCHEMA.names, "vintage_known")
        )
        # A date's filer count can only change when one of its reports changes.
        filer_counts = aggregate_by_keys(changed, ["rdate"], filers=F.max("num_inst"))

        def apply_changes(saved: DataFrame) -> DataFrame:
            new_reports = changed.filter("NOT vintage_known").drop("vintage_known")
            new_holdings = build_bucketed_holdings(
                delivery.positions, new_reports, delivery.quoted_codes
            )
            return _update_calendar_columns(saved, changed, filer_counts).unionByName(
                new_holdings
            )

        self.holdings.revise(changed, apply_changes)
        self.reports.revise(
            incoming, lambda saved: reports(saved.unionByName(incoming))
        )


def _update_calendar_columns(
    holdings: DataFrame, changed: DataFrame, filer_counts: DataFrame
) -> DataFrame:
    """Update the report flags and filer counts of existing holdings.

    Only changed reports are joined, so a small delivery does not shuffle a large table. If a
    late-arriving earlier vintage supersedes a report's vintage, that report's rows are dropped.
    """
    updates = changed.select(
        *REPORT_KEY, F.struct("vintage_known", *REPORT_FLAG_COLUMNS).alias("news")
    )
    joined = lookup_by_date(lookup_join(holdings, updates, REPORT_KEY), filer_counts)
    flags = {name: F.coalesce(f"news.{name}", name) for name in REPORT_FLAG_COLUMNS}
    updated = joined.withColumns(
        {**flags, "num_inst": F.coalesce("filers", "num_inst")}
    )
    return updated.filter("news IS NULL OR news.vintage_known").select(holdings.columns)


@dataclass(frozen=True, eq=False)
class ExtendedBuild(Build):
    """A build that also computes the panel as of an earlier date, in one pass over the positions."""

    published_end: date = LAST_PUBLISHED

    @cached_property
    def published(self) -> Period:
        """The published period, which excludes later reports and later vintages."""
        return Period(self.period.start, self.published_end)

    @cached_property
    def saved_totals(self) -> DataFrame:
        """Security totals for the ``published`` and full periods, materialized on first use."""
        in_published = self.published.contains("rdate") & self.published.contains(
            "fdate"
        )
        versions = F.explode(
            F.when(in_published, F.lit([True, False])).otherwise(F.lit([False]))
        )
        holdings = self.held_with_classes.withColumn("published", versions)
        return materialize(
            aggregate_security_totals(
                holdings, ["published"], **class_share_aggregates()
            )
        )

    @cached_property
    def panel(self) -> DataFrame:
        """The panel for the full period."""
        return build_panel_from_totals(
            self.saved_totals.filter("NOT published"), self.market
        )

    @cached_property
    def published_panel(self) -> DataFrame:
        """The panel for the published period."""
        published_build = Build(self.tables, self.published)
        # A partial quarter has different split factors, and therefore different holdings.
        if self.published != self.published.to_quarter_end():
            return published_build.panel
        return build_panel_from_totals(
            self.saved_totals.filter("published"), published_build.market
        )


def extend_panel(table: PartitionedTable, build: Build) -> None:
    """Extend a saved panel to the build's period, upserting only new and changed rows.

    Earlier quarters are recomputed too, because a late vintage is only included once the period
    has market data for its date.
    """
    revisions = materialize(
        get_changed_rows(table.read(), build.panel, SECURITY_DATE_KEY)
    )
    table.upsert(revisions, SECURITY_DATE_KEY)


class ClassTable:
    """The manager classification table. Rows missing a manager or year are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Misaligned fields can produce arbitrary years, so out-of-range values share one partition.
        partition = F.when(F.col("year").between(1900, 2199), F.col("year")).otherwise(
            0
        )
        self.table = PartitionedTable(
            spark, f"{path}/manager_classes", MANAGER_CLASSES_SCHEMA, partition
        )
        self.quarantine = f"{path}/quarantine"

    def start(self, snapshot: DataFrame) -> None:
        """Overwrite the table with a full snapshot."""
        self.table.replace(self._keyed(snapshot, "stored_classes"))

    def merge(self, edition: DataFrame) -> DataFrame:
        """Upsert an edition, replacing each manager-year it covers with all its rows for that key.

        Returns the saved table with ``change_type``: kept, replaced or added.
        """
        valid_rows = self._keyed(edition, "class_edition")
        existing = self.table.read().select(
            *MANAGER_YEAR_KEY, F.lit("replaced").alias("change_type")
        )
        incoming_keys = valid_rows.select(*MANAGER_YEAR_KEY).distinct()
        changes = materialize(
            lookup_join(incoming_keys, existing.distinct(), MANAGER_YEAR_KEY).fillna(
                "added"
            )
        )
        self.table.upsert(valid_rows, MANAGER_YEAR_KEY)
        labelled = lookup_join(self.table.read(), changes, MANAGER_YEAR_KEY).fillna(
            "kept", "change_type"
        )
        return labelled.select(*MANAGER_CLASSES_SCHEMA.names, "change_type")

    def _keyed(self, df: DataFrame, source_name: str) -> DataFrame:
        has_key = all_present(*MANAGER_YEAR_KEY)
        df.filter(~has_key).write.parquet(
            f"{self.quarantine}/{source_name}", mode="overwrite"
        )
        return df.filter(has_key)


def filter_vintages_between(
    build: Build, after: date | None, through: date | None
) -> Build:
    """Filter a build's filings and positions to vintage dates in ``(after, through]``."""
    tables = {name: build.tables[name] for name in ("market_monthly", "id_history")}
    for name in ("filings", "positions"):
        df = build.tables[name]
        df = df.filter(F.col("fdate") > after) if after else df
        tables[name] = df.filter(F.col("fdate") <= through) if through else df
    return Build(tables, build.period)


def holdings_vintage_upsert(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Save the holdings as of the first cutoff, merge later vintages, and label the changes."""
    build = Build.from_folder(spark, folder, period)
    initial, *deliveries = (
        filter_vintages_between(build, *span)
        for span in pairwise([None, *cutoffs, None])
    )
    table = IncrementalHoldingsTable(OutputFolder(spark, output))
    table.start(initial)
    # Vintages arrive in order here, so a report's holdings are either all existing or all new.
    before = materialize(
        table.holdings.read().select(*REPORT_KEY, *CALENDAR_COLUMNS).distinct()
    )
    for delivery in deliveries:
        table.merge(delivery)
    after = table.holdings.read()
    labels = label_changes(
        before, after.select(before.columns).distinct(), REPORT_KEY, CALENDAR_COLUMNS
    )
    return _with_change_type(
        after, materialize(labels.select(*REPORT_KEY, "change_type"))
    )


def _with_change_type(holdings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``change_type`` by joining each date's most common value, then per-report overrides."""
    defaults = aggregate_by_keys(
        labels, ["rdate"], usual=F.mode("change_type", deterministic=True)
    )
    overrides = (
        lookup_by_date(labels, defaults).filter("change_type <> usual").drop("usual")
    )
    labelled = lookup_join(
        lookup_by_date(holdings, defaults), materialize(overrides), REPORT_KEY
    )
    return labelled.selectExpr(
        *holdings.columns, "coalesce(change_type, usual) AS change_type"
    )


def panel_period_extension(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
    published_end: date = LAST_PUBLISHED,
) -> DataFrame:
    """Save the panel through ``published_end``, extend it, and label the revised published rows."""
    if period.end < published_end:
        raise ValueError(
            f"{period} does not extend a panel that ends on {published_end}"
        )
    build = ExtendedBuild(SourceFolder(spark, folder), period, published_end)
    table = OutputFolder(spark, output).panel
    table.replace(build.published_panel)
    compare_columns = ("numowners", "dbreadth")
    before = materialize(table.read().select(*SECURITY_DATE_KEY, *compare_columns))
    extend_panel(table, build)
    return label_changes(before, table.read(), SECURITY_DATE_KEY, compare_columns)


def class_edition_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a source folder's existing classification and upsert the newer edition into it."""
    classes = ClassTable(spark, output or new_temp_path(spark, "output"))
    classes.start(read_table(spark, folder, "manager_classes"))
    return classes.merge(class_file_load(spark, folder))
