"""Test that streaming and batch results match regardless of input order, batching and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holderscope import Build
from holderscope.sources.storage import StoragePath
from holderscope.sources.stream_state import StreamState
from holderscope.sources.tables import get_table_path
from holderscope.streaming.filings import FilingRuns, LiveCalendar
from holderscope.streaming.market import LiveMarket
from holderscope.streaming.positions import (
    LiveOwnership,
    PositionIntake,
    VintageMatcher,
)
from tests.sample_data import (
    COMMON_STOCK_CODES,
    month_end,
    quarter,
    write_rows,
    write_sources,
)

Q1, Q2, Q3, Q4 = map(quarter, (1, 2, 3, 4))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def write_landing_files(landing_dir: str, **tables) -> None:
    for source, rows in tables.items():
        table_dir = Path(get_table_path(landing_dir, source))
        write_rows(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", source, rows
        )


def run_batch_and_collect(job, landing_dir: str, **tables) -> list:
    write_landing_files(landing_dir, **tables)
    job.follow(landing_dir).awaitTermination()
    return sorted(job.read().collect())


def test_late_arriving_quote_does_not_overwrite_newer_month(spark, landing, output):
    job = LiveMarket(spark, output)
    expected = [(1, Q1, 1.0, None, 5000.0, None)]
    assert (
        run_batch_and_collect(
            job, landing, market_monthly=[(1, Q1, 5, None, 1, 1, *COMMON_STOCK_CODES)]
        )
        == expected
    )
    february_quote = (1, month_end(2020, 2), 9, 20, 1, 1, *COMMON_STOCK_CODES)
    assert (
        run_batch_and_collect(job, landing, market_monthly=[february_quote]) == expected
    )


def test_late_filing_updates_flags_counts_and_vintages(spark, landing, output):
    job = LiveCalendar(spark, output)
    filings = [(1, quarter(0), Q1), (1, Q1, Q1), (1, Q3, Q3), (1, Q4, Q4), (2, Q2, Q4)]
    assert run_batch_and_collect(job, landing, filings=filings) == [
        (1, Q1, Q1, 0, 1, 1),
        (1, Q3, Q3, 1, 0, 1),
        (1, Q4, Q4, 0, 1, 1),
        (2, Q2, Q4, 1, 1, 1),
    ]
    assert run_batch_and_collect(job, landing, filings=[(1, Q2, Q4), (2, Q2, Q2)]) == [
        (1, Q1, Q1, 0, 0, 1),
        (1, Q2, Q4, 0, 0, 2),
        (1, Q3, Q3, 0, 0, 1),
        (1, Q4, Q4, 0, 1, 1),
        (2, Q2, Q2, 1, 1, 2),
    ]


def test_filing_for_missing_quarter_merges_adjacent_runs(spark, landing, output):
    job = FilingRuns(spark, output)
    initial_runs = run_batch_and_collect(
        job, landing, filings=[(1, Q1, Q1), (1, Q1, Q2), (1, Q3, Q3)]
    )
    assert initial_runs == [(1, Q1, Q1, 1, 2), (1, Q3, Q3, 1, 1)]
    assert run_batch_and_collect(job, landing, filings=[(1, Q2, Q4)]) == [
        (1, Q1, Q3, 3, 4)
    ]


def test_vintage_status_updates_when_matching_record_arrives(spark, landing, output):
    job = VintageMatcher(spark, output)
    unmatched_rows = run_batch_and_collect(
        job, landing, filings=[(1, Q1, Q1)], positions=[(2, Q1, None, None)]
    )
    assert unmatched_rows == [(1, Q1, 1, 0, "no_positions"), (2, Q1, 0, 1, "no_filing")]
    matched_rows = run_batch_and_collect(
        job, landing, filings=[(2, Q1, Q1)], positions=[(1, Q1, "A", 5)]
    )
    assert matched_rows == [(1, Q1, 1, 1, "matched"), (2, Q1, 1, 1, "matched")]


def test_ingestion_quarantines_invalid_rows_and_ignores_duplicates(
    spark, landing, output
):
    job = PositionIntake(spark, output)
    valid_row = (1, Q1, "A", 5.0)
    invalid_row = (1, Q1, "A", -5.0)
    assert run_batch_and_collect(job, landing, positions=[invalid_row]) == []
    assert run_batch_and_collect(job, landing, positions=[valid_row, valid_row]) == [
        (1, Q1, 1, 1, 5)
    ]
    assert run_batch_and_collect(
        job, landing, positions=[valid_row, (1, Q1, "A", 6)]
    ) == [(1, Q1, 2, 1, 11)]
    assert job.quarantine.read().collect() == [invalid_row]


def test_ingestion_accepts_vintage_with_mistyped_year(spark, landing, output):
    job = PositionIntake(spark, output)
    row = (1, date(20, 3, 31), "A", 5.0)
    for _ in range(2):
        assert run_batch_and_collect(job, landing, positions=[row]) == [
            (*row[:2], 1, 1, 5)
        ]


@pytest.mark.parametrize("kind", [FilingRuns, PositionIntake, LiveOwnership])
def test_single_row_updates_one_bucket_with_bounded_file_count(
    spark, tmp_path, monkeypatch, kind
):
    source_dir = write_sources(
        tmp_path / "sources",
        market_monthly=[(n, Q1, 5, 2, 1, 1, *COMMON_STOCK_CODES) for n in range(20)],
        id_history=[(n, str(n)) for n in range(20)],
        filings=[(n, Q1, Q1) for n in range(20)],
        positions=[(n, Q1, str(n), 5) for n in range(20)],
    )
    build = Build.from_folder(spark, source_dir)
    output_dir = tmp_path / "output"
    static_inputs = [build] if kind is LiveOwnership else []
    source_df = build.tables[kind.sources[0]]
    kind(spark, str(output_dir), *static_inputs, buckets=4).apply(source_df, 0)
    job = kind(spark, str(output_dir), *static_inputs)
    original_scan = StreamState._scan
    scanned_buckets = set()

    def list_data_files() -> set[Path]:
        return {
            file for file in output_dir.rglob("*.parquet") if "static" not in file.parts
        }

    def record_scan(state, buckets):
        scanned_buckets.update(buckets)
        return original_scan(state, buckets)

    initial_files = list_data_files()
    monkeypatch.setattr(StreamState, "_scan", record_scan)
    for batch_id in (1, 2, 3):
        job.apply(source_df.filter("mgrno = 7"), batch_id)
    [bucket] = scanned_buckets
    assert all(
        file.parent.name.startswith(f"part={bucket}")
        for file in list_data_files() ^ initial_files
    )
    assert len(list_data_files()) == len(initial_files) + 1 > 4
    assert job.read().count() == 20


def test_interrupted_batch_commit_preserves_previous_state(
    spark, landing, output, monkeypatch
):
    job = FilingRuns(spark, output)
    original_write = StoragePath.write_text
    committed_rows = run_batch_and_collect(job, landing, filings=[(1, Q1, Q1)])

    def fail_mid_write(file, text):
        original_write(file, text[:9])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoragePath, "write_text", fail_mid_write)
        run_batch_and_collect(job, landing, filings=[(1, Q2, Q2)])
    assert job.read().collect() == committed_rows
    assert run_batch_and_collect(job, landing) == [(1, Q1, Q2, 2, 2)]
