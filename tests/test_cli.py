"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from holderscope.cli import main
from holderscope.streaming.filings import LiveCalendar
from tests.sample_data import quarter, write_rows


def test_stream_command_writes_calendar(spark, tmp_path):
    filing = (1, quarter(1), quarter(1))
    write_rows(tmp_path / "filings.parquet" / "first.parquet", "filings", [filing])
    main(
        [
            "stream",
            "calendar",
            "--sources",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert LiveCalendar(spark, str(tmp_path / "out")).read().count() == 1
