"""Tests for job output on disk: reruns, restarts, merges, quarantines and exports."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holderscope import Period
from holderscope.jobs.validation import source_validation, validate
from holderscope.sources.tables import SchemaError, read_table
from tests.sample_data import quarter, write_sources

FIRST_HALF_2020 = Period(date(2020, 1, 1), quarter(2))


def list_data_files(path: str) -> set[Path]:
    return {
        file for file in Path(path).rglob("part-*") if "_revision" not in file.parts
    }


class TestValidation:
    def test_quarantines_invalid_rows_with_all_violated_rules(self, spark, tmp_path):
        valid_row = (1, quarter(1), "0000000A", 5)
        invalid_row = (None, quarter(1), "0000000A\n", float("nan"))
        source_dir = write_sources(
            tmp_path / "in", positions=[valid_row, invalid_row, invalid_row]
        )
        rule_counts = source_validation(
            spark, source_dir, str(tmp_path / "out")
        ).collect()
        assert len(rule_counts) == 12
        assert {("position_cusip", 3, 2), ("market_key", 0, 0)} <= set(rule_counts)
        quarantined = pq.read_table(tmp_path / "out" / "quarantine" / "positions")
        expected_violations = ["position_key", "position_shares", "position_cusip"]
        assert quarantined["broken_rules"].to_pylist() == [
            expected_violations,
            expected_violations,
        ]

    def test_rejects_invalid_schema_before_writing(self, spark, empty, tmp_path):
        missing_cusip_df = read_table(spark, empty, "positions").drop("cusip")
        positions_df = missing_cusip_df.withColumn("shares", F.lit("9"))
        tables = {
            "filings": read_table(spark, empty, "filings"),
            "positions": positions_df,
        }
        expected_error = "cusip .* missing; shares must be double but is string"
        with pytest.raises(SchemaError, match=expected_error):
            validate(tables, str(tmp_path / "quarantine"))
        assert not (tmp_path / "quarantine").exists()
