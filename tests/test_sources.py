"""Test text, CSV and Parquet tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from holderscope.operators.joins import aggregate_by_keys
from holderscope.sources.saved_table import PartitionedTable
from holderscope.sources.schemas import BIGINT, DATE, make_schema
from holderscope.sources.storage import (
    create_literal_df,
    materialize,
    release_materialized,
    save_parquet,
    get_checkpoint_dir,
)
from tests.sample_data import quarter

COUNTS_SCHEMA = make_schema(id=BIGINT, rdate=DATE, n=BIGINT)
Q1, Q2, Q3 = map(quarter, (1, 2, 3))


class TestSavedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = PartitionedTable.by_quarter(
            spark, str(tmp_path / "table"), COUNTS_SCHEMA, "rdate"
        )
        table.replace(
            create_literal_df(
                spark, [(1, Q1, 1), (2, Q1, 1), (1, Q2, 1)], COUNTS_SCHEMA
            )
        )
        return table

    @staticmethod
    def add(table, rows, batch_id):
        new_df = create_literal_df(table.spark, rows, COUNTS_SCHEMA)
        aggs = {"n": F.sum("n")}
        table.revise(
            new_df,
            lambda old_df: aggregate_by_keys(
                old_df.union(new_df), ["id", "rdate"], **aggs
            ),
            batch_id,
        )

    def test_read_returns_empty_df_before_first_write(self, spark, tmp_path):
        df = PartitionedTable.by_quarter(
            spark, str(tmp_path / "new"), COUNTS_SCHEMA, "rdate"
        ).read()
        assert df.isEmpty()
        assert df.schema == COUNTS_SCHEMA

    def test_replace_overwrites_all_partitions_even_in_dynamic_mode(
        self, spark, table, configure
    ):
        configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
        table.replace(create_literal_df(spark, [(9, Q3, 9)], COUNTS_SCHEMA))
        assert table.read().collect() == [(9, Q3, 9)]

    def test_upsert_rewrites_only_affected_partitions(self, spark, table):
        unaffected_files = set(Path(table.path).glob("part=2020Q2/*"))
        table.upsert(
            create_literal_df(spark, [(2, Q1, 5), (3, Q3, 7)], COUNTS_SCHEMA),
            ["id", "rdate"],
        )
        assert sorted(table.read().collect()) == [
            (1, Q1, 1),
            (1, Q2, 1),
            (2, Q1, 5),
            (3, Q3, 7),
        ]
        assert set(Path(table.path).glob("part=2020Q2/*")) == unaffected_files != set()
        assert spark.read.parquet(table.path).count() == 4

    def test_revise_can_empty_a_partition(self, table):
        table.revise(table.read(), lambda old_df: old_df.filter("id = 2"))
        assert table.read().collect() == [(2, Q1, 1)]

    def test_batch_replay_is_idempotent(self, table):
        for batch_id in (0, 0, 1, 1):
            self.add(table, [(1, Q1, 10)], batch_id)
        assert (1, Q1, 21) in table.read().collect()

    def test_recovers_from_failed_partition_overwrite_without_data_loss(
        self, table, monkeypatch
    ):
        def fail_write(*_):
            for file in Path(table.path).glob("part=2020Q1/*"):
                file.unlink()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "_write", fail_write)
            self.add(table, [(1, Q1, 10)], batch_id=0)
        self.add(table, [(1, Q1, 10)], batch_id=0)
        assert sorted(table.read().collect()) == [(1, Q1, 11), (1, Q2, 1), (2, Q1, 1)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_release_materialized_deletes_only_intermediate_tables(spark, tmp_path):
    dfs = materialize(spark.range(3)), save_parquet(
        spark.range(3), str(tmp_path / "output")
    )
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    release_materialized(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
