"""Tests for versioned outputs, incremental tables and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tenderflow.jobs.preparation import split_attempts
from tenderflow.operators.splits import assign_split
from tenderflow.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    new_scratch_dir,
    scratch_scope,
)
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.sources.versions import get_current_version, new_version, publish
from tests.support import make_df, to_sorted_tuples


def test_only_completed_runs_replace_current_version(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_version(spark, output_dir)

    publish(output_dir, rows=spark.range(1))
    with pytest.raises(InterruptedError), new_version(spark, output_dir) as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    assert get_current_version(spark, output_dir).read("rows").count() == 1

    publish(output_dir, rows=spark.range(3))
    assert get_current_version(spark, output_dir).read("rows").count() == 3


def test_commits_are_compacted_and_idempotent(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = IncrementalTable(spark, str(tmp_path), sum_by_key, fold_every=2)
    for batch_id in [0, 1, 2, 2, 3, 4, 0, 5, 6]:
        table.commit(
            batch_id, make_df(spark, [("k", 10**batch_id)], "key string, value long")
        )
    assert to_sorted_tuples(table.read()) == [("k", 1111111)]
    assert to_sorted_tuples(sum_by_key(table.unmerged(before=3))) == [("k", 111)]

    for superseded_dir in table.superseded():
        shutil.rmtree(superseded_dir)
    assert len(list(tmp_path.iterdir())) == 3
    table.commit(7, make_df(spark, [("other", 5)], "key string, value long"))
    assert to_sorted_tuples(table.read()) == [("k", 1111111), ("other", 5)]


def test_writer_does_not_list_versions_after_first_commit(spark, tmp_path, monkeypatch):
    table = IncrementalTable(spark, str(tmp_path), fold_every=2, cluster_by="id")
    table.commit(0, spark.range(1))
    monkeypatch.setattr("tenderflow.sources.versions.list_versions", None)
    monkeypatch.setattr("tenderflow.sources.incremental.list_versions", None)
    for batch_id in range(1, 9):
        table.commit(batch_id, spark.range(1))
        assert table.unmerged(before=batch_id).count() == batch_id
        assert table.unmerged(before=batch_id + 1).count() == batch_id + 1


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    outside_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        materialize(outside_df, "inside")
        run_concurrently(spark, lambda: materialize(outside_df, "inside"))
        assert len(list(checkpoint_dir.glob("inside-*"))) == 2
    assert not list(checkpoint_dir.glob("inside-*"))
    assert outside_df.count() == 3


def test_new_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "features"
        )


def test_split_attempts_writes_partition_dirs_without_partition_by(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    attempts_df = spark.range(200).toDF("row_id")
    split_attempts(attempts_df, str(tmp_path))
    version = get_current_version(spark, str(tmp_path))
    expected = to_sorted_tuples(assign_split(attempts_df))
    assert to_sorted_tuples(version.read("attempts")) == expected
    partition_rows = to_sorted_tuples(version.read("attempts/split_name=test"))
    assert partition_rows == [
        (row_id,) for row_id, split_name in expected if split_name == "test"
    ]
