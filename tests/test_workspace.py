"""Tests for scratch storage and batch merges into MergedTable."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowgate.session import default_settings, create_small_dataframe
from rowgate.sources.merged_table import MergedTable
from rowgate.workspace import (
    BROADCAST_LIMIT_SETTING,
    materialize,
    create_scratch_folder,
    store,
    tidy,
)

SCHEMA = "key bigint, amount bigint"


def add_up(rows):
    return (
        rows.groupBy("key").agg(F.sum("amount").alias("amount")).filter("amount <> 0")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(create_scratch_folder(spark, "test")) for _ in range(2))
    assert first != second
    assert first.is_dir() and first.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_broadcast_check_uses_uncompressed_size(spark):
    stored = store(
        spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("s")), "test"
    )
    assert stored.rows == 100 and stored.fits_broadcast
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "99999"}):
        assert not stored.fits_broadcast


def test_tidy_removes_only_its_own_unreferenced_scratch_folders(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    @tidy
    def run_step():
        intermediate_dfs.append(materialize(input_df, "first"))
        return materialize(intermediate_dfs[0], "second").union(
            materialize(input_df.limit(0), "empty")
        )

    assert run_step().count() == input_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize("max_parts", [1, 16])
def test_each_batch_is_merged_exactly_once_in_any_order(spark, tmp_path, max_parts):
    batches = [
        (0, [(0, 1), (1, 1), (2, 5)]),
        (7, [(1, 1), (2, -5)]),
        (7, [(1, 1)]),
        (0, [(0, 1)]),
    ]
    for batch_id, rows in [*batches, (3, [(3, 1)]), (3, [(3, 1)])]:
        table = MergedTable(spark, str(tmp_path), SCHEMA, add_up, max_parts)
        table.merge(batch_id, create_small_dataframe(spark, rows, SCHEMA))
    assert dict(table.read().collect()) == {0: 1, 1: 2, 3: 1}
    assert table.last_batch() == 7


def test_merge_writes_only_batch_rows(spark, tmp_path):
    def count_stored_rows():
        return spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()

    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up, max_parts=3)
    assert table.read().isEmpty()
    table.merge(0, spark.range(20_000).selectExpr("id AS key", "1 AS amount"))
    changes_df = spark.range(100).selectExpr("id AS key", "1 AS amount")
    table.merge(1, changes_df)
    assert count_stored_rows() == 20_100
    for batch_id in range(2, 10):
        table.merge(batch_id, changes_df)
    assert count_stored_rows() <= 20_500 and len(table.superseded()) <= 3
    assert dict(table.read().groupBy("amount").count().collect()) == {
        1: 19_900,
        10: 100,
    }


def test_merge_preserves_superseded_folders_from_previous_runs(spark, tmp_path):
    batch_df = create_small_dataframe(spark, [(1, 1)], SCHEMA)
    MergedTable(spark, str(tmp_path), SCHEMA, add_up).merge(0, batch_df)
    [previous_run_dir] = tmp_path.iterdir()
    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up, max_parts=1)
    for batch_id in (1, 2):
        table.merge(batch_id, batch_df)
    assert previous_run_dir.exists() and str(previous_run_dir) in table.superseded()


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, add_up)
    batch_df = create_small_dataframe(spark, [(1, 1)], SCHEMA)
    table.merge(1, batch_df)
    with pytest.raises(PySparkException):
        table.merge(2, add_up(batch_df).filter(F.raise_error("lost").isNull()))
    assert dict(table.read().collect()) == {1: 1}
    table.merge(2, batch_df)
    assert dict(table.read().collect()) == {1: 2}
