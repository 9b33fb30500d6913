"""Tests for atomic table writes and for staging data in storage accessible to executors."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from orderloom.errors import ConsistencyError
from orderloom.plans.reports.business_review import profit_headline
from orderloom.sources import warehouse
from orderloom.sources.folders import move, new_scratch_path, staged, stage_bucketed
from tests.comparing import assert_matches_job_sql, assert_rows_equal, physical_plan


def test_table_can_be_overwritten_by_query_that_reads_it(spark, target):
    target.write("numbers", spark.range(2))
    target.write("numbers", target["numbers"].selectExpr("id + 10 AS id"))
    assert_rows_equal(target["numbers"], [(10,), (11,)])


def test_interrupted_write_or_row_count_mismatch_preserves_existing_table(
    spark, target, stopped_before_commit
):
    target.write("numbers", spark.range(1), tag="first/try")
    with stopped_before_commit("numbers"):
        target.write("numbers", spark.range(5))
    with pytest.raises(ConsistencyError, match="found 5, expected 4"):
        target.write("numbers", spark.range(5), expected_rows=4)
    assert_rows_equal(target["numbers"], [(0,)])
    assert target.tag("numbers") == "first/try"


def test_write_partitions_overwrites_only_incoming_partitions_with_keep_others(
    spark, target
):
    def write_and_read(rows, keep_others):
        target.write_partitions(
            "parts",
            spark.createDataFrame(rows, "id int, part int"),
            "part",
            keep_others,
        )
        return target.read_partitions("parts", "id int, part int")

    assert_rows_equal(write_and_read([], keep_others=True), [])
    assert_rows_equal(
        write_and_read([(1, 1), (2, 2), (3, None)], keep_others=True),
        [(1, 1), (2, 2), (3, None)],
    )
    assert_rows_equal(
        write_and_read([(4, 2)], keep_others=True), [(1, 1), (4, 2), (3, None)]
    )
    assert_rows_equal(write_and_read([], keep_others=True), [(1, 1), (4, 2), (3, None)])
    assert_rows_equal(write_and_read([(5, 2)], keep_others=False), [(5, 2)])


def test_external_readers_see_current_rows_at_stable_path(spark, tmp_path, target):
    def read_stored_ids():
        return sorted(
            pq.read_table(tmp_path / "output" / "parts.parquet")["id"].to_pylist()
        )

    target.write("parts", spark.range(1), tag="first")
    assert read_stored_ids() == [0]
    target.write_partitions(
        "parts", spark.range(1, 3).selectExpr("id", "id AS part"), "part"
    )
    target.write_partitions(
        "parts",
        spark.range(7, 8).selectExpr("id", "2 AS part"),
        "part",
        keep_others=True,
        tag="x",
    )
    assert read_stored_ids() == [1, 7]


@pytest.mark.parametrize("renames", range(7))
def test_recover_completes_interrupted_renames(spark, target, monkeypatch, renames):
    def write_batch(first_id, tag):
        df = spark.range(first_id, first_id + 2, numPartitions=1).selectExpr(
            "id", "id % 2 AS part"
        )
        target.write_partitions("parts", df, "part", keep_others=True, tag=tag)

    def move_with_injected_failure(*args):
        if next(move_counter) == renames:
            raise InterruptedError("stopped for the test")
        move(*args)

    write_batch(0, "old")
    move_counter = count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "move", move_with_injected_failure)
        write_batch(10, "new")
    target.recover("parts")
    assert_rows_equal(target["parts"], [(10, 0), (11, 1)])
    assert target.tag("parts") == "new"


def test_superseded_folders_contain_only_data_replaced_by_committed_writes(
    spark, target, stopped_before_commit
):
    def write_batch(id_range):
        target.write_partitions(
            "parts",
            spark.range(*id_range).selectExpr("id", "id % 2 AS part"),
            "part",
            keep_others=True,
        )

    assert target.superseded_folders("parts") == []
    write_batch((0, 2))
    write_batch((2, 3))
    with stopped_before_commit("parts"):
        write_batch((4, 6))
    folders = [
        Path(folder.removeprefix("file:"))
        for folder in target.superseded_folders("parts")
    ]
    assert [
        pq.read_table(file)["id"].to_pylist()
        for folder in folders
        for file in folder.rglob("part-*")
    ] == [[0]]
    assert_rows_equal(target["parts"], [(1, 1), (2, 0)])


def test_jobs_accept_dataframes_instead_of_data_directory(spark, small_data):
    tables = {
        "fact_order_items": spark.read.parquet(f"{small_data}/fact_order_items.parquet")
    }
    assert_matches_job_sql(
        profit_headline(spark, tables), small_data, "profit_headline"
    )


def test_staged_tables_are_written_to_checkpoint_directory(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_bucketed_staging_avoids_group_by_shuffle_and_leaves_no_catalog_entry(spark):
    counts_df = (
        stage_bucketed(spark.range(4).selectExpr("id % 2 AS key"), "key")
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert_rows_equal(counts_df, [(0, 2), (1, 2)])
    assert spark.sql("SHOW TABLES LIKE 'orderloom_stage*'").isEmpty()


def test_new_scratch_path_raises_on_cluster_without_checkpoint_directory():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "stage")
