"""Tests that task counts scale with input size without changing results."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.jobs import get_all_jobs
from orderloom.operators import joins, sizing
from orderloom.plans.reports.windows import CLEAN_FROM, CLEAN_TO, apply_date_window
from orderloom.prediction import assessment
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_job_sql, assert_rows_equal

TASKS = 11
MODEL_KEYS = ("order_id", "customer_id", "shipping_mode")


@pytest.fixture
def make_large(spark, awkward_data, monkeypatch, written_plans):
    """Return a function that lowers size limits so `awkward_data` needs more tasks than the session's shuffle partitions."""

    def lower_size_limits():
        row_count = Warehouse(spark, awkward_data)[FACT.name].count()
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", row_count // TASKS)
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
        written_plans.clear()

    return lower_size_limits


@pytest.fixture
def scanned_splits(spark, configure, monkeypatch):
    """Record the split count of each scan in written DataFrames, by table. The test session itself does not split files."""
    split_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if table_match := re.search(r"/(\w+)\.parquet", scan.toString()):
                split_counts[table_match[1]].append(scan.inputRDD().getNumPartitions())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    configure("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield split_counts
    spark.conf.unset("spark.sql.files.minPartitionNum")


def min_shuffle_partitions(plans, key):
    """Return the minimum partition count among shuffles whose first partitioning column is `key`."""
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*, (\d+)\), ENSURE", "\n".join(plans)
            ),
        )
    )


def test_partitions_scale_with_row_count_without_modifying_session(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    original_conf = spark.conf.getAll
    for row_count, expected_partitions in [(10, 8), (30, 8), (120, 12), (240, 24)]:
        df = spark.range(row_count).selectExpr("id % 2 AS side").cache()
        counts_df = sizing.Workload(df).staged(df.groupBy("side").count())
        assert min_shuffle_partitions(written_plans[-1:], "side") == expected_partitions
        assert_rows_equal(counts_df, [(0, row_count // 2), (1, row_count // 2)])
        assert counts_df.sparkSession is spark
        assert sizing.Workload(df).sized(df).count() == row_count
        assert df.storageLevel.useMemory
        df.unpersist()
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "orderloom_plan_*")


def test_load_warehouse_partitions_scale_with_row_count(
    spark, awkward_data, make_large, written_plans
):
    make_large()
    assert_matches_job_sql(
        get_all_jobs()["load_warehouse"](spark, awkward_data),
        awkward_data,
        "load_warehouse",
    )
    fact_plans = [plan for plan in written_plans if "order_item_id" in plan]
    assert all(
        min_shuffle_partitions(fact_plans, key) >= TASKS
        for key in ("order_item_id", "order_id", "customer_id")
    )


@pytest.mark.parametrize("name", ["slicer_summary_table", "category_matrix"])
def test_order_count_partitions_scale_with_row_count(
    spark, awkward_data, make_large, written_plans, name
):
    make_large()
    assert_matches_job_sql(
        get_all_jobs()[name](spark, awkward_data), awkward_data, name
    )
    assert min_shuffle_partitions(written_plans, "order_id") >= TASKS


def test_feature_pattern_partitions_scale_with_row_count(
    spark, awkward_data, make_large, written_plans
):
    expected = assessment._build_feature_patterns(
        spark, awkward_data, assessment.WITH_OUTCOMES
    ).collect()
    make_large()
    assert_rows_equal(
        assessment._build_feature_patterns(
            spark, awkward_data, assessment.WITH_OUTCOMES
        ),
        expected,
    )
    assert all(
        min_shuffle_partitions(written_plans, key) >= TASKS
        for key in ("unit", *MODEL_KEYS)
    )


@pytest.mark.parametrize(
    "name",
    [
        "late_model_weights",
        "cheapest_late_threshold",
        "late_classification_report",
        "late_threshold_sweep",
        "score_export_lines",
        "stream_late_risk_alerts",
        "logistic_late_scores",
        "tree_late_scores",
    ],
)
def test_model_job_partitions_scale_with_row_count(
    spark, awkward_data, make_large, written_plans, name
):
    make_large()
    assert get_all_jobs()[name](spark, awkward_data).collect()
    star_plans = [plan for plan in written_plans if "is_late" in plan]
    assert all(min_shuffle_partitions(star_plans, key) >= TASKS for key in MODEL_KEYS)


def test_feature_table_partitions_scale_with_row_count(
    spark, awkward_data, make_large, written_plans
):
    make_large()
    assert_matches_job_sql(
        get_all_jobs()["late_feature_table"](spark, awkward_data),
        awkward_data,
        "late_feature_table",
    )
    assert all(
        min_shuffle_partitions(written_plans, key) >= TASKS
        for key in ("order_id", "customer_id")
    )
    assert not any("Broadcast" in plan for plan in written_plans)


@pytest.mark.parametrize(
    "name", ["late_threshold_sweep", "late_feature_table", "holdout_split"]
)
def test_scan_splits_scale_with_row_count(
    spark, awkward_data, make_large, scanned_splits, name
):
    star = Warehouse(spark, awkward_data)
    original_conf = spark.conf.getAll
    expected = get_all_jobs()[name](spark, awkward_data).collect()
    make_large()
    scanned_splits.clear()
    result_df = get_all_jobs()[name](spark, awkward_data)
    assert_rows_equal(result_df, expected)
    assert FACT.name in scanned_splits
    for table, split_counts in scanned_splits.items():
        assert min(split_counts) >= star[table].count() / sizing.ROWS_PER_TASK, table
    assert result_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_bounded_scan_preserves_smaller_splits_and_caller_dataframes(
    spark, awkward_data, make_large, scanned_splits, configure
):
    make_large()
    configure("spark.sql.files.maxPartitionBytes", "256")
    star = Warehouse(spark, awkward_data)
    fact_df = star[FACT.name]
    assert (
        sizing.scan_with_bounded_splits(star, FACT.name).rdd.getNumPartitions()
        == fact_df.rdd.getNumPartitions()
        > 2 * TASKS
    )
    assert sizing.scan_with_bounded_splits({FACT.name: fact_df}, FACT.name) is fact_df


def test_bounded_scan_preserves_date_window(
    spark, awkward_data, make_large, scanned_splits
):
    make_large()
    full_star = Warehouse(spark, awkward_data)
    windowed_star = apply_date_window(full_star, (CLEAN_FROM, CLEAN_TO))
    assert (
        sizing.ROWS_PER_TASK
        < windowed_star[FACT.name].count()
        < full_star[FACT.name].count()
    )
    assert_rows_equal(
        sizing.scan_with_bounded_splits(windowed_star, FACT.name),
        windowed_star[FACT.name],
    )
