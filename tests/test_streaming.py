"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import re

import pytest
from pyspark.sql import functions as F

from orderloom.prediction.scoring import score_export_lines
from orderloom.schema.export import PII_COLUMNS
from orderloom.schema.star import FACT
from orderloom.sources import folders
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import intake, trackers
from tests.comparing import (
    assert_matches_job_sql,
    assert_rows_equal,
    get_parquet_columns,
)
from tests.samples import (
    add_parquet_file,
    edge_case_tables,
    csv_lines,
    write_data_folder,
    export_file_row,
    export_row,
)

STREAMING_TABLES = ("order_export", "export_files")


@pytest.fixture
def run_in_pieces(spark, tmp_path, target, stopped_before_commit):
    """Run a job over the edge-case tables in three micro-batches, interrupting and replaying the second."""
    tables = edge_case_tables(seed=1)
    input_dir = tmp_path / "in"

    def run(job, stopped_table):
        data_dir = write_data_folder(
            input_dir, **tables | {name: tables[name][::3] for name in STREAMING_TABLES}
        )
        job(spark, data_dir, target)
        for name in STREAMING_TABLES:
            add_parquet_file(input_dir, name, tables[name][2::3])
            add_parquet_file(input_dir, name, tables[name][1::3])
        with stopped_before_commit(stopped_table):
            job(spark, data_dir, target, files_per_batch=1)
        return job(spark, data_dir, target, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (intake.stream_files_to_fact, "malformed_records"),
        (intake.stream_quality_monitor, "daily_faults"),
        (trackers.stream_daily_late_rate, "daily_late_rate"),
        (trackers.stream_daily_late_rate, "latest_line_outcomes"),
        (trackers.stream_settlement_tracker, "order_settlement"),
        (trackers.stream_revenue_at_risk, "revenue_by_customer"),
        (trackers.stream_capture_watch, "capture_watch"),
    ],
)
def test_micro_batches_with_restart_match_single_pass_result(
    run_in_pieces, awkward_data, tmp_path, job, stopped_table
):
    assert_matches_job_sql(
        run_in_pieces(job, stopped_table), awkward_data, job.__name__
    )
    assert get_parquet_columns(tmp_path / "output").isdisjoint(PII_COLUMNS)


def test_streaming_alerts_match_batch_scoring(
    spark, run_in_pieces, awkward_data, target
):
    alerts_df = run_in_pieces(trackers.stream_late_risk_alerts, "late_risk_alerts")
    export_times_df = Warehouse(spark, awkward_data)["order_export"].select(
        "export_row", "exported_at"
    )
    scores_df = (
        score_export_lines(spark, awkward_data, target)
        .join(export_times_df, "export_row")
        .dropna(subset="order_id")
    )
    expected_df = scores_df.groupBy("order_id").agg(
        F.count("*"), F.min("exported_at"), F.max("late_probability"), F.max("flagged")
    )
    assert_rows_equal(alerts_df, expected_df)


def test_batch_replay_after_merge_is_idempotent(spark, tmp_path, target, monkeypatch):
    original_merge = trackers.RunningTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError("stopped for the test")

    data_dir = write_data_folder(
        tmp_path / "in", order_export=[export_row(1), export_row(2)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(trackers.RunningTable, "merge", merge_then_fail)
        trackers.stream_daily_late_rate(spark, data_dir, target)
    add_parquet_file(
        tmp_path / "in",
        "order_export",
        [export_row(3, order_item_id=1, delivery_status="Shipping on time")],
    )
    assert_rows_equal(
        trackers.stream_daily_late_rate(spark, data_dir, target).drop("order_day"),
        [("First Class", 2, 1, 0.5)],
    )


def test_correction_retracts_previous_version_and_stale_row_is_ignored(
    spark, tmp_path, target
):
    def ingest_and_get_mode_counts(row):
        add_parquet_file(tmp_path / "in", "order_export", [row])
        trackers.stream_daily_late_rate(spark, str(tmp_path / "in"), target)
        return target["daily_late_rate"].select("shipping_mode", "order_lines")

    assert_rows_equal(
        ingest_and_get_mode_counts(export_row(5, order_item_id=1)), [("First Class", 1)]
    )
    assert_rows_equal(
        ingest_and_get_mode_counts(
            export_row(7, order_item_id=1, shipping_mode="Drone")
        ),
        [("Drone", 1)],
    )
    assert_rows_equal(
        ingest_and_get_mode_counts(
            export_row(6, order_item_id=1, shipping_mode="Same Day")
        ),
        [("Drone", 1)],
    )
    assert_rows_equal(
        ingest_and_get_mode_counts(
            export_row(8, order_item_id=1, order_date="unknown")
        ),
        [],
    )


def test_customer_dimension_update_is_reflected_without_new_batch(
    spark, tmp_path, target, written_plans
):
    def get_segments():
        return trackers.stream_revenue_at_risk(spark, data_dir, target).select(
            "customer_segment", "unknown_customer_lines"
        )

    data_dir = write_data_folder(
        tmp_path / "in", order_export=[export_row(1, customer_segment="Consumer")]
    )
    assert_rows_equal(get_segments(), [("Consumer", 1)])
    add_parquet_file(
        tmp_path / "in",
        "dim_customer",
        [{"customer_id": 1, "customer_segment": "Corporate"}],
    )
    assert_rows_equal(get_segments(), [("Corporate", 0)])
    assert not re.search("EvalPython|InPandas|InArrow", "".join(written_plans))


def test_stream_rejects_overwritten_source(spark, tmp_path, target):
    source = Warehouse(
        spark, write_data_folder(tmp_path / "in", order_export=[export_row(1)])
    )
    intake.stream_quality_monitor(spark, source.root, target)
    source.write("order_export", source["order_export"])
    with pytest.raises(ValueError, match="count twice"):
        intake.stream_quality_monitor(spark, source.root, target)
    assert target["daily_faults"].first().export_rows == 1


def test_file_system_calls_per_batch_are_constant_across_runs(
    spark, tmp_path, target, monkeypatch
):
    paths = []
    original_on_file_system = folders._on_file_system

    def record_call(session, path):
        paths.append(path)
        return original_on_file_system(session, path)

    def run_batch_and_count_calls(batch_index):
        paths.clear()
        add_parquet_file(
            tmp_path / "in",
            "export_files",
            [export_file_row(batch_index, csv_lines([export_row(batch_index)]))],
        )
        intake.stream_files_to_fact(spark, str(tmp_path / "in"), target)
        assert not [path for path in paths if "orderloom-stage" in path]
        return len([path for path in paths if "/replaced/" not in path])

    monkeypatch.setattr(folders, "_on_file_system", record_call)
    _, *subsequent_counts = map(run_batch_and_count_calls, range(5))
    assert len(set(subsequent_counts)) == 1


def test_file_system_calls_per_batch_do_not_grow_within_run(
    spark, tmp_path, target, monkeypatch
):
    call_counts = [0]
    original_on_file_system = folders._on_file_system
    original_new_deliveries = intake.new_deliveries

    def count_call(session, path):
        call_counts[-1] += "/replaced/" not in path
        return original_on_file_system(session, path)

    def begin_batch(*args):
        call_counts.append(0)
        return original_new_deliveries(*args)

    for batch_index in range(51):
        add_parquet_file(
            tmp_path / "in",
            "export_files",
            [export_file_row(batch_index, csv_lines([export_row(batch_index)]))],
        )
    monkeypatch.setattr(folders, "_on_file_system", count_call)
    monkeypatch.setattr(intake, "new_deliveries", begin_batch)
    daily_totals_df = intake.stream_files_to_fact(
        spark, str(tmp_path / "in"), target, files_per_batch=1
    )
    assert daily_totals_df.first().order_lines == 51
    assert call_counts[50] == call_counts[5] > 0


def test_file_is_ingested_regardless_of_modification_time(spark, tmp_path, target):
    data_dir = write_data_folder(tmp_path / "in", order_export=[export_row(1)])
    intake.stream_quality_monitor(spark, data_dir, target)
    os.utime(
        add_parquet_file(tmp_path / "in", "order_export", [export_row(2)]),
        (1_000_000, 1_000_000),
    )
    assert (
        intake.stream_quality_monitor(spark, data_dir, target).first().export_rows == 2
    )


def test_deduplicates_files_by_content_but_keeps_duplicate_records(
    spark, tmp_path, target
):
    duplicate_lines = csv_lines([export_row(1), export_row(1)])
    add_parquet_file(
        tmp_path / "in",
        "export_files",
        [export_file_row(1, duplicate_lines), export_file_row(2, duplicate_lines)],
    )
    add_parquet_file(
        tmp_path / "in",
        "export_files",
        [
            export_file_row(3, duplicate_lines),
            export_file_row(4, [*duplicate_lines, "cut,short"]),
        ],
    )
    daily_totals_df = intake.stream_files_to_fact(
        spark, str(tmp_path / "in"), target, files_per_batch=1
    )
    assert_rows_equal(daily_totals_df, [(20180209, 4, 4, 40.0)])
    assert target.read(FACT.name).columns == FACT.columns
    assert_rows_equal(target["malformed_records"], [(4, "f4.csv", 3, "too_few_fields")])


def test_stream_does_not_overwrite_fact_table_written_by_another_job(
    spark, awkward_data, target
):
    existing_df = target.write(FACT.name, Warehouse(spark, awkward_data)[FACT.name])
    with pytest.raises(Exception, match="written by another job"):
        intake.stream_files_to_fact(spark, awkward_data, target)
    assert_rows_equal(target[FACT.name], existing_df)


def test_invalid_rows_are_quarantined_with_all_failure_reasons(spark, tmp_path, target):
    rows = [
        export_row(1),
        export_row(2, order_id=None, sales=-1.0),
        export_row(3, shipping_date="2/30/2018 1:00"),
    ]
    intake.stream_quality_monitor(
        spark, write_data_folder(tmp_path / "in", order_export=rows), target
    )
    quarantined_df = target["quarantined_export_rows"].select("export_row", "reasons")
    assert_rows_equal(quarantined_df, [(2, "missing_id,negative"), (3, "bad_date")])


def test_empty_source_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "order_export.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert trackers.stream_settlement_tracker(spark, str(tmp_path)).isEmpty()
    assert spark.conf.getAll == original_conf
