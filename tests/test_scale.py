"""Tests for cluster-scale query plans: no broadcast joins, salted hot keys and column pruning."""

import re

import pytest

from orderloom.jobs import get_all_jobs
from orderloom.operators import joins
from tests.comparing import assert_matches_job_sql, physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 4)


@pytest.mark.parametrize(
    "name",
    [
        "customer_rollup",
        "duplicate_line_keys",
        "late_feature_table",
        "load_warehouse",
        "merge_export_into_fact",
        "sliced_kpi_cards",
        "slicer_summary_table",
    ],
)
def test_salted_line_level_joins_match_reference_sql(spark, awkward_data, name):
    result_df = get_all_jobs()[name](spark, awkward_data)
    assert "Broadcast" not in physical_plan(result_df)
    assert_matches_job_sql(result_df, awkward_data, name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("view_discount_impact", {"order_item_profit", "order_item_discount_rate"}),
        ("loss_making_product_count", {"product_card_id", "order_item_profit"}),
        ("settlement_totals", {"order_id", "sales", "order_status"}),
        (
            "late_rate_by_geography",
            {"order_id", "delivery_status", "market", "order_country"},
        ),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_data, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        physical_plan(get_all_jobs()[name](spark, awkward_data)),
    )
    assert {
        column.partition("#")[0] for scan in scans for column in scan.split(",")
    } == columns


@pytest.mark.parametrize(
    "name",
    ["view_monthly_delivery_trend", "settlement_totals", "late_rate_by_geography"],
)
def test_order_aggregation_shares_shuffle_with_join(spark, awkward_data, name):
    plan = physical_plan(get_all_jobs()[name](spark, awkward_data))
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_slicer_filters_are_pushed_down_to_scans(spark, awkward_data):
    plan = physical_plan(get_all_jobs()["sliced_kpi_cards"](spark, awkward_data))
    assert all(
        f"In({slicer}," in plan
        for slicer in ("year", "market", "customer_segment", "shipping_mode")
    )


def test_load_warehouse_shuffles_full_fact_table_once(
    spark, awkward_data, written_plans
):
    get_all_jobs()["load_warehouse"](spark, awkward_data)
    wide_scan_pattern = r"FileScan parquet \[[^]]*store_longitude.*orderloom-stage"
    assert sum(len(re.findall(wide_scan_pattern, plan)) for plan in written_plans) == 1


def test_measure_grouped_by_its_filter_column_stays_distributed(spark, awkward_data):
    result_df = get_all_jobs()["adhoc_measure_query"](
        spark, awkward_data, ["lines_at_loss"], ["order_item_profit"]
    )
    assert "Window" not in physical_plan(result_df)
