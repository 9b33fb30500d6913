"""Tests for the side effects of the report, view and dashboard jobs, beyond the rows they return."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from orderloom.errors import ConsistencyError
from orderloom.plans.dashboard import visuals
from orderloom.plans.etl.merging import merge_export_into_fact
from orderloom.plans.reports import business_review
from orderloom.plans.reports.clean_window import report_on_clean_window
from orderloom.plans.reports.delivery import promise_reset_what_if
from orderloom.plans.reports.scope import clean_window_headline
from orderloom.plans.reports.views import VIEWS, publish_reporting_views
from orderloom.plans.reports.windows import apply_date_window
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_job_sql, assert_rows_equal, physical_plan
from tests.samples import (
    add_parquet_file,
    build_arrow_table,
    date_dimension_row,
    write_data_folder,
    export_row,
    fact_row,
    valid_dimensions,
)


@pytest.fixture
def one_line(tmp_path):
    line = fact_row(1, days_shipping_real=3, days_shipping_scheduled=1)
    return write_data_folder(
        tmp_path / "in",
        **valid_dimensions(),
        fact_order_items=[line],
        order_export=[export_row(9)],
    )


@pytest.mark.parametrize("database", [None, "fulfilment"])
def test_views_are_queryable_by_name_and_reflect_table_updates(
    spark, tmp_path, one_line, database
):
    prefix = f"{database}." if database else ""

    def count_order_lines():
        return spark.sql(
            f"SELECT sum(order_lines) FROM {prefix}v_discount_impact"
        ).first()[0]

    for _ in range(2):
        publish_reporting_views(spark, one_line, database)
    assert all(spark.catalog.tableExists(prefix + name) for name in VIEWS)
    assert count_order_lines() == 1
    add_parquet_file(tmp_path / "in", "fact_order_items", [fact_row(2)])
    assert count_order_lines() == 2
    merge_export_into_fact(spark.newSession(), one_line, one_line)
    assert count_order_lines() == 3


def test_business_review_writes_one_table_per_report(spark, small_data, target):
    business_review.run_business_review(spark, small_data, target)
    for report in business_review.REVIEW_REPORTS:
        assert_matches_job_sql(target[report.__name__], small_data, report.__name__)


@pytest.mark.parametrize(
    ("report", "sort_key"),
    [
        (business_review.lateness_by_shipping_mode, lambda row: -row.late_pct),
        (business_review.monthly_late_rate_change, lambda row: (row.year, row.month)),
        (business_review.segment_late_exposure, lambda row: -row.total_sales),
    ],
)
def test_ranked_reports_are_sorted(spark, small_data, report, sort_key):
    rows = report(spark, small_data).collect()
    assert rows == sorted(rows, key=sort_key)


@pytest.mark.parametrize(
    ("promises", "late_after"),
    [({}, 1), ({"First Class": 2}, 1), ({"First Class": 3}, 0)],
)
def test_what_if_accepts_custom_delivery_promises(
    spark, one_line, promises, late_after
):
    assert (
        promise_reset_what_if(spark, one_line, promises)
        .filter("is_total")
        .first()
        .late_after
        == late_after
    )


def test_clean_window_bounds_are_configurable_and_inclusive(spark, one_line):
    headline_df = clean_window_headline(
        spark, one_line, first_day="2018-02-09", last_day="2018-02-09"
    )
    assert_rows_equal(
        headline_df.select("data_scope", "order_lines"),
        [("all_lines", 1), ("clean_window", 1)],
    )


def test_date_window_is_inclusive_prunes_partitions_and_preserves_other_views(
    spark, tmp_path, target
):
    date_rows = [
        date_dimension_row(date.fromisoformat(day))
        for day in ("2014-12-31", "2015-01-01", "2017-09-30", "2017-10-01")
    ]
    date_keys = [*(row["date_key"] for row in date_rows), 20160101, None]
    fact_rows = [
        fact_row(item_id, order_date_key=key) for item_id, key in enumerate(date_keys)
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        **valid_dimensions() | {"dim_date": date_rows},
        fact_order_items=fact_rows,
    )
    publish_reporting_views(spark, data_dir)
    report_on_clean_window(spark, data_dir, target)

    assert_rows_equal(target["window_coverage"], [(2, 4)])
    assert (
        target["profit_headline"].first().total_sales
        == target["dashboard_cards"].first().total_sales
        == 20
    )
    assert spark.table("v_discount_impact").first().order_lines == 6
    windowed_df = spark.table("v_discount_impact_in_window")
    assert windowed_df.first().order_lines == 2
    assert "PartitionFilters: [isnotnull(order_year" in physical_plan(windowed_df)

    single_day_star = apply_date_window(
        Warehouse(spark, data_dir), ["2017-10-01", "2017-10-01"]
    )
    assert_rows_equal(
        single_day_star["fact_order_items"].select("order_item_id"), [(3,)]
    )


def test_dashboard_refresh_overwrites_each_visual_dataset(
    spark, tmp_path, one_line, target
):
    visuals.refresh_dashboard(spark, one_line, target)
    add_parquet_file(tmp_path / "in", "fact_order_items", [fact_row(2)])
    visuals.refresh_dashboard(spark, one_line, target)
    assert all(target[f"dashboard_{name}"].count() == 1 for name in visuals.VISUALS)
    assert target["dashboard_cards"].first().total_sales == 20


def test_card_map_and_matrix_totals_match_for_slicer_selection(
    spark, small_data, target
):
    selection = {"market": "Europe", "year": {"between": [2016, 2017]}}
    cards = visuals.sliced_kpi_cards(spark, small_data, selection).first()
    assert (
        0
        < cards.order_lines
        < visuals.sliced_kpi_cards(spark, small_data, {}).first().order_lines
    )
    visuals.refresh_dashboard(spark, small_data, target, selection)
    matrix_total = (
        visuals.category_matrix(spark, small_data, selection).filter("is_total").first()
    )
    map_total = (
        visuals.late_rate_by_geography(spark, small_data, selection)
        .filter("row_level = 'total'")
        .first()
    )
    assert (
        cards.total_sales
        == matrix_total.total_sales
        == target["dashboard_cards"].first().total_sales
    )
    assert cards.order_lines == matrix_total.order_lines == map_total.order_lines


def test_dashboard_refresh_rejects_schema_mismatch(spark, tmp_path, one_line):
    customers = build_arrow_table("dim_customer", [{"customer_id": 1}]).drop(
        ["customer_zipcode", "customer_city"]
    )
    (file,) = (tmp_path / "in" / "dim_customer.parquet").iterdir()
    pq.write_table(customers.append_column("customer_zipcode", [["none"]]), file)
    with pytest.raises(
        ConsistencyError,
        match="customer_city is absent.*customer_zipcode is string, not int",
    ):
        visuals.refresh_dashboard(spark, one_line)
