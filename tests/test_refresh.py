"""Tests for the end-to-end refresh: row reconciliation, restarts and the data quality gate."""

import pytest

from orderloom.errors import ConsistencyError
from orderloom.plans.etl import refresh
from orderloom.plans.etl.refresh import refresh_end_to_end
from orderloom.plans.etl.star_tables import first_members
from orderloom.schema.export import PII_COLUMNS
from orderloom.schema.star import STAR_TABLES
from orderloom.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_job_sql,
    assert_rows_equal,
    get_parquet_columns,
)
from tests.samples import add_parquet_file, write_data_folder, export_row


def test_row_counts_reconcile_and_changed_export_starts_new_run(
    spark, tmp_path, target
):
    rows = [
        export_row(1, sales=-1.0),
        export_row(2, order_item_id=1),
        export_row(3, order_item_id=None),
        export_row(
            4, customer_id=None, shipping_date="soon", order_item_discount_rate=1.5
        ),
    ]
    data_dir = write_data_folder(tmp_path / "in", order_export=rows)
    assert_rows_equal(
        refresh_end_to_end(spark, data_dir, target), [(2018, 2, 1, 100.0, 10.0)]
    )
    reconciliation = target["export_accounting"].first()
    assert reconciliation.asDict() == {
        "loaded_rows": 1,
        "superseded_rows": 1,
        "quarantined_rows": 2,
    }
    assert_rows_equal(
        target["quarantined_lines"].select("export_row", "reason"),
        [
            (3, "missing_order_item_id"),
            (4, "missing_customer_id,bad_shipping_date,rate_out_of_bounds"),
        ],
    )
    assert get_parquet_columns(tmp_path / "output").isdisjoint(PII_COLUMNS)

    add_parquet_file(
        tmp_path / "in",
        "order_export",
        [export_row(5, delivery_status="Shipping on time")],
    )
    assert_rows_equal(
        refresh_end_to_end(spark, data_dir, target), [(2018, 2, 2, 50.0, 20.0)]
    )


def test_restart_at_each_stage_skips_completed_tables(
    spark, tmp_path, awkward_data, target, stopped_before_commit
):
    for table in ("screened_lines", "dim_order", "gate_report", "fact_order_items"):
        with stopped_before_commit(table):
            refresh_end_to_end(spark, awkward_data, target)
    assert_matches_job_sql(
        refresh_end_to_end(spark, awkward_data, target),
        awkward_data,
        "refresh_end_to_end",
    )
    completed_tables = [
        marker.parents[1] for marker in (tmp_path / "output").rglob("finished")
    ]
    assert completed_tables and len(completed_tables) == len(set(completed_tables))


def test_failed_quality_gate_blocks_load_and_publish(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        refresh,
        "first_members",
        lambda lines_df, table: first_members(lines_df, table).limit(0),
    )
    target = Warehouse(spark, str(tmp_path / "output"), database="never_published")
    with pytest.raises(ConsistencyError, match="foreign_key"):
        refresh_end_to_end(
            spark,
            write_data_folder(tmp_path / "in", order_export=[export_row(1)]),
            target,
        )
    assert not any(name in target for name in STAR_TABLES)
    assert not spark.catalog.databaseExists("never_published")
