"""Tests for the output of the cleaning and dimensional modelling jobs."""

import pyarrow.parquet as pq
import pytest

from orderloom.plans.etl.cleaning import clean_export
from orderloom.plans.etl.files_to_star import etl_files_to_star
from orderloom.plans.etl.star_tables import build_dim_order
from orderloom.plans.etl.yearly import (
    get_lines_for_year,
    overwrite_year_partition,
    store_fact_by_year,
    write_year_partitions,
    read_fact_by_year,
)
from orderloom.schema.export import UNUSED_COLUMNS, DUPLICATE_COLUMNS, PII_COLUMNS
from orderloom.schema.star import STAR_TABLES
from orderloom.sources.warehouse import Warehouse
from tests.comparing import (
    assert_rows_equal,
    get_parent_folders,
    physical_plan,
    get_parquet_columns,
)
from tests.samples import (
    build_arrow_table,
    csv_lines,
    write_data_folder,
    export_file_row,
    export_row,
)

DROPPED_COLUMNS = {*PII_COLUMNS, *UNUSED_COLUMNS, *DUPLICATE_COLUMNS}


@pytest.mark.parametrize(("differing", "is_kept"), [(1, False), (2, True)])
def test_duplicate_column_is_dropped_only_above_99_percent_match(
    spark, tmp_path, target, differing, is_kept
):
    rows = [
        export_row(n, sales_per_customer=9.0 if n < differing else 10.001)
        for n in range(200)
    ]
    result_df = clean_export(
        spark, write_data_folder(tmp_path / "in", order_export=rows), target
    )
    assert ("sales_per_customer" in target["cleaned_export"].columns) == is_kept
    assert result_df.dropna(subset="sales_per_customer").count() == (
        200 if is_kept else 0
    )


def test_clean_export_tolerates_missing_droppable_columns(spark, tmp_path, target):
    missing_columns = ["customer_email", "order_zipcode", "sales_per_customer"]
    export = build_arrow_table("order_export", [export_row(1)]).drop(missing_columns)
    pq.write_table(export, tmp_path / "order_export.parquet")
    assert clean_export(spark, str(tmp_path), target).count() == 1
    retained_columns = set(export.column_names) - DROPPED_COLUMNS
    assert set(target["cleaned_export"].columns) == retained_columns | {
        "order_date_key",
        "shipping_date_key",
    }


def test_star_tables_match_schemas_keep_first_attributes_and_exclude_pii(
    spark, tmp_path, target
):
    later_rows = [
        export_row(
            1, customer_city="Oslo", late_delivery_risk=1, sales_per_customer=10.0
        )
    ]
    earlier_rows = [
        export_row(
            9, customer_city="Rome", late_delivery_risk=0, order_profit_per_order=-2.5
        ),
        export_row(5),
    ]
    files = [
        export_file_row(2, csv_lines(later_rows)),
        export_file_row(1, [*csv_lines(earlier_rows), "cut,short"]),
    ]
    data_dir = write_data_folder(tmp_path / "in", export_files=files)
    for _ in range(2):
        etl_files_to_star(spark, data_dir, target)

    for name, table in STAR_TABLES.items():
        assert target.read(name).dtypes == [
            (field.name, field.sql_type) for field in table.fields
        ]
    assert_rows_equal(
        target["dim_customer"].select("customer_city", "customer_zipcode"),
        [("Rome", -1)],
    )
    assert_rows_equal(
        target["fact_order_items"].select("order_item_id"), [(1,), (5,), (9,)]
    )
    assert_rows_equal(target["etl_totals"], [(3, 1 / 3, 0.5, 30.0, -2.5)])
    assert_rows_equal(target["malformed_records"], [(1, "f1.csv", 3, "too_few_fields")])
    assert not get_parquet_columns(tmp_path / "output") & DROPPED_COLUMNS


def test_dimension_is_sorted_by_key_across_files(
    spark, tmp_path, target, small_data, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    build_dim_order(spark, small_data, target)
    files = sorted((tmp_path / "output").rglob("part-*.parquet"))
    keys = [
        key
        for file in files
        for key in pq.read_table(file)["order_id"].drop_null().to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)


def test_year_overwrite_is_idempotent_and_preserves_other_partitions(
    spark, target, awkward_data
):
    star = Warehouse(spark, awkward_data)
    store_fact_by_year(spark, star, target)
    files_before = set(read_fact_by_year(target).inputFiles())
    overwrite_year_partition(star, target, 2016)

    assert get_parent_folders(
        set(read_fact_by_year(target).inputFiles()) ^ files_before
    ) == {"order_year=2016"}
    assert_rows_equal(
        read_fact_by_year(target).drop("order_year"), star["fact_order_items"]
    )
    plan = physical_plan(get_lines_for_year(star, 2016))
    assert (
        "GreaterThanOrEqual(order_date_key,2016" in plan
        and "LessThanOrEqual(order_date_key,2016" in plan
    )


@pytest.mark.parametrize("year", [2016, None, 1999])
def test_year_overwrite_with_empty_source_clears_partition(
    spark, target, awkward_data, year
):
    star = Warehouse(spark, awkward_data)
    write_year_partitions(star, target)
    other_year_rows = [
        row for row in read_fact_by_year(target).collect() if row.order_year != year
    ]
    overwrite_year_partition(
        {
            "dim_date": star["dim_date"],
            "fact_order_items": star["fact_order_items"].limit(0),
        },
        target,
        year,
    )
    assert_rows_equal(read_fact_by_year(target), other_year_rows)
