"""Tests for exporting the star schema to CSV and loading it with constraint checks."""

from datetime import datetime
from decimal import Decimal

import pyarrow.csv
import pytest

from orderloom.plans.etl.loading import load_warehouse_from_csv, write_star_as_csv
from orderloom.schema.star import DIM_CATEGORY, DIM_ORDER
from orderloom.sources.handover import read_csv, write_csv
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_job_sql, assert_rows_equal
from tests.samples import (
    NAMES,
    build_arrow_table,
    write_data_folder,
    fact_row,
    valid_dimensions,
)


def test_csv_round_trip_preserves_values_and_converts_empty_strings_to_null(
    spark, tmp_path, target
):
    texts = [
        *NAMES,
        "two\nlines",
        "two\r\nlines",
        "ends\r",
        '"',
        '",',
        "\\",
        "null",
        "#",
        " ",
        "",
        None,
    ]
    order_date = datetime(2018, 3, 11, 2, 30, 0, 123456)
    orders = [
        {"order_id": key, "order_city": text, "order_date": order_date}
        for key, text in enumerate(texts)
    ]
    orders_df = Warehouse(spark, write_data_folder(tmp_path / "in", dim_order=orders))[
        "dim_order"
    ]
    write_csv(target, DIM_ORDER, orders_df)
    assert_rows_equal(read_csv(target, DIM_ORDER), orders_df.replace("", None))


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "dim_category.csv").write_text(
        "category_id,category_name\nseven,Kites\n"
    )
    with pytest.raises(Exception, match="seven"):
        read_csv(Warehouse(spark, tmp_path), DIM_CATEGORY).collect()


def test_external_multiline_csv_requires_line_breaks_option(spark, tmp_path):
    (tmp_path / "dim_category.csv").write_text(
        'category_id,category_name\n7,"Kites\nand lines"\n'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(Warehouse(spark, tmp_path), DIM_CATEGORY).collect()
    assert_rows_equal(
        read_csv(Warehouse(spark, tmp_path), DIM_CATEGORY, line_breaks=True),
        [(7, "Kites\nand lines")],
    )


def test_load_matches_columns_by_name_and_records_rejection_reasons(
    spark, tmp_path, target
):
    tables = valid_dimensions()
    tables["dim_category"].append({"category_id": 2, "category_name": ""})
    tables["dim_product"].append({"product_card_id": 2, "category_id": 2})
    tables["fact_order_items"] = [
        fact_row(1, order_id=None, shipping_mode="é" * 30),
        *[fact_row(2)] * 3,
        *[fact_row(3), fact_row(3), fact_row(3, sales=Decimal(11))],
        *[fact_row(4, product_card_id=2, shipping_mode="é" * 31)] * 2,
        fact_row(None),
    ]
    for name, rows in tables.items():
        table = build_arrow_table(name, rows)
        pyarrow.csv.write_csv(
            table.select(table.column_names[::-1]), tmp_path / f"{name}.csv"
        )

    first_report = load_warehouse_from_csv(spark, str(tmp_path), target).collect()
    assert ("fact_order_items", 10, 2, 8, 20.0) in first_report
    assert_rows_equal(
        load_warehouse_from_csv(spark, str(tmp_path), target), first_report
    )
    assert_rows_equal(target["fact_order_items"].select("order_item_id"), [(1,), (2,)])
    assert_rows_equal(
        target["rejected_dim_category"], [(2, None, "null_category_name", 1)]
    )
    assert_rows_equal(
        target["rejected_dim_product"].select("product_card_id", "reason"),
        [(2, "unknown_category_id")],
    )
    assert_rows_equal(
        target["rejected_fact_order_items"].select(
            "order_item_id", "reason", "rejected_rows"
        ),
        [
            (2, "repeated_row", 2),
            (3, "conflicting_key", 2),
            (3, "conflicting_key", 1),
            (4, "too_long_shipping_mode,unknown_product_card_id", 2),
            (None, "null_key", 1),
        ],
    )


def test_loader_reads_exported_star_schema_in_place(spark, awkward_data, target):
    write_star_as_csv(spark, awkward_data, target)
    assert_matches_job_sql(
        load_warehouse_from_csv(spark, target.root), awkward_data, "load_warehouse"
    )
