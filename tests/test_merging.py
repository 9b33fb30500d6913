"""Tests that merges are idempotent, recover from interruption and rewrite only affected partitions."""

import re
from decimal import Decimal

import pytest

from orderloom.definitions import load_sql_definition
from orderloom.plans.etl.live_refresh import apply_export, refresh_live_warehouse
from orderloom.plans.etl.merging import (
    EXTENDED_DIMENSIONS,
    add_new_dimension_members,
    merge_export_into_fact,
    merge_export_into_orders,
)
from orderloom.schema.star import DIM_ORDER, FACT, STAR_TABLES
from orderloom.sources import key_ranges
from orderloom.sources.key_ranges import RANGE_BITS, is_clustered_by_range
from orderloom.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_job_sql,
    assert_rows_equal,
    get_parent_folders,
    query_duckdb,
)
from tests.samples import write_data_folder, export_row, fact_row


@pytest.mark.parametrize(
    ("merge", "table"),
    [(merge_export_into_fact, FACT), (merge_export_into_orders, DIM_ORDER)],
)
def test_interrupted_or_repeated_merge_does_not_lose_or_duplicate_rows(
    spark, awkward_data, target, stopped_before_commit, merge, table
):
    with stopped_before_commit(table.name):
        merge(spark, awkward_data, target)
    assert_matches_job_sql(
        merge(spark, awkward_data, target), awkward_data, merge.__name__
    )

    rows_before_rerun = target[table.name].collect()
    merge(spark, awkward_data, target)
    assert_rows_equal(target[table.name], rows_before_rerun)
    assert_rows_equal(
        target[f"keyless_{table.name}"].select("export_row"),
        query_duckdb(
            awkward_data,
            f"SELECT export_row FROM order_export WHERE {table.key} IS NULL",
        ),
    )


def test_incremental_merge_rewrites_only_affected_key_ranges(spark, tmp_path, target):
    high_key = 5 << RANGE_BITS
    existing_rows = [
        fact_row(1),
        fact_row(high_key),
        fact_row(high_key),
        fact_row(high_key + 1),
    ]
    first_batch = write_data_folder(
        tmp_path / "first", fact_order_items=existing_rows, order_export=[export_row(2)]
    )
    second_batch = write_data_folder(
        tmp_path / "second",
        order_export=[export_row(high_key, sales=7.0), export_row(high_key + 2)],
    )
    merge_export_into_fact(spark, first_batch, target)
    files_before = set(target[FACT.name].inputFiles())

    merged_df = merge_export_into_fact(spark, second_batch, target)
    assert get_parent_folders(set(target[FACT.name].inputFiles()) ^ files_before) == {
        "key_range_of_16=5"
    }
    assert target.read(FACT.name).columns == FACT.columns
    assert_rows_equal(
        merged_df.select("order_item_id", "merge_action"),
        [
            (1, "kept"),
            (2, "kept"),
            (high_key, "updated"),
            (high_key + 1, "kept"),
            (high_key + 2, "inserted"),
        ],
    )
    assert merged_df.filter(
        merged_df.order_item_id == high_key
    ).first().sales == Decimal(7)


@pytest.mark.parametrize(
    ("merge", "name"),
    [
        (merge_export_into_fact, "fact_order_items"),
        (merge_export_into_orders, "dim_order"),
        (add_new_dimension_members, "dim_customer"),
    ],
)
def test_incremental_merge_prunes_unaffected_partitions(
    spark, tmp_path, target, written_plans, merge, name
):
    high_key = 5 << RANGE_BITS
    merge(
        spark,
        write_data_folder(tmp_path / "first", order_export=[export_row(1)]),
        target,
    )
    written_plans.clear()
    merge(
        spark,
        write_data_folder(
            tmp_path / "second",
            order_export=[export_row(high_key, customer_id=high_key)],
        ),
        target,
    )
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if target.path(name) in line
    ]
    assert len(scans) >= 2 and all(
        re.search(r"PartitionFilters: \[.*key_range_of_16#\d+L = 5", scan)
        for scan in scans
    )


def test_merge_repartitions_table_when_key_ranges_exceed_size_limit(
    spark, tmp_path, target, monkeypatch
):
    keys = [1, 17 << RANGE_BITS]
    merge_export_into_fact(
        spark,
        write_data_folder(tmp_path / "first", order_export=list(map(export_row, keys))),
        target,
    )
    monkeypatch.setattr(key_ranges, "RANGE_BYTES", 1)
    merged_df = merge_export_into_fact(
        spark,
        write_data_folder(tmp_path / "second", order_export=[export_row(2)]),
        target,
    )
    assert_rows_equal(merged_df.select("order_item_id"), [(key,) for key in [*keys, 2]])
    assert get_parent_folders(target[FACT.name].inputFiles()) == {
        "key_range_of_4096=0",
        "key_range_of_4096=17",
    }


def test_apply_export_is_idempotent_and_recovers_from_interruption(
    spark, awkward_data, target, stopped_before_commit
):
    target.write_all(
        {name: Warehouse(spark, awkward_data)[name] for name in STAR_TABLES}
    )
    with stopped_before_commit(FACT.name):
        refresh_live_warehouse(spark, awkward_data, target)
    apply_export(
        spark, {"order_export": Warehouse(spark, awkward_data)["order_export"]}, target
    )
    rerun_df = refresh_live_warehouse(spark, awkward_data, target)
    expected_sql = f"SELECT * REPLACE (value_after AS value_before) FROM ({load_sql_definition('refresh_live_warehouse')})"
    assert_rows_equal(
        rerun_df.dropna(subset="value_after"),
        query_duckdb(awkward_data, f"{expected_sql} WHERE value_after IS NOT NULL"),
    )
    assert not target["gate_report"].filter("NOT passed").isEmpty()


def test_sequential_keys_are_clustered_by_range_and_hashed_keys_are_not(spark):
    keys_df = spark.range(10_000, numPartitions=2).selectExpr(
        "id AS serial", "xxhash64(id) AS scattered"
    )
    assert is_clustered_by_range(keys_df, "serial") and not is_clustered_by_range(
        keys_df, "scattered"
    )


def test_new_dimension_members_are_inserted_once_and_existing_rows_are_unchanged(
    spark, awkward_data, target
):
    first_report = add_new_dimension_members(spark, awkward_data, target).collect()
    rerun_df = add_new_dimension_members(spark, awkward_data, target)
    assert_rows_equal(
        rerun_df,
        [
            (name, rows_after, existing + added, 0, rows_after)
            for name, _, existing, added, rows_after in first_report
        ],
    )
    for table in EXTENDED_DIMENSIONS:
        assert target.read(table.name).dtypes == [
            (field.name, field.sql_type) for field in table.fields
        ]
        assert (
            Warehouse(spark, awkward_data)[table.name]
            .exceptAll(target[table.name])
            .isEmpty()
        )
    assert target["dim_customer"].filter("customer_zipcode IS NULL").isEmpty()
