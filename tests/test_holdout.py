"""Tests that the holdout split is grouped by order and stratified by class."""

import math
import random

import pytest

from orderloom.prediction.holdout import holdout_split
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, query_duckdb
from tests.samples import write_data_folder, fact_row


@pytest.fixture(scope="module")
def one_huge_late_order(tmp_path_factory):
    rng = random.Random(0)
    statuses = ["Late delivery", "Shipping on time"]
    rows = [
        fact_row(n, order_id=n // 2, delivery_status=rng.choice(statuses))
        for n in range(10, 12_000)
    ]
    rows += [fact_row(-n, order_id=None, delivery_status=None) for n in range(200)]
    return write_data_folder(
        tmp_path_factory.mktemp("huge"), fact_order_items=rows + [fact_row(1)] * 6000
    )


@pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "one_huge_late_order", "empty_data"]
)
def test_split_is_grouped_stratified_and_independent_of_row_order(spark, request, data):
    data_dir = request.getfixturevalue(data)
    split_df = holdout_split(spark, data_dir)
    labels_sql = "SELECT order_item_id, order_id, coalesce(delivery_status = 'Late delivery', false)::INT"
    assert_rows_equal(
        split_df.drop("held_out"),
        query_duckdb(data_dir, f"{labels_sql} FROM fact_order_items"),
    )

    rows = split_df.collect()
    assignments = {
        (row.order_id, row.held_out) for row in rows if row.order_id is not None
    }
    assert len(assignments) == len(dict(assignments))
    for label in {row.is_late for row in rows}:
        class_rows = [row for row in rows if row.is_late == label]
        tolerance = 0.01 + 2 / math.sqrt(len({row.order_id for row in class_rows}))
        assert sum(row.held_out for row in class_rows) / len(
            class_rows
        ) == pytest.approx(0.2, abs=tolerance)

    repartitioned_df = Warehouse(spark, data_dir)["fact_order_items"].repartition(5)
    assert_rows_equal(
        holdout_split(spark, {"fact_order_items": repartitioned_df}), rows
    )


def test_share_and_seed_are_configurable(spark, medium_data):
    def get_holdout_ids(**kwargs):
        return {
            row.order_id
            for row in holdout_split(spark, medium_data, **kwargs)
            .filter("held_out")
            .collect()
        }

    default_ids = get_holdout_ids()
    assert len(get_holdout_ids(share=0.4)) == pytest.approx(
        2 * len(default_ids), rel=0.1
    )
    assert len(get_holdout_ids(seed=7) & default_ids) < len(default_ids) / 2
    with pytest.raises(ValueError, match="between 0 and 1"):
        get_holdout_ids(share=20)
