"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from orderloom.functions.sketches import distinct_estimate
from orderloom.plans.quality.profiling import approx_export_cardinalities
from orderloom.plans.reports import estimates
from orderloom.schema.export import EXPORT_COLUMNS
from tests.comparing import assert_rows_equal, query_duckdb


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_orders_and_customers_per_period(spark, data, target):
    exact_counts = query_duckdb(
        data,
        """
        SELECT label, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([full_date::TEXT, strftime(full_date, '%Y-%m'), year::TEXT, 'all']) AS label
              FROM fact_order_items JOIN dim_date ON date_key = order_date_key)
        GROUP BY label ORDER BY label
        """,
    )
    actual_df = estimates.approx_distinct_by_period(spark, data, target)
    expected = [
        (label, lines, approx_count(orders), approx_count(customers))
        for label, lines, orders, customers in exact_counts
    ]
    assert sorted(actual_df.drop("row_level").collect()) == expected
    assert_rows_equal(
        estimates.estimate_period_counts(target["daily_summaries"]), actual_df
    )


def test_order_value_percentiles(spark, data):
    order_values_sql = """
        SELECT market, list(value ORDER BY value)
        FROM (SELECT order_id, coalesce(sum(sales), 0)::DOUBLE AS value FROM fact_order_items GROUP BY ALL)
        JOIN dim_order USING (order_id)
        GROUP BY market
    """
    values_by_market = dict(query_duckdb(data, order_values_sql))
    market_rows = estimates.approx_order_value_percentiles(spark, data).collect()
    assert {row.market: row.orders for row in market_rows} == {
        market: len(values) for market, values in values_by_market.items()
    }
    for row in market_rows:
        values = values_by_market[row.market]
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) / len(values) <= quantile + 0.005
            assert bisect_right(values, row[name]) / len(values) >= quantile - 0.005


def test_export_cardinalities(spark, data):
    count_exprs = ", ".join(
        f"[count({column}), count(DISTINCT {column})]" for column in EXPORT_COLUMNS
    )
    (exact_counts,) = query_duckdb(data, f"SELECT {count_exprs} FROM order_export")
    expected = [
        (name, non_null, approx_count(distinct) if distinct else 0)
        for name, (non_null, distinct) in zip(EXPORT_COLUMNS, exact_counts)
    ]
    assert approx_export_cardinalities(spark, data).collect() == expected


def test_late_line_heavy_hitters(spark, data):
    actual_rows = estimates.approx_late_line_hot_spots(spark, data).collect()
    for column in estimates.HOT_KEY_COLUMNS:
        late_lines_sql = f"SELECT {column}, count(*) FROM fact_order_items WHERE delivery_status = 'Late delivery'"
        exact_counts = dict(query_duckdb(data, f"{late_lines_sql} GROUP BY ALL"))
        total_late = sum(exact_counts.values())
        heavy_hitters = [row for row in actual_rows if row.id_column == column]
        required_keys = {
            key
            for key, count in exact_counts.items()
            if key is not None and count >= 0.01 * total_late
        }
        assert required_keys <= {row.id_value for row in heavy_hitters}
        for row in heavy_hitters:
            assert (
                row.all_late_lines == total_late
                and exact_counts[row.id_value] >= 0.005 * total_late
            )
            assert row.approx_late_lines == pytest.approx(
                exact_counts[row.id_value], abs=0.005 * total_late
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    )
    columns = {
        "customer_id": customer_id,
        "product_card_id": row_id,
        "delivery_status": F.lit("Late delivery"),
    }
    fact_df = spark.range(500_000).withColumns(columns)
    actual_rows = estimates.approx_late_line_hot_spots(
        spark, {"fact_order_items": fact_df}
    ).collect()
    assert actual_rows == [("customer_id", -1, pytest.approx(5000, abs=2500), 500_000)]
    assert fact_df.agg(distinct_estimate("product_card_id")).first()[0] == approx_count(
        500_000
    )
