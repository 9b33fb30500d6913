"""Approximate reports that use fixed-size sketches where exact results would require a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import from_cents
from orderloom.functions.rules import is_late
from orderloom.functions.sketches import (
    COUNT_ERROR,
    distinct_sketch,
    merged_distinct_estimate,
    approx_most_frequent,
)
from orderloom.jobs import job
from orderloom.operators.frames import stack_rows
from orderloom.plans.reports.orders import get_lines_with_order_day, aggregate_by_order
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    resolve_input_tables,
    resolve_output_warehouse,
)

# Date format of the period label at each aggregation level.
PERIOD_PATTERNS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "total": "'all'",
}

PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

HOT_KEY_COLUMNS = ("customer_id", "product_card_id")
HOT_KEY_MIN_SHARE = 0.01


def daily_summaries(tables: TableSource) -> DataFrame:
    """Return the line count and mergeable distinct-count sketches of orders and customers per order day."""
    lines = get_lines_with_order_day(tables)
    return lines.groupBy("order_day").agg(
        F.count("*").alias("order_lines"),
        distinct_sketch("order_id").alias("orders"),
        distinct_sketch("customer_id").alias("customers"),
    )


def estimate_period_counts(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into line counts and approximate distinct orders and customers per period."""
    order_timestamp = F.col("order_day").cast("timestamp_ntz")
    periods = [
        {"row_level": level, "period_label": F.date_format(order_timestamp, pattern)}
        for level, pattern in PERIOD_PATTERNS.items()
    ]
    exploded_summaries = summaries.select("*", stack_rows(periods))
    return exploded_summaries.groupBy("row_level", "period_label").agg(
        F.sum("order_lines").alias("order_lines"),
        merged_distinct_estimate("orders").alias("approx_orders"),
        merged_distinct_estimate("customers").alias("approx_customers"),
    )


@job
def approx_distinct_by_period(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write daily summaries and use them to estimate distinct orders and customers per day, month and year."""
    summaries = daily_summaries(resolve_input_tables(spark, data))
    return estimate_period_counts(
        resolve_output_warehouse(spark, output).write("daily_summaries", summaries)
    )


@job
def approx_order_value_percentiles(spark: SparkSession, data: Input) -> DataFrame:
    """Estimate order value percentiles for each market."""
    orders = aggregate_by_order(resolve_input_tables(spark, data))
    estimates = F.percentile_approx(
        from_cents("sales_cents"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return orders.groupBy("market").agg(
        F.count("*").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES))
    )


@job
def approx_late_line_hot_spots(spark: SparkSession, data: Input) -> DataFrame:
    """Find the customers and products with at least one percent of all late lines, in one pass.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = HOT_KEY_MIN_SHARE - COUNT_ERROR
    max_candidates = int(1 / (threshold - COUNT_ERROR)) + 1
    late_lines = resolve_input_tables(spark, data)[FACT.name].filter(is_late())
    sketches = [
        {"id_column": column, "top": approx_most_frequent(column, max_candidates)}
        for column in HOT_KEY_COLUMNS
    ]
    frequent_items = late_lines.select(
        F.count("*").alias("all_late_lines"), stack_rows(sketches)
    )
    candidates = frequent_items.select(
        "id_column",
        F.inline("top").alias("id_value", "approx_late_lines"),
        "all_late_lines",
    )
    return candidates.filter(
        F.isnotnull("id_value")
        & (F.col("approx_late_lines") >= threshold * F.col("all_late_lines"))
    )
