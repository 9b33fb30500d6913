"""Reports for scoping an analysis: which months have reliable data, and which dimensions affect the metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import from_cents, zero_if_null, ratio
from orderloom.jobs import job
from orderloom.operators.frames import stack_rows, union_all
from orderloom.plans.reports.orders import (
    aggregate_by_order_with_dates,
    previous_month_value,
    aggregate_by_month,
)
from orderloom.plans.reports.windows import CLEAN_FROM, CLEAN_TO
from orderloom.semantic.evaluation import evaluate_measures
from orderloom.sources.warehouse import Input, resolve_input_tables

SCANNED_DIMENSIONS = ("market", "customer_segment", "category_name", "day_of_week")

# Maps each scanned measure to the name of its spread column.
SPREAD_COLUMNS = {
    "late_rate": "late_rate_spread",
    "net_margin": "net_margin_spread",
    "avg_discount_rate": "discount_rate_spread",
}


@job
def volume_collapse_months(spark: SparkSession, data: Input) -> DataFrame:
    """Flag months where order volume drops by more than half. If other metrics are stable, data capture is broken."""
    monthly_totals = aggregate_by_month(resolve_input_tables(spark, data)).withColumn(
        "prev_orders", previous_month_value("orders")
    )
    return monthly_totals.select(
        "year",
        "month",
        "orders",
        "prev_orders",
        ratio("orders", "prev_orders").alias("volume_ratio"),
        (2 * F.col("orders") < zero_if_null("prev_orders")).alias("collapsed"),
        ratio("late_lines", "lines").alias("late_rate"),
        ratio(from_cents("sales_cents"), "orders").alias("avg_order_value"),
    )


@job
def clean_window_headline(
    spark: SparkSession,
    data: Input,
    first_day: date | str = CLEAN_FROM,
    last_day: date | str = CLEAN_TO,
) -> DataFrame:
    """Return headline metrics for the date window with reliable data capture and for the full dataset."""

    def build_scope_metrics(scope: str, in_scope: Column) -> dict[str, object]:
        def sum_in_scope(column: str) -> Column:
            return zero_if_null(F.sum(F.when(in_scope, F.col(column))))

        return {
            "data_scope": scope,
            "order_lines": sum_in_scope("lines"),
            "orders": F.count_if(in_scope & F.isnotnull("order_id")),
            "total_sales": from_cents(sum_in_scope("sales_cents")),
            "total_profit": from_cents(sum_in_scope("profit_cents")),
            "net_margin": ratio(
                sum_in_scope("profit_cents"), sum_in_scope("sales_cents")
            ),
            "late_rate": ratio(sum_in_scope("late_lines"), sum_in_scope("lines")),
        }

    scopes = {
        "all_lines": F.lit(True),
        "clean_window": F.col("full_date").between(first_day, last_day),
    }
    orders = aggregate_by_order_with_dates(
        resolve_input_tables(spark, data), how="left"
    )
    return orders.select(
        stack_rows(
            build_scope_metrics(scope, in_scope) for scope, in_scope in scopes.items()
        )
    )


@job
def flatness_scan(spark: SparkSession, data: Input) -> DataFrame:
    """Check whether late rate, margin and discount rate vary by market, segment, category or weekday.

    The spread is a measure's maximum minus its minimum across a dimension's non-null members. Each dimension
    uses a separate column-pruned scan, so that lines are aggregated before any shuffle join.
    """
    tables = resolve_input_tables(spark, data)

    def aggregate_by_dimension(dimension: str) -> DataFrame:
        metrics = evaluate_measures(
            tables, ["order_lines", *SPREAD_COLUMNS], [dimension]
        ).withColumnRenamed(dimension, "member_name")
        return metrics.select(F.lit(dimension).alias("dimension_name"), "*")

    def compute_spread(measure: str) -> Column:
        member_value = F.when(F.isnotnull("member_name"), F.col(measure))
        dimension_window = Window.partitionBy("dimension_name")
        return F.max(member_value).over(dimension_window) - F.min(member_value).over(
            dimension_window
        )

    member_metrics = union_all(map(aggregate_by_dimension, SCANNED_DIMENSIONS))
    return member_metrics.withColumns(
        {name: compute_spread(measure) for measure, name in SPREAD_COLUMNS.items()}
    )
