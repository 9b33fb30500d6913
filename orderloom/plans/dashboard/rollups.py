"""Rollups of the shared measures by department, status, date role, store, order and customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import total
from orderloom.functions.rules import is_late
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns, stack_rows
from orderloom.operators.subtotals import Levels
from orderloom.schema.star import DIM_CUSTOMER, DIM_DATE, DIM_ORDER, FACT, Additivity
from orderloom.semantic.context import DATE_ROLES, Filters
from orderloom.semantic.evaluation import evaluate_measures
from orderloom.semantic.measures import MEASURES
from orderloom.sources.warehouse import Input, resolve_input_tables

CUSTOMER_MEASURES = (
    "order_lines",
    "total_orders",
    "total_sales",
    "revenue_at_risk",
    "unsettled_value",
    "avg_order_value",
    "late_rate",
)


@job
def adhoc_measure_query(
    spark: SparkSession,
    data: Input,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "market", "shipping_mode"),
    filters: Filters | None = None,
    date_role: str = "order",
    levels: Levels | None = None,
) -> DataFrame:
    """Evaluate the given measures (all 23 by default) with any grouping, filters and date role."""
    return evaluate_measures(
        resolve_input_tables(spark, data), measures, by, filters, date_role, levels
    )


@job
def all_measures_by_department_year(spark: SparkSession, data: Input) -> DataFrame:
    """Evaluate the 22 order-date measures together, per department and year."""
    measures = [
        name
        for name, measure in MEASURES.items()
        if not any(agg.date_role for agg in measure.totals)
    ]
    measures_df = evaluate_measures(
        resolve_input_tables(spark, data), measures, ["department_name", "year"]
    )
    return measures_df.withColumn("year", F.col("year").cast("int"))


@job
def measures_by_delivery_status(spark: SparkSession, data: Input) -> DataFrame:
    """Evaluate the late delivery measures by shipping mode and delivery status.

    These measures override the status filter, so each status row shows the late lines and their sales
    for the whole shipping mode, alongside its own line count and sales.
    """
    measures = ["order_lines", "total_sales", "late_deliveries", "revenue_at_risk"]
    return evaluate_measures(
        resolve_input_tables(spark, data),
        measures,
        ["shipping_mode", "delivery_status"],
    )


@job
def late_deliveries_by_date_role(spark: SparkSession, data: Input) -> DataFrame:
    """Count total and late order lines per month, by both order date and shipping date, in one pass."""
    star = resolve_input_tables(spark, data)
    count_aggs = {"lines": F.count("*"), "late": F.count_if(is_late())}
    date_pairs_df = (
        star[FACT.name].groupBy(*DATE_ROLES.values()).agg(*alias_columns(count_aggs))
    )
    unpivoted_df = date_pairs_df.select(
        *count_aggs,
        stack_rows(
            {"role": role, "date_key": F.col(key)} for role, key in DATE_ROLES.items()
        ),
    )
    role_aggs = {
        f"{name}_by_{role}_date": F.sum(
            F.when(F.col("role") == role, F.col(name)).otherwise(0)
        )
        for role in DATE_ROLES
        for name in count_aggs
    }
    month_columns = [F.col(part).cast("int").alias(part) for part in ("year", "month")]
    return (
        unpivoted_df.join(star[DIM_DATE.name], "date_key", "left")
        .groupBy(*month_columns)
        .agg(*alias_columns(role_aggs))
    )


@job
def store_origin_rollup(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate every numeric fact column by origin store, summing amounts and averaging rates and days."""
    sum_measures = [
        f"sum_{field.name}"
        for field in FACT.fields
        if field.additivity is Additivity.ADDITIVE
    ]
    avg_measures = [
        f"avg_{field.name}"
        for field in FACT.fields
        if field.additivity is Additivity.AVERAGE_ONLY
    ]
    store_columns = ["store_latitude", "store_longitude"]
    return evaluate_measures(
        resolve_input_tables(spark, data),
        ["order_lines", *sum_measures, *avg_measures],
        store_columns,
    )


@job
def order_rollup(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate the fact table to one row per order, with its value, profit and late line count."""
    star = resolve_input_tables(spark, data)
    aggregates = {
        "order_lines": F.count("*"),
        "products": F.count_distinct("product_card_id"),
        "late_deliveries": F.count_if(is_late()),
        "order_value": total("sales"),
        "order_profit": total("order_item_profit"),
        "revenue_at_risk": total(F.when(is_late(), F.col("sales"))),
    }
    orders_df = (
        star[FACT.name]
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*alias_columns(aggregates))
    )
    return orders_df.join(star[DIM_ORDER.name], "order_id", "left").select(
        "order_id", "market", "order_status", *aggregates
    )


@job
def customer_rollup(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate the measures to one row per customer, to show whose revenue is late or unsettled.

    The segment is joined after aggregation, so large customers cannot skew the join.
    """
    star = resolve_input_tables(spark, data)
    customers_df = evaluate_measures(star, CUSTOMER_MEASURES, ["customer_id"]).filter(
        F.isnotnull("customer_id")
    )
    enriched_df = customers_df.join(star[DIM_CUSTOMER.name], "customer_id", "left")
    return enriched_df.select("customer_id", "customer_segment", *CUSTOMER_MEASURES)
