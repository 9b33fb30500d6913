"""Six named reporting views that give dashboards and SQL users a stable interface.

The views are defined in SQL rather than as DataFrames because Spark re-resolves a view's SQL on every query.
This lets them reflect later changes to the underlying tables and be persisted in a metastore.
"""

from collections.abc import Iterable, Mapping
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.labels import row_label
from orderloom.functions.numbers import as_double, zero_if_null
from orderloom.functions.rounding import (
    percent_of_rows,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    summed_cents,
    whole_units,
)
from orderloom.functions.rules import (
    DISCOUNT_BAND_SQL,
    GAP_DAYS_SQL,
    IS_FRAUD_SQL,
    IS_LATE_SQL,
    IS_LOSS_SQL,
    STATUS_BUCKET_SQL,
)
from orderloom.jobs import job
from orderloom.operators.frames import union_all
from orderloom.plans.reports.windows import OptionalWindow, apply_date_window
from orderloom.sources.warehouse import Warehouse, resolve_input_tables

DELIVERY_BY_SHIPPING_MODE = f"""
    SELECT shipping_mode,
           count(*) AS order_lines,
           {rounded_mean("days_shipping_scheduled", 2)} AS avg_promised_days,
           {rounded_mean("days_shipping_real", 2)} AS avg_actual_days,
           {rounded_mean(GAP_DAYS_SQL, 2)} AS avg_delivery_gap_days,
           {percent_of_rows(IS_LATE_SQL)} AS late_rate_pct
    FROM $fact_order_items
    GROUP BY ALL
"""

MONTHLY_DELIVERY_TREND = f"""
    WITH per_order AS (
        SELECT order_id, count(*) AS lines, count_if({IS_LATE_SQL}) AS late_lines, {summed_cents("sales")} AS cents
        FROM $fact_order_items
        GROUP BY ALL
    )
    SELECT int(year) AS year,
           int(month) AS month,
           sum(lines) AS order_lines,
           {rounded_percent("sum(late_lines)", "sum(lines)")} AS late_rate_pct,
           {whole_units("sum(cents)")} AS sales
    FROM per_order
    JOIN $dim_order USING (order_id)
    JOIN $dim_date ON date_key = order_date_key
    GROUP BY ALL
"""

# Count distinct orders with bitmaps (64 consecutive ids per word) to reduce the shuffle size.
CATEGORY_PERFORMANCE = f"""
    WITH per_word AS (
        SELECT category_name,
               count(*) AS lines,
               count_if({IS_LATE_SQL}) AS late_lines,
               {summed_cents("sales")} AS sales_cents,
               {summed_cents("order_item_profit")} AS profit_cents,
               bit_count(bit_or(shiftleft(1L, int(order_id & 63)))) AS orders
        FROM $fact_order_items
        JOIN $dim_category USING (category_id)
        GROUP BY category_name, shiftright(order_id, 6)
    )
    SELECT category_name,
           {whole_units("sum(sales_cents)")} AS sales,
           {whole_units("sum(profit_cents)")} AS profit,
           {rounded_percent("sum(profit_cents)", "sum(sales_cents)")} AS net_margin_pct,
           {rounded_ratio("sum(sales_cents)", "100 * sum(orders)", 0)} AS avg_order_value,
           {rounded_percent("sum(late_lines)", "sum(lines)")} AS late_rate_pct
    FROM per_word
    GROUP BY category_name
"""

ORDER_SETTLEMENT = f"""
    WITH per_order AS (SELECT order_id, {summed_cents("sales")} AS cents FROM $fact_order_items GROUP BY ALL)
    SELECT order_status,
           {STATUS_BUCKET_SQL} AS status_bucket,
           count(*) AS orders,
           {whole_units("sum(cents)")} AS order_value
    FROM per_order
    JOIN $dim_order USING (order_id)
    GROUP BY order_status
"""

PAYMENT_FRAUD = f"""
    WITH payments AS (SELECT DISTINCT order_id, payment_type FROM $fact_order_items)
    SELECT payment_type,
           count(*) AS orders,
           count_if({IS_FRAUD_SQL}) AS fraud_orders,
           {percent_of_rows(IS_FRAUD_SQL, 2)} AS fraud_rate_pct
    FROM payments
    JOIN $dim_order USING (order_id)
    GROUP BY ALL
"""

DISCOUNT_IMPACT = f"""
    SELECT {DISCOUNT_BAND_SQL} AS discount_band,
           count(*) AS order_lines,
           {rounded_ratio(summed_cents("order_item_profit"), "100 * count(order_item_profit)", 2)}
               AS avg_profit_per_line,
           {percent_of_rows(IS_LOSS_SQL)} AS pct_lines_at_loss
    FROM $fact_order_items
    GROUP BY ALL
"""


class ViewDefinition(Template):
    """A view's SQL template (with ``$name`` table placeholders), key columns and control total column."""

    def __init__(self, query: str, keys: list[str], control_column: str):
        super().__init__(query)
        self.keys = keys
        self.control_column = control_column


VIEWS = {
    "v_delivery_by_shipping_mode": ViewDefinition(
        DELIVERY_BY_SHIPPING_MODE, ["shipping_mode"], "order_lines"
    ),
    "v_monthly_delivery_trend": ViewDefinition(
        MONTHLY_DELIVERY_TREND, ["year", "month"], "order_lines"
    ),
    "v_category_performance": ViewDefinition(
        CATEGORY_PERFORMANCE, ["category_name"], "sales"
    ),
    "v_order_settlement": ViewDefinition(
        ORDER_SETTLEMENT, ["order_status"], "order_value"
    ),
    "v_payment_fraud": ViewDefinition(PAYMENT_FRAUD, ["payment_type"], "orders"),
    "v_discount_impact": ViewDefinition(
        DISCOUNT_IMPACT, ["discount_band"], "order_lines"
    ),
}


def publish_views(warehouse: Warehouse, names: Iterable[str] = VIEWS) -> dict[str, str]:
    """Create or replace views in a warehouse, and return a mapping from view name to SQL identifier."""
    views = {name: VIEWS[name] for name in names}
    table_names = sorted(
        {table for view in views.values() for table in view.get_identifiers()}
    )
    sql_names = dict(
        zip(
            table_names,
            run_concurrently(warehouse.spark, warehouse.expose, table_names),
        )
    )

    def publish(name: str) -> tuple[str, str]:
        return name, warehouse.create_view(name, views[name].substitute(sql_names))

    return dict(run_concurrently(warehouse.spark, publish, views))


def get_view_metrics(
    spark: SparkSession, published_views: Mapping[str, str]
) -> DataFrame:
    """Unpivot the published views to one row per ``view_name``, row ``label`` and numeric ``metric``."""

    def unpivot_view(name: str) -> DataFrame:
        view_df = spark.table(published_views[name])
        keys = VIEWS[name].keys
        metric_columns = [
            column
            for column, sql_type in view_df.dtypes
            if column not in keys and sql_type != "string"
        ]
        labelled_df = view_df.withColumns(
            {"view_name": F.lit(name), "label": row_label(keys)}
        )
        return labelled_df.unpivot(
            ["view_name", "label"], metric_columns, "metric", "metric_value"
        )

    return union_all(run_concurrently(spark, unpivot_view, published_views))


def _publish_and_read_view(
    spark: SparkSession, data: Warehouse | str, name: str
) -> DataFrame:
    return spark.table(publish_views(resolve_input_tables(spark, data), [name])[name])


@job
def publish_reporting_views(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    window: OptionalWindow = None,
) -> DataFrame:
    """Publish all six views, then query each for its row count, column count and control total.

    The views are session-scoped unless a metastore ``database`` is given to persist them in. If a
    ``window`` is given, their names get an ``_in_window`` suffix.
    """
    published_views = publish_views(
        apply_date_window(Warehouse(spark, data_dir, database), window)
    )

    def summarise_view(name: str) -> DataFrame:
        view_df = spark.table(published_views[name])
        return view_df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.lit(len(view_df.columns)).alias("column_count"),
            as_double(zero_if_null(F.sum(VIEWS[name].control_column))).alias(
                "control_total"
            ),
        )

    return union_all(run_concurrently(spark, summarise_view, published_views))


@job
def view_delivery_by_shipping_mode(
    spark: SparkSession, data: Warehouse | str
) -> DataFrame:
    """Publish and read the view of late rate and the gap between promised and actual days per shipping mode."""
    return _publish_and_read_view(spark, data, "v_delivery_by_shipping_mode")


@job
def view_monthly_delivery_trend(
    spark: SparkSession, data: Warehouse | str
) -> DataFrame:
    """Publish and read the view of line count, late rate and sales per order month."""
    return _publish_and_read_view(spark, data, "v_monthly_delivery_trend")


@job
def view_category_performance(spark: SparkSession, data: Warehouse | str) -> DataFrame:
    """Publish and read the view of sales, profit, margin, average order value and late rate per category name."""
    return _publish_and_read_view(spark, data, "v_category_performance")


@job
def view_order_settlement(spark: SparkSession, data: Warehouse | str) -> DataFrame:
    """Publish and read the view of order count and value per status, bucketed as settled, stuck or lost."""
    return _publish_and_read_view(spark, data, "v_order_settlement")


@job
def view_payment_fraud(spark: SparkSession, data: Warehouse | str) -> DataFrame:
    """Publish and read the view of the share of orders flagged as suspected fraud per payment type."""
    return _publish_and_read_view(spark, data, "v_payment_fraud")


@job
def view_discount_impact(spark: SparkSession, data: Warehouse | str) -> DataFrame:
    """Publish and read the view of average profit per line and the share of loss-making lines per discount band."""
    return _publish_and_read_view(spark, data, "v_discount_impact")
