"""The business review: six questions on delivery and profit, answered in seven rounded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.labels import row_label
from orderloom.functions.numbers import cents
from orderloom.functions.rounding import (
    percent_of_rows,
    rounded_mean,
    rounded_percent,
    whole_units,
)
from orderloom.functions.rules import IS_LATE_SQL, is_late, is_loss, is_over_promise
from orderloom.jobs import Job, job
from orderloom.operators.frames import alias_columns, sums, union_all
from orderloom.plans.reports.orders import (
    line_aggregates,
    previous_month_value,
    aggregate_by_month,
)
from orderloom.plans.reports.views import view_discount_impact
from orderloom.plans.reports.windows import OptionalWindow, apply_date_window
from orderloom.schema.star import DIM_CUSTOMER, FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)


@job
def delivery_signals_overall(spark: SparkSession, data: Input) -> DataFrame:
    """Measure overall lateness three ways, so that no single column has to be trusted."""
    lines = resolve_input_tables(spark, data)[FACT.name].withColumn(
        "over_promise", is_over_promise()
    )
    return lines.agg(
        F.expr(
            rounded_percent("sum(late_delivery_risk)", "count(late_delivery_risk)")
        ).alias("risk_flag_pct"),
        F.expr(percent_of_rows(IS_LATE_SQL)).alias("status_late_pct"),
        F.expr(percent_of_rows("over_promise")).alias("actual_over_promise_pct"),
    )


@job
def lateness_by_shipping_mode(spark: SparkSession, data: Input) -> DataFrame:
    """Rank shipping modes by late rate, beside the days they promise and the days they take."""
    lines = resolve_input_tables(spark, data)[FACT.name]
    modes = lines.groupBy("shipping_mode").agg(
        F.count("*").alias("lines"),
        F.expr(rounded_mean("days_shipping_scheduled", 1)).alias("promised_days"),
        F.expr(rounded_mean("days_shipping_real", 1)).alias("actual_days"),
        F.expr(percent_of_rows(IS_LATE_SQL)).alias("late_pct"),
    )
    return modes.orderBy(F.desc("late_pct"))


@job
def monthly_late_rate_change(spark: SparkSession, data: Input) -> DataFrame:
    """Show each order month's late rate, the previous month's and the change in points.

    The change is taken between the exact rates, over their common denominator, and rounded last. That
    denominator is the product of two line counts, which may not fit a bigint.
    """
    previous = {
        f"prev_{count}": previous_month_value(count).cast("decimal(17,0)")
        for count in ("lines", "late_lines")
    }
    months = aggregate_by_month(resolve_input_tables(spark, data)).withColumns(previous)
    change = rounded_percent(
        "late_lines * prev_lines - prev_late_lines * lines", "lines * prev_lines"
    )
    return months.select(
        "year",
        "month",
        F.expr(rounded_percent("late_lines", "lines")).alias("late_pct"),
        F.expr(rounded_percent("prev_late_lines", "prev_lines")).alias(
            "prev_month_late_pct"
        ),
        F.expr(change).alias("change_pts"),
    ).orderBy("year", "month")


@job
def segment_late_exposure(spark: SparkSession, data: Input) -> DataFrame:
    """Show how much of each customer segment's revenue sits on late deliveries.

    Lines are reduced to customers before the join, so the largest customer joins as one row.
    """
    star = resolve_input_tables(spark, data)
    totals = line_aggregates() | {
        "late_cents": F.sum(F.when(is_late(), cents("sales")).otherwise(0))
    }
    customers = star[FACT.name].groupBy("customer_id").agg(*alias_columns(totals))
    segments = (
        customers.join(star[DIM_CUSTOMER.name], "customer_id")
        .groupBy("customer_segment")
        .agg(*sums(totals))
    )
    return segments.select(
        "customer_segment",
        F.expr(whole_units("sales_cents")).alias("total_sales"),
        F.expr(whole_units("late_cents")).alias("sales_on_late_orders"),
        F.expr(rounded_percent("late_lines", "lines")).alias("late_pct"),
    ).orderBy(F.desc_nulls_first("total_sales"))


@job
def profit_headline(spark: SparkSession, data: Input) -> DataFrame:
    """Give total sales, total profit, net margin and the share of lines that lose money."""
    lines = resolve_input_tables(spark, data)[FACT.name]
    return lines.agg(
        *alias_columns(line_aggregates()), F.count_if(is_loss()).alias("losing_lines")
    ).select(
        F.expr(whole_units("sales_cents")).alias("total_sales"),
        F.expr(whole_units("profit_cents")).alias("total_profit"),
        F.expr(rounded_percent("profit_cents", "sales_cents")).alias("net_margin_pct"),
        F.expr(rounded_percent("losing_lines", "lines")).alias("pct_lines_at_loss"),
    )


@job
def loss_making_product_count(spark: SparkSession, data: Input) -> DataFrame:
    """Count the products that lose money overall, against all products sold."""
    products = (
        resolve_input_tables(spark, data)[FACT.name]
        .groupBy("product_card_id")
        .agg(*alias_columns(line_aggregates()))
    )
    return products.agg(
        F.count_if(F.col("profit_cents") < 0).alias("loss_making_products"),
        F.count("*").alias("total_products"),
    )


# The reports of the review, with their key columns.
REVIEW_REPORTS = {
    delivery_signals_overall: [],
    lateness_by_shipping_mode: ["shipping_mode"],
    monthly_late_rate_change: ["year", "month"],
    segment_late_exposure: ["customer_segment"],
    profit_headline: [],
    loss_making_product_count: [],
    view_discount_impact: ["discount_band"],
}


@job
def run_business_review(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    window: OptionalWindow = None,
) -> DataFrame:
    """Run all seven reports of the review, save each as its own table, and show them in long form."""
    star = apply_date_window(Warehouse(spark, data_dir), window)
    target = resolve_output_warehouse(spark, output)

    def save(report: Job) -> DataFrame:
        saved = target.write(report.__name__, report(spark, star))
        metrics = [
            column for column in saved.columns if column not in REVIEW_REPORTS[report]
        ]
        labelled = saved.withColumns(
            {
                "report": F.lit(report.__name__),
                "label": row_label(REVIEW_REPORTS[report]),
            }
        )
        return labelled.unpivot(["report", "label"], metrics, "metric", "metric_value")

    return union_all(run_concurrently(spark, save, REVIEW_REPORTS))
