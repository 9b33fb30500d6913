"""Delivery performance reports: actual versus promised shipping days, and achievable delivery targets.

All window functions run over pre-aggregated counts, such as per shipping mode and day, never over order lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.labels import map_column_values
from orderloom.functions.numbers import ratio
from orderloom.functions.rules import gap_days, is_canceled, is_late, is_over_promise
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns
from orderloom.operators.subtotals import (
    flag_total_row,
    compute_subtotals,
    levels_with_total,
)
from orderloom.plans.reports.orders import get_lines_with_order_day
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Input, resolve_input_tables

PROPOSED_SCHEDULED_DAYS = {"First Class": 2, "Second Class": 4}


def _line_share() -> Column:
    return F.col("order_lines") / F.sum("order_lines").over(Window.partitionBy())


@job
def late_signal_agreement(spark: SparkSession, data: Input) -> DataFrame:
    """Compare three lateness indicators: the risk flag, the delivery status and actual versus promised days."""
    lines = resolve_input_tables(spark, data)[FACT.name]
    signals = {
        "flag_late": F.col("late_delivery_risk").eqNullSafe(1),
        "status_late": is_late(),
        "days_late": is_over_promise(),
    }
    combinations = lines.groupBy(*alias_columns(signals)).agg(
        F.count("*").alias("order_lines"),
        F.count_if(is_canceled()).alias("canceled_lines"),
    )
    return combinations.select(
        *signals,
        "order_lines",
        _line_share().alias("line_share"),
        "canceled_lines",
        (F.least(*signals) == F.greatest(*signals)).alias("signals_agree"),
    )


@job
def delivery_gap_histogram(spark: SparkSession, data: Input) -> DataFrame:
    """Count order lines by the difference between actual and promised shipping days."""
    lines = resolve_input_tables(spark, data)[FACT.name]
    gap_counts = lines.groupBy(gap_days().alias("gap_days")).agg(
        F.count("*").alias("order_lines")
    )
    return gap_counts.withColumn("line_share", _line_share())


@job
def promise_reset_what_if(
    spark: SparkSession,
    data: Input,
    promises: Mapping[str, int] = PROPOSED_SCHEDULED_DAYS,
) -> DataFrame:
    """Recompute late rates with new promised days for the given shipping modes. Cancelled lines are never late."""
    new_promised_days = F.coalesce(
        map_column_values("shipping_mode", promises), "days_shipping_scheduled"
    )
    lines = resolve_input_tables(spark, data)[FACT.name].withColumn(
        "days_shipping_scheduled", new_promised_days
    )
    counts = {
        "order_lines": F.lit(1),
        "late_now": is_late().cast("int"),
        "late_after": (is_over_promise() & ~is_canceled()).cast("int"),
    }
    group_keys = ["shipping_mode"]
    mode_totals = compute_subtotals(
        lines.withColumns(counts),
        group_keys,
        levels_with_total(group_keys),
        list(counts),
    ).fillna(0)
    return flag_total_row(mode_totals).withColumns(
        {
            "late_rate_now": ratio("late_now", "order_lines"),
            "late_rate_after": ratio("late_after", "order_lines"),
        }
    )


@job
def promise_attainment_curve(spark: SparkSession, data: Input) -> DataFrame:
    """Compute the cumulative share of shipped lines by actual shipping days for each shipping mode."""
    shipped_lines = resolve_input_tables(spark, data)[FACT.name].filter(
        F.isnotnull("days_shipping_real") & ~is_canceled()
    )
    promise_days = F.col("days_shipping_real").cast("int").alias("promise_days")
    line_counts = shipped_lines.groupBy("shipping_mode", promise_days).agg(
        F.count("*").alias("order_lines")
    )
    mode_window = Window.partitionBy("shipping_mode")
    cumulative_lines = F.sum("order_lines").over(mode_window.orderBy("promise_days"))
    return line_counts.withColumns(
        {
            "lines_within": cumulative_lines,
            "attained_share": cumulative_lines / F.sum("order_lines").over(mode_window),
        }
    )


@job
def shortest_reliable_promises(
    spark: SparkSession, data: Input, on_time_share: float = 0.9
) -> DataFrame:
    """Find the minimum promised days that meet the target on-time rate for each shipping mode."""
    qualifying_promises = promise_attainment_curve(spark, data).filter(
        F.col("attained_share") >= on_time_share
    )
    return qualifying_promises.groupBy("shipping_mode").agg(
        F.max("lines_within").alias("shipped_lines"),
        F.min("promise_days").alias("promise_days"),
        F.min("attained_share").alias("attained_share"),
    )


@job
def rolling_on_time_rate(spark: SparkSession, data: Input) -> DataFrame:
    """Compute each shipping mode's on-time rate over the trailing 30 calendar days."""
    lines = get_lines_with_order_day(resolve_input_tables(spark, data))
    daily_counts = lines.groupBy("shipping_mode", "order_day").agg(
        F.count("*").alias("order_lines"), F.count_if(is_late()).alias("late_lines")
    )
    rolling_window = (
        Window.partitionBy("shipping_mode")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(-29, 0)
    )
    rolling_counts = daily_counts.select(
        "shipping_mode",
        "order_day",
        "order_lines",
        F.sum("order_lines").over(rolling_window).alias("lines_30d"),
        F.sum("late_lines").over(rolling_window).alias("late_30d"),
    )
    return rolling_counts.withColumn(
        "on_time_rate_30d", 1 - ratio("late_30d", "lines_30d")
    )
