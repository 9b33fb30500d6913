"""Streaming business metrics that handle late, duplicate and corrected order lines.

No watermark is used, so corrections are applied regardless of the order's age.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import EXPORT_DATE_FORMAT, DateFormats, week_start
from orderloom.functions.numbers import cents, from_cents, zero_if_null, ratio
from orderloom.functions.rules import is_late, status_bucket
from orderloom.jobs import job
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.prediction import models
from orderloom.prediction.features import ORDER_TIME
from orderloom.schema.export import ORDER_EXPORT
from orderloom.schema.star import DIM_CUSTOMER
from orderloom.sources.warehouse import Output, Warehouse, resolve_output_warehouse
from orderloom.streaming.corrections import LatestRows
from orderloom.streaming.running import FILES_PER_BATCH, ParquetStreamSource
from orderloom.streaming.sinks import RunningTable

REVENUE_AT_RISK = "revenue_at_risk"


def _create_export_source(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> ParquetStreamSource:
    return ParquetStreamSource(
        Warehouse(spark, data_dir), ORDER_EXPORT, files_per_batch
    )


def _read_typed_lines(
    export: ParquetStreamSource,
    *required_cols: str,
    date_formats: DateFormats = EXPORT_DATE_FORMAT
) -> DataFrame:
    return to_typed_lines(export.rows(), date_formats).dropna(
        subset=list(required_cols)
    )


def _process_available_batches(
    export: ParquetStreamSource, latest: LatestRows, totals: RunningTable
) -> DataFrame:
    export.run(latest.stream, totals.target, totals.name, partial(latest.merge, totals))
    return totals.current()


@job
def stream_daily_late_rate(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Incrementally update the late rate per order day and shipping mode. A correction retracts the earlier row."""
    export = _create_export_source(spark, data_dir, files_per_batch)
    target = resolve_output_warehouse(spark, output)
    lines = _read_typed_lines(
        export, "order_item_id", date_formats=date_formats
    ).select(
        "order_item_id",
        "export_row",
        F.to_date("order_date").alias("order_day"),
        "shipping_mode",
        is_late().cast("int").alias("late"),
    )

    def compute_line_count_deltas(changes: DataFrame) -> DataFrame:
        dated_changes = changes.dropna(subset="order_day")
        return dated_changes.withColumns(
            {"order_lines": F.col("sign"), "late_lines": F.col("sign") * F.col("late")}
        )

    latest = LatestRows(
        target,
        "latest_line_outcomes",
        lines,
        ["order_item_id"],
        "export_row",
        compute_line_count_deltas,
    )
    daily_totals = RunningTable(
        target,
        "daily_late_rate",
        latest.weighed(),
        keys=["order_day", "shipping_mode"],
        folds={"order_lines": F.sum("order_lines"), "late_lines": F.sum("late_lines")},
        finish=lambda df: df.filter("order_lines > 0").withColumn(
            "late_rate", ratio("late_lines", "order_lines")
        ),
    )
    return _process_available_batches(export, latest, daily_totals)


@job
def stream_settlement_tracker(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each order's status and value into ``order_settlement`` and return totals per status.

    An order's latest row is also the latest row of one of its lines, so it always appears in the change records.
    """
    export = _create_export_source(spark, data_dir, files_per_batch)
    target = resolve_output_warehouse(spark, output)
    line_key = ["order_id", "order_item_id"]
    lines = _read_typed_lines(export, *line_key).select(
        *line_key,
        "export_row",
        "order_status",
        zero_if_null(cents("sales")).alias("cents")
    )

    def compute_value_deltas(changes: DataFrame) -> DataFrame:
        return changes.withColumn("value_cents", F.col("sign") * F.col("cents"))

    latest = LatestRows(
        target,
        "latest_line_values",
        lines,
        line_key,
        "export_row",
        compute_value_deltas,
    )
    order_totals = RunningTable(
        target,
        "order_settlement",
        latest.weighed(),
        keys=["order_id"],
        folds={
            "export_row": F.max("export_row"),
            "order_status": F.max_by("order_status", "export_row"),
            "value_cents": F.sum("value_cents"),
        },
        grows=True,
    )
    by_status = _process_available_batches(export, latest, order_totals).groupBy(
        "order_status", status_bucket().alias("status_bucket")
    )
    return by_status.agg(
        F.count("*").alias("orders"),
        from_cents(F.sum("value_cents")).alias("order_value"),
    )


def _revenue_by_segment(
    customer_totals: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    joined = customer_totals.filter("lines > 0").join(
        dim_customer.withColumn("known", F.lit(True)), "customer_id", "left"
    )
    segment = F.when(F.col("known"), F.col("customer_segment")).otherwise(
        F.col("exported_segment")
    )
    return joined.groupBy(segment.alias("customer_segment")).agg(
        F.sum("lines").alias("order_lines"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("lines"))).alias(
            "unknown_customer_lines"
        ),
        from_cents(F.sum("sales_cents")).alias("total_sales"),
        from_cents(F.sum("late_cents")).alias("revenue_at_risk"),
    )


@job
def stream_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update revenue on late lines per segment. Unknown customers fall back to their exported segment.

    Totals are aggregated per customer and joined to the customer dimension at the end of every run. This
    avoids join skew from the largest customer and picks up dimension changes even if no new lines have arrived.
    """
    export = _create_export_source(spark, data_dir, files_per_batch)
    target = resolve_output_warehouse(spark, output)
    lines = _read_typed_lines(export, "order_item_id").select(
        "order_item_id",
        "export_row",
        "customer_id",
        F.col("customer_segment").alias("exported_segment"),
        cents("sales").alias("cents"),
        is_late().cast("int").alias("late"),
    )

    def compute_revenue_deltas(changes: DataFrame) -> DataFrame:
        delta_cents = F.col("sign") * F.col("cents")
        return changes.withColumns(
            {
                "lines": F.col("sign"),
                "sales_cents": delta_cents,
                "late_cents": delta_cents * F.col("late"),
            }
        )

    latest = LatestRows(
        target,
        "latest_line_revenue",
        lines,
        ["order_item_id"],
        "export_row",
        compute_revenue_deltas,
    )
    customer_totals = RunningTable(
        target,
        "revenue_by_customer",
        latest.weighed(),
        keys=["customer_id", "exported_segment"],
        folds={name: F.sum(name) for name in ("lines", "sales_cents", "late_cents")},
        grows=True,
    )
    segment_totals = _revenue_by_segment(
        _process_available_batches(export, latest, customer_totals),
        export.source[DIM_CUSTOMER.name],
    )
    return target.write(REVENUE_AT_RISK, segment_totals)


def _compare_with_previous_week(weeks: DataFrame) -> DataFrame:
    prev_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    with_prev_week = weeks.withColumn(
        "prev_week_orders", zero_if_null(F.sum("orders").over(prev_week_window))
    )
    return with_prev_week.withColumn(
        "collapsed", 2 * F.col("orders") < F.col("prev_week_orders")
    )


@job
def stream_capture_watch(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Monitor weekly order volume and arrival delay, flagging weeks with under half the previous week's orders.

    Keeping only the longest delay per order and week also deduplicates orders within each week.
    """
    export = _create_export_source(spark, data_dir, files_per_batch)
    target = resolve_output_warehouse(spark, output)
    order_delays = _read_typed_lines(
        export, "order_id", "order_date", date_formats=date_formats
    ).select(
        "order_id",
        week_start("order_date").alias("week_start"),
        F.datediff("exported_at", "order_date").alias("max_delay_days"),
    )

    def compute_order_count_deltas(changes: DataFrame) -> DataFrame:
        return changes.withColumnRenamed("sign", "orders")

    latest = LatestRows(
        target,
        "longest_delays",
        order_delays,
        ["order_id", "week_start"],
        "max_delay_days",
        compute_order_count_deltas,
    )
    weekly_totals = RunningTable(
        target,
        "capture_watch",
        latest.weighed(),
        keys=["week_start"],
        folds={
            "orders": F.sum("orders"),
            "max_delay_days": F.max("max_delay_days").cast("int"),
        },
        finish=_compare_with_previous_week,
    )
    return _process_available_batches(export, latest, weekly_totals)


@job
def stream_late_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    threshold: float = models.DECISION_THRESHOLD,
) -> DataFrame:
    """Score incoming lines with the saved model and maintain one late-risk alert record per order.

    If the output warehouse has no model yet, one is fitted on the star schema and saved to the output first.
    """
    export = _create_export_source(spark, data_dir, files_per_batch)
    target = resolve_output_warehouse(spark, output)
    model = models.kept_model(export.source, target)
    lines = _read_typed_lines(export, "order_id")
    scores = models.scored(
        model, lines.select("order_id", "exported_at", *ORDER_TIME.columns)
    ).select(
        "order_id",
        F.lit(1).alias("scored_rows"),
        F.col("exported_at").alias("first_exported_at"),
        F.col("late_probability").alias("max_late_probability"),
    )
    alerts = RunningTable(
        target,
        "late_risk_alerts",
        scores,
        keys=["order_id"],
        folds={
            "scored_rows": F.sum("scored_rows"),
            "first_exported_at": F.min("first_exported_at"),
            "max_late_probability": F.max("max_late_probability"),
        },
        finish=lambda df: df.withColumn(
            "alert", F.col("max_late_probability") >= threshold
        ),
        grows=True,
    )
    export.run(scores, target, alerts.name, alerts.merge)
    return alerts.current()
