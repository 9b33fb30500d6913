"""Order settlement reports: totals by status, fraud exposure, ageing of unsettled orders and time in status."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.labels import isin_strings
from orderloom.functions.numbers import cents, from_cents, mean, zero_if_null, ratio
from orderloom.functions.rules import (
    ORDER_STATUSES,
    PAYMENT_REVIEW,
    SETTLED_STATUSES,
    is_fraud,
    is_unsettled,
    status_bucket,
)
from orderloom.jobs import job
from orderloom.operators.frames import sums
from orderloom.operators.subtotals import LEVEL_COLUMN, compute_subtotals
from orderloom.plans.reports.orders import aggregate_by_order
from orderloom.schema.export import ORDER_EXPORT
from orderloom.schema.star import DIM_ORDER, FACT
from orderloom.sources.warehouse import Input, TableSource, resolve_input_tables

DEFAULT_AS_OF = date(2018, 1, 31)
MICROSECONDS_PER_HOUR = 3_600_000_000

# Inclusive upper bound of each ageing band, in days. Older orders fall into OLDEST_BAND.
AGE_BANDS = {"0-30 days": 30, "31-90 days": 90, "91-365 days": 365}
OLDEST_BAND = "over 365 days"


@job
def settlement_totals(spark: SparkSession, data: Input) -> DataFrame:
    """Compute order count and value by status, by bucket (settled, stuck or lost) and in total."""
    group_keys = ["status_bucket", "order_status"]
    levels = {"status": group_keys, "bucket": ["status_bucket"], "total": []}
    orders = aggregate_by_order(resolve_input_tables(spark, data)).withColumns(
        {"status_bucket": status_bucket(), "orders": F.lit(1)}
    )
    subtotals = compute_subtotals(
        orders, group_keys, levels, ["orders", "sales_cents"]
    ).fillna(0)

    def compute_sales_share(*partition_columns: str) -> Column:
        return ratio(
            "sales_cents",
            F.sum("sales_cents").over(
                Window.partitionBy(LEVEL_COLUMN, *partition_columns)
            ),
        )

    return subtotals.select(
        LEVEL_COLUMN,
        *group_keys,
        "orders",
        from_cents("sales_cents").alias("order_value"),
        compute_sales_share().alias("share_of_total"),
        F.when(
            F.col(LEVEL_COLUMN) == "status", compute_sales_share("status_bucket")
        ).alias("share_of_bucket"),
    )


@job
def payment_status_crosstab(spark: SparkSession, data: Input) -> DataFrame:
    """Count orders by payment type and status, to check whether fraud flags are concentrated in one payment type."""
    tables = resolve_input_tables(spark, data)
    payments = (
        tables[FACT.name]
        .select("order_id", "payment_type")
        .distinct()
        .join(tables[DIM_ORDER.name], "order_id")
    )
    return payments.groupBy("payment_type").agg(
        *(
            F.count_if(F.col("order_status") == status).alias(status.lower())
            for status in ORDER_STATUSES
        ),
        F.count_if(~isin_strings("order_status", ORDER_STATUSES)).alias("other_status"),
        F.count("*").alias("all_orders"),
    )


@job
def fraud_rule_exposure(spark: SparkSession, data: Input) -> DataFrame:
    """Compute the revenue on hold due to fraud flags and payment reviews for each payment type.

    If one payment type has all the flags, that suggests an automated rule rather than actual fraud.
    """
    tables = resolve_input_tables(spark, data)
    payments = (
        tables[FACT.name]
        .groupBy("order_id", "payment_type")
        .agg(F.sum(cents("sales")).alias("cents"))
    )
    grouped_payments = payments.join(tables[DIM_ORDER.name], "order_id").groupBy(
        "payment_type"
    )
    flagged_cents = zero_if_null(F.sum(F.when(is_fraud(), F.col("cents"))))
    review_cents = zero_if_null(
        F.sum(F.when(F.col("order_status") == PAYMENT_REVIEW, F.col("cents")))
    )
    exposure = grouped_payments.agg(
        F.count_if(is_fraud()).alias("flagged_orders"),
        from_cents(flagged_cents).alias("flagged_value"),
        from_cents(review_cents).alias("value_in_review"),
        ratio(flagged_cents + review_cents, F.sum("cents")).alias(
            "held_share_of_sales"
        ),
    )
    total_flagged_orders = F.sum("flagged_orders").over(Window.partitionBy())
    return exposure.withColumn(
        "share_of_all_flags", ratio("flagged_orders", total_flagged_orders)
    )


def aggregate_unsettled_by_age(tables: TableSource, as_of: date | str) -> DataFrame:
    """Return ``orders`` and ``sales_cents`` per unsettled status and ``age`` in days as of the given date."""
    unsettled_orders = aggregate_by_order(tables).filter(is_unsettled())
    orders_with_age = unsettled_orders.withColumn(
        "age", F.datediff(F.lit(as_of), "order_date")
    ).filter("age >= 0")
    return orders_with_age.groupBy("order_status", "age").agg(
        F.count("*").alias("orders"), *sums(["sales_cents"])
    )


@job
def unsettled_order_ageing(
    spark: SparkSession, data: Input, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute order age statistics and total order value for each unsettled status.

    The percentiles are exact. They are derived from cumulative order counts by age in days, which avoids
    sorting all orders of a status in a single partition.
    """
    status_window = Window.partitionBy("order_status")
    totals_by_age = aggregate_unsettled_by_age(
        resolve_input_tables(spark, data), as_of
    ).withColumns(
        {
            "up_to_age": F.sum("orders").over(status_window.orderBy("age")),
            "in_status": F.sum("orders").over(status_window),
        }
    )

    def compute_age_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("up_to_age") >= percent * F.col("in_status"), F.col("age")
            )
        )

    weighted_age = F.col("age") * F.col("sales_cents").cast("decimal(19,0)")
    return totals_by_age.groupBy("order_status").agg(
        F.sum("orders").alias("orders"),
        from_cents(F.sum("sales_cents")).alias("order_value"),
        compute_age_percentile(50).alias("median_age_days"),
        compute_age_percentile(90).alias("p90_age_days"),
        F.max("age").alias("max_age_days"),
        ratio(F.sum(weighted_age), F.sum("sales_cents")).alias(
            "value_weighted_age_days"
        ),
    )


@job
def unsettled_value_by_age_band(
    spark: SparkSession, data: Input, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute order count and value per unsettled status and ageing band, to prioritise follow-up."""
    band_cases = [
        F.when(F.col("age") <= max_age, band) for band, max_age in AGE_BANDS.items()
    ]
    totals_by_age = aggregate_unsettled_by_age(resolve_input_tables(spark, data), as_of)
    return totals_by_age.groupBy(
        "order_status", F.coalesce(*band_cases, F.lit(OLDEST_BAND)).alias("age_band")
    ).agg(
        F.sum("orders").alias("orders"),
        from_cents(F.sum("sales_cents")).alias("order_value"),
    )


@job
def status_dwell_times(spark: SparkSession, data: Input) -> DataFrame:
    """Use re-exported orders to measure the time spent in each status and how often the next status is settled.

    Rows are first deduplicated to one status per order and extract, so each order's window partition has
    at most one row per extract, regardless of its line count.
    """
    export = resolve_input_tables(spark, data)[ORDER_EXPORT].dropna(
        subset=["order_id", "order_status"]
    )
    snapshots = export.groupBy("order_id", "exported_at").agg(
        F.max_by("order_status", "export_row").alias("status")
    )
    order_window = Window.partitionBy("order_id").orderBy("exported_at")
    status_changes = snapshots.withColumn(
        "changed", ~F.equal_null("status", F.lag("status").over(order_window))
    ).filter("changed")
    status_intervals = status_changes.select(
        F.col("status").alias("order_status"),
        F.lead("status").over(order_window).alias("next_status"),
        F.timestamp_diff(
            "MICROSECOND", "exported_at", F.lead("exported_at").over(order_window)
        ).alias("length"),
    )
    return status_intervals.groupBy("order_status").agg(
        F.count("*").alias("stays"),
        F.count("next_status").alias("ended_stays"),
        F.count_if(isin_strings("next_status", SETTLED_STATUSES)).alias("settled_next"),
        (mean(F.col("length").cast("decimal(19,0)")) / MICROSECONDS_PER_HOUR).alias(
            "avg_hours"
        ),
        (F.max("length") / MICROSECONDS_PER_HOUR).alias("max_hours"),
    )
