"""Global ranks and running totals, computed without moving the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.folders import staged


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_column: str
) -> DataFrame:
    """Add a 1-based ``rank``, an inclusive ``running_total`` and the ``grand_total`` to each row.

    Rows are range-partitioned by the sort order. Each partition is ranked independently and offset by the
    counts and totals of the preceding ones. Range boundaries are sampled, so the partitioned data is
    staged to keep them stable. The ordering must have no ties, and the amount column no nulls.
    """
    partitioned_df = staged(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    range_stats_df = partitioned_df.groupBy("range_no").agg(
        F.count("*").alias("range_rows"), F.sum(amount_column).alias("range_total")
    )
    offset_window = Window.orderBy("range_no")
    offsets_df = range_stats_df.select(
        "range_no",
        (F.sum("range_rows").over(offset_window) - F.col("range_rows")).alias(
            "rows_before"
        ),
        (F.sum("range_total").over(offset_window) - F.col("range_total")).alias(
            "total_before"
        ),
        F.sum("range_total").over(Window.partitionBy()).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, "range_no").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("total_before") + F.sum(amount_column).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
