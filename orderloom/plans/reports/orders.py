"""Helpers that aggregate the fact table to order grain before joining the order dimension.

The order dimension grows with the fact table and cannot be broadcast. Pre-aggregating shuffles one row per
order instead of one per line, avoids skew from very large orders, and lets the join reuse the partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import cents
from orderloom.functions.rules import is_late
from orderloom.operators.frames import alias_columns, sums
from orderloom.operators.joins import broadcast_if_small
from orderloom.schema.star import DIM_DATE, DIM_ORDER, FACT
from orderloom.sources.warehouse import TableSource


def line_aggregates() -> dict[str, Column]:
    """Return additive aggregates over order lines. Spark prunes unused aggregates and their input columns."""
    return {
        "lines": F.count("*"),
        "late_lines": F.count_if(is_late()),
        "sales_cents": F.sum(cents("sales")),
        "profit_cents": F.sum(cents("order_item_profit")),
    }


def aggregate_by_order(tables: TableSource, how: str = "inner") -> DataFrame:
    """Aggregate lines by order and join the order dimension; ``how="left"`` keeps unmatched orders."""
    order_totals = (
        tables[FACT.name].groupBy("order_id").agg(*alias_columns(line_aggregates()))
    )
    return order_totals.join(tables[DIM_ORDER.name], "order_id", how)


def aggregate_by_order_with_dates(tables: TableSource, how: str = "inner") -> DataFrame:
    """Join order totals to the date dimension on the order's date key, not the line-level date keys."""
    dim_date = broadcast_if_small(tables[DIM_DATE.name])
    return aggregate_by_order(tables, how).join(
        dim_date, F.col("order_date_key") == F.col("date_key"), how
    )


def aggregate_by_month(tables: TableSource) -> DataFrame:
    """Return ``orders`` and line totals per order month. The result is small enough for an unpartitioned window."""
    month_keys = [F.col(part).cast("int").alias(part) for part in ("year", "month")]
    return (
        aggregate_by_order_with_dates(tables)
        .groupBy(*month_keys)
        .agg(F.count("*").alias("orders"), *sums(line_aggregates()))
    )


def previous_month_value(column: str) -> Column:
    """Return the column's value from the previous row of the monthly totals, skipping any missing months."""
    return F.lag(column).over(Window.orderBy("year", "month"))


def get_lines_with_order_day(tables: TableSource) -> DataFrame:
    """Add ``order_day`` by joining the date dimension on each line's date key, dropping unmatched lines."""
    order_dates = (
        tables[DIM_DATE.name]
        .select("date_key", "full_date")
        .toDF("order_date_key", "order_day")
    )
    return tables[FACT.name].join(broadcast_if_small(order_dates), "order_date_key")
