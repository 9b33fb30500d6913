"""Partition the fact table by order year so that individual years can be read and reloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import expect_equal
from orderloom.functions.numbers import cents, from_cents
from orderloom.jobs import job
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.keys import count_distinct_ids
from orderloom.schema.star import DIM_DATE, FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

FACT_BY_YEAR = "fact_by_year"


def with_order_year(star: TableSource) -> DataFrame:
    """Return the fact table with ``order_year``, which is null if the order date is not in the date dimension."""
    dim_date = broadcast_if_small(star[DIM_DATE.name])
    joined = star[FACT.name].join(
        dim_date, F.col("order_date_key") == F.col("date_key"), "left"
    )
    return joined.select(*FACT.columns, F.col("year").cast("int").alias("order_year"))


def get_lines_for_year(star: TableSource, year: int | None) -> DataFrame:
    """Return the lines for one ``order_year``. Its date key range is pushed down to the scan to skip other row groups."""
    lines = with_order_year(star).filter(F.col("order_year").eqNullSafe(year))
    if year is None:
        return lines
    key_range = (
        star[DIM_DATE.name]
        .filter(F.col("year") == year)
        .agg(F.min("date_key"), F.max("date_key"))
        .first()
    )
    return lines.filter(F.col("order_date_key").between(*key_range))


def write_year_partitions(star: TableSource, target: Warehouse) -> None:
    """Overwrite all year partitions from the source fact table."""
    target.write_partitions(FACT_BY_YEAR, with_order_year(star), "order_year")


def overwrite_year_partition(
    star: TableSource, target: Warehouse, year: int | None
) -> None:
    """Overwrite one year's partition from the source fact table, clearing it if the year has no rows."""
    target.write_partitions(
        FACT_BY_YEAR,
        get_lines_for_year(star, year),
        "order_year",
        keep_others=True,
        cleared=[year],
    )


def read_fact_by_year(target: Warehouse) -> DataFrame:
    """Read the partitioned fact table. Filtering on ``order_year`` enables partition pruning."""
    return target.read_partitions(FACT_BY_YEAR, f"{FACT.ddl}, order_year int")


@job
def store_fact_by_year(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the fact table partitioned by order year, reload the latest year, and return totals per partition."""
    star = resolve_input_tables(spark, data)
    target = resolve_output_warehouse(spark, output)
    write_year_partitions(star, target)
    (latest_year,) = read_fact_by_year(target).agg(F.max("order_year")).first()
    overwrite_year_partition(star, target, latest_year)

    partitioned_fact = read_fact_by_year(target)
    expect_equal("stored fact rows", partitioned_fact.count(), star[FACT.name].count())
    yearly_totals = count_distinct_ids(
        partitioned_fact,
        ["order_year"],
        FACT.key,
        order_lines=F.count("*"),
        sales_cents=F.sum(cents("sales")),
        profit_cents=F.sum(cents("order_item_profit")),
    )
    return yearly_totals.select(
        "order_year",
        "order_lines",
        F.col("distinct_ids").alias("line_ids"),
        from_cents("sales_cents").alias("total_sales"),
        from_cents("profit_cents").alias("total_profit"),
    )
