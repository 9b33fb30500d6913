"""Build the fact and dimension tables from the flat export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    EXPORT_DATE_FORMAT,
    DateFormats,
    calendar_attributes,
)
from orderloom.jobs import job
from orderloom.operators.frames import union_all
from orderloom.operators.keys import first_per_key
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.schema.export import DATE_COLUMNS, ORDER_EXPORT
from orderloom.schema.star import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_ORDER,
    DIM_PRODUCT,
    FACT,
    Table,
)
from orderloom.sources.warehouse import (
    Input,
    Output,
    resolve_input_tables,
    resolve_output_warehouse,
)

LOOKUP_DIMENSIONS = (DIM_CATEGORY, DIM_DEPARTMENT)


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order and shipping dates. Gaps between dates are not filled."""
    date_array = F.array(*(F.to_date(column) for column in DATE_COLUMNS))
    dates = lines.select(F.explode(date_array).alias("seen")).dropna().distinct()
    attributes = calendar_attributes(F.col("seen"))
    return dates.select(
        *(
            attributes[field.name].cast(field.sql_type).alias(field.name)
            for field in DIM_DATE.fields
        )
    )


def first_members(
    lines: DataFrame, dimension: Table, order_by: str = "export_row"
) -> DataFrame:
    """Return one row per dimension key, taking attributes from the first typed line with that key."""
    if dimension is DIM_DATE:
        return build_date_dimension(lines)
    return first_per_key(
        lines.select(*dimension.columns, order_by), [dimension.key], order_by
    ).drop(order_by)


def build_star_table(
    lines: DataFrame, table: Table, order_by: str = "export_row"
) -> DataFrame:
    """Build a star schema table from typed lines.

    The two lookup dimensions keep every distinct (ID, name) pair, so an ID with multiple names fails
    the primary key check and gets reviewed instead of silently losing a name.
    """
    if table is FACT:
        return lines.select(*FACT.columns)
    if table in LOOKUP_DIMENSIONS:
        return lines.select(*table.columns).distinct()
    return first_members(lines, table, order_by)


def _build_and_write_table(
    spark: SparkSession,
    data: Input,
    table: Table,
    output: Output,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    lines = to_typed_lines(
        resolve_input_tables(spark, data)[ORDER_EXPORT], date_formats
    )
    return resolve_output_warehouse(spark, output).write(
        table.name, build_star_table(lines, table).orderBy(table.key)
    )


@job
def build_lookup_dimensions(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the category and department dimensions, and flag IDs that have more than one name."""
    lines = to_typed_lines(resolve_input_tables(spark, data)[ORDER_EXPORT])
    sorted_tables = {
        table.name: build_star_table(lines, table).orderBy(*table.columns)
        for table in LOOKUP_DIMENSIONS
    }
    written_tables = resolve_output_warehouse(spark, output).write_all(sorted_tables)
    members = union_all(
        df.select(F.lit(name), "*").toDF("table_name", "member_id", "member_name")
        for name, df in written_tables.items()
    )
    # Wrap the join key in a struct so that null IDs compare equal.
    keyed = members.withColumn("key", F.struct("table_name", "member_id"))
    uniqueness = keyed.groupBy("key").agg((F.count("*") == 1).alias("key_is_unique"))
    return keyed.join(uniqueness, "key").drop("key")


@job
def build_dim_customer(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the customer dimension, excluding PII, from each customer's first export row."""
    return _build_and_write_table(spark, data, DIM_CUSTOMER, output)


@job
def build_dim_product(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the product dimension from each product's first export row."""
    return _build_and_write_table(spark, data, DIM_PRODUCT, output)


@job
def build_dim_order(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Write the order dimension from each order's first export row."""
    return _build_and_write_table(spark, data, DIM_ORDER, output, date_formats)


@job
def build_dim_date(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Write the date dimension from the export's parseable order and shipping dates."""
    return _build_and_write_table(spark, data, DIM_DATE, output, date_formats)


@job
def build_fact_order_items(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Write the fact table with one row per export row, keeping ``export_row`` for lineage."""
    export = resolve_input_tables(spark, data)[ORDER_EXPORT]
    fact = to_typed_lines(export, date_formats).select("export_row", *FACT.columns)
    return resolve_output_warehouse(spark, output).write(
        FACT.name, fact, expected_rows=export.count()
    )
