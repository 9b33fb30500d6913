"""End-to-end ETL from raw CSV files to a persisted, validated star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.errors import expect_equal
from orderloom.functions.dates import EXPORT_DATE_FORMAT, DateFormats
from orderloom.functions.numbers import equal_to_the_cent, mean, ratio, total
from orderloom.jobs import job
from orderloom.operators.joins import HotKeys
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.plans.etl.star_tables import build_star_table
from orderloom.plans.quality.integrity import build_integrity_summary
from orderloom.schema.export import EXPORT_FILES
from orderloom.schema.star import (
    DIM_CUSTOMER,
    DIM_ORDER,
    DIM_PRODUCT,
    FACT,
    STAR_TABLES,
    Table,
)
from orderloom.sources.export_files import (
    read_csv_records,
    parse_export_files,
    locate_malformed_records,
    well_formed,
)
from orderloom.sources.folders import staged
from orderloom.sources.handover import read_csv, write_csv
from orderloom.sources.warehouse import (
    Input,
    Output,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

log = logging.getLogger(__name__)

REPORT_FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_card_id",
    "order_date_key",
    "shipping_date_key",
    "shipping_mode",
    "order_item_quantity",
    "sales",
    "order_item_profit",
)
REPORT_DIM_ATTRIBUTES = {
    DIM_ORDER: ("order_city", "order_status"),
    DIM_CUSTOMER: ("customer_city", "customer_zipcode"),
    DIM_PRODUCT: ("product_price",),
}


def records_to_star(
    records_df: DataFrame,
    target: Warehouse,
    date_formats: DateFormats,
    as_csv: bool = False,
) -> DataFrame:
    """Write the seven star tables from parsed records and return the validation summary.

    Also writes ``malformed_records``, the control totals in ``etl_totals``, and ``etl_validation``. The
    files are parsed once, into a staging table with PII removed. With ``as_csv``, each table is written
    to CSV and read back before it is stored, so that validation covers both formats.
    """
    flagged_df = records_df.withColumn(
        "repeats_sales", equal_to_the_cent(F.col("sales_per_customer"), F.col("sales"))
    )
    parsed_df = staged(to_typed_lines(flagged_df, date_formats))
    lines_df = well_formed(parsed_df).withColumn(
        "position", F.struct("file_id", "record_no")
    )

    def build_table(table: Table) -> DataFrame:
        table_df = build_star_table(lines_df, table, "position")
        if not as_csv:
            return table_df
        write_csv(target, table, table_df)
        return read_csv(target, table)

    star = dict(
        zip(
            STAR_TABLES,
            run_concurrently(target.spark, build_table, STAR_TABLES.values()),
        )
    )
    written_tables = target.write_all(
        star
        | {
            "malformed_records": locate_malformed_records(parsed_df),
            "etl_totals": _compute_control_totals(lines_df),
        }
    )

    totals = written_tables["etl_totals"].first()
    log.info("modelled the export: %s", totals.asDict())
    expect_equal(
        "fact rows", written_tables[FACT.name].count(), totals.well_formed_records
    )
    return target.write("etl_validation", build_integrity_summary(written_tables))


def _denormalize_lines(star: Warehouse) -> DataFrame:
    """Join the main fact columns to order, customer and product attributes. Null keys match the null-key member."""
    fact_df = star[FACT.name]
    lines_df = fact_df.select(*REPORT_FACT_COLUMNS)
    hot_keys = HotKeys(fact_df, [dimension.key for dimension in REPORT_DIM_ATTRIBUTES])
    for dimension, columns in REPORT_DIM_ATTRIBUTES.items():
        dim_df = star[dimension.name].select(
            dimension.key, F.struct(*columns).alias("member")
        )
        null_member = dim_df.filter(F.isnull(dimension.key)).select("member").scalar()
        joined_df = hot_keys.join(lines_df, dim_df, dimension.key, "left")
        lines_df = joined_df.withColumn(
            "member", F.coalesce("member", null_member)
        ).select(*lines_df.columns, "member.*")
    return lines_df


def _compute_control_totals(lines_df: DataFrame) -> DataFrame:
    return lines_df.agg(
        F.count("*").alias("well_formed_records"),
        ratio(F.count_if("repeats_sales"), F.count("*")).alias(
            "sales_per_customer_equals_sales"
        ),
        mean("late_delivery_risk").alias("mean_late_flag"),
        total("sales").alias("total_sales"),
        total("order_item_profit").alias("total_profit"),
    )


@job
def etl_files_to_star(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Load the delivered export files into the seven star tables, and validate keys and referential integrity."""
    records_df = parse_export_files(resolve_input_tables(spark, data)[EXPORT_FILES])
    return records_to_star(
        records_df, resolve_output_warehouse(spark, output), date_formats
    )


@job
def etl_csv_to_star(
    spark: SparkSession,
    csv_path: str,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Load a raw CSV file or directory into a validated star schema (Parquet and CSV) and return its order lines.

    If records conflict on an order, customer or product, the first by file name and record number is kept.
    """
    target = resolve_output_warehouse(spark, output)
    records_to_star(
        read_csv_records(spark, csv_path), target, date_formats, as_csv=True
    )
    return _denormalize_lines(target)
