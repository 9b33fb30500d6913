"""Ingest export files and audit their headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.functions.dates import (
    EXPORT_DATE_FORMAT,
    DateFormats,
    parse_export_timestamp,
)
from orderloom.functions.labels import map_column_values
from orderloom.jobs import job
from orderloom.schema import export
from orderloom.sources.export_files import (
    RECORD_LOCATION_COLUMNS,
    extract_file_headers,
    parse_export_files,
    locate_malformed_records,
)
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import (
    Input,
    Output,
    resolve_input_tables,
    resolve_output_warehouse,
)

MAIN_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "order_date",
    "shipping_date",
    "order_city",
    "category_name",
    "product_name",
    "shipping_mode",
    "days_for_shipping_real",
    "order_item_quantity",
    "sales",
    "order_item_discount_rate",
)

# Disposition of each column that the cleaning step does not simply pass through.
COLUMN_DISPOSITIONS = (
    dict.fromkeys(export.PII_COLUMNS, "personal")
    | dict.fromkeys(export.UNUSED_COLUMNS, "dead")
    | dict.fromkeys(export.DUPLICATE_COLUMNS, "duplicate")
    | dict.fromkeys(export.CANDIDATE_DUPLICATE_COLUMNS, "probed")
)


@job
def read_export_files(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Return the main columns of every export record and report malformed records.

    A record is malformed if it has an unclosed quote or its field count differs from the header's. It
    is returned with null values, and its location is written to ``malformed_records``.
    """
    records = parse_export_files(resolve_input_tables(spark, data)[export.EXPORT_FILES])
    with_timestamps = records.withColumns(
        {
            column: parse_export_timestamp(column, date_formats)
            for column in export.DATE_COLUMNS
        }
    )
    parsed = staged(
        with_timestamps.select(*RECORD_LOCATION_COLUMNS, "fault", *MAIN_COLUMNS)
    )
    resolve_output_warehouse(spark, output).write(
        "malformed_records", locate_malformed_records(parsed)
    )
    return parsed.select(
        "file_id", "record_no", F.isnull("fault").alias("well_formed"), *MAIN_COLUMNS
    )


@job
def export_header_audit(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """List each raw header name with its normalized column name, cleaning disposition and file count.

    Files in which two headers normalize to the same column name are listed in ``header_collisions``,
    because only the first of the two is read.
    """
    headers = staged(
        extract_file_headers(resolve_input_tables(spark, data)[export.EXPORT_FILES])
    )
    resolve_output_warehouse(spark, output).write(
        "header_collisions", header_collisions(headers)
    )

    header_counts = headers.groupBy("header").agg(F.count("*").alias("files"))
    raw_headers = header_counts.select(
        F.explode(F.array_distinct(csv_text.parse_header_names("header"))).alias(
            "raw_header"
        ),
        "files",
    )
    file_counts = raw_headers.groupBy("raw_header").agg(
        F.sum("files").alias("file_count")
    )
    disposition = F.coalesce(
        map_column_values("column_name", COLUMN_DISPOSITIONS), F.lit("kept")
    )
    normalized = file_counts.withColumn(
        "column_name", csv_text.column_name("raw_header")
    )
    return normalized.select(
        "raw_header", "column_name", disposition.alias("fate"), "file_count"
    )


def header_collisions(headers: DataFrame) -> DataFrame:
    """Return one row per file and normalized column name that is duplicated in the file's header."""
    distinct_headers = headers.select("header").distinct()
    column_names = distinct_headers.select(
        "header", F.explode(csv_text.column_names("header")).alias("column_name")
    )
    duplicates = (
        column_names.groupBy("header", "column_name")
        .agg(F.count("*").alias("headers"))
        .filter("headers > 1")
    )
    return headers.join(duplicates, "header").drop("header")
