"""Clean the flat export and conform it to the warehouse's column names and types. No step requires a shuffle."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    EXPORT_DATE_FORMAT,
    DateFormats,
    date_key,
    parse_export_timestamp,
)
from orderloom.jobs import job
from orderloom.plans.quality.profiling import compute_column_match_rates
from orderloom.schema.export import (
    DATE_COLUMNS,
    UNUSED_COLUMNS,
    DUPLICATE_COLUMNS,
    ORDER_EXPORT,
    PII_COLUMNS,
    CANDIDATE_DUPLICATE_COLUMNS,
    WAREHOUSE_COLUMN_NAMES,
)
from orderloom.schema.star import FIELDS, UNKNOWN_ZIPCODE
from orderloom.sources.warehouse import Output, Warehouse, resolve_output_warehouse

log = logging.getLogger(__name__)


def cleaned(
    export_df: DataFrame, date_formats: DateFormats = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Drop PII, unused and duplicate columns, parse dates, add date keys and fill missing zip codes.

    All rows are preserved, and the columns to drop may be absent from the input.
    """
    zipcode = F.coalesce(
        F.col("customer_zipcode").try_cast("int"), F.lit(UNKNOWN_ZIPCODE)
    )
    return (
        export_df.drop(*PII_COLUMNS, *UNUSED_COLUMNS, *DUPLICATE_COLUMNS)
        .withColumns(
            {
                column: parse_export_timestamp(column, date_formats)
                for column in DATE_COLUMNS
            }
        )
        .withColumns({f"{column}_key": date_key(column) for column in DATE_COLUMNS})
        .withColumn("customer_zipcode", zipcode)
    )


def to_typed_lines(
    export_df: DataFrame, date_formats: DateFormats = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Clean the export and apply the warehouse's column names and types. All star tables derive from the result.

    Casting a double to a decimal rounds its shortest decimal representation, which removes single-precision
    noise before rates are compared with band boundaries. Values that overflow become null.
    """
    lines_df = cleaned(export_df, date_formats).withColumnsRenamed(
        WAREHOUSE_COLUMN_NAMES
    )
    columns_to_cast = [
        name
        for name, sql_type in lines_df.dtypes
        if name in FIELDS and FIELDS[name].sql_type != sql_type
    ]
    return lines_df.withColumns(
        {name: F.col(name).try_cast(FIELDS[name].sql_type) for name in columns_to_cast}
    )


def find_duplicate_columns(export_df: DataFrame) -> list[str]:
    """Return the candidate columns that duplicate another column in this export."""
    candidates = {
        column: other
        for column, other in CANDIDATE_DUPLICATE_COLUMNS.items()
        if column in export_df.columns
    }
    match_rates = (
        compute_column_match_rates(export_df, candidates).collect()
        if candidates
        else []
    )
    for row in match_rates:
        log.info(
            "%s equals %s in %d rows",
            row.column_name,
            row.compared_with,
            row.equal_rows,
        )
    return [row.column_name for row in match_rates if row.is_duplicate]


@job
def clean_export(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Clean the flat export, write it as ``cleaned_export`` and return the columns affected by cleaning.

    If ``sales_per_customer`` duplicates ``sales``, it is dropped from the table and returned as null.
    """
    export_df = Warehouse(spark, data_dir).read(ORDER_EXPORT)
    cleaned_df = cleaned(export_df, date_formats).drop(
        *find_duplicate_columns(export_df)
    )
    written_df = resolve_output_warehouse(spark, output).write(
        "cleaned_export", cleaned_df
    )
    null_columns = {
        column: F.lit(None).cast("double")
        for column in CANDIDATE_DUPLICATE_COLUMNS
        if column not in written_df.columns
    }
    return written_df.withColumns(null_columns).select(
        "export_row",
        "order_item_id",
        "order_date",
        "shipping_date",
        "order_date_key",
        "shipping_date_key",
        "customer_zipcode",
        *CANDIDATE_DUPLICATE_COLUMNS,
    )
