"""Parse raw Latin-1 CSV exports, matching columns by header name.

Columns may be reordered, padded or missing. Each non-empty line after the header is one record.
Input is either a DataFrame of files, with each file's bytes in a ``content`` column, or plain files
of any size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.operators.ranking import with_running_total
from orderloom.schema.export import ENCODING, EXPORT_COLUMNS, PII_COLUMNS
from orderloom.sources.folders import staged

FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
RECORD_LOCATION_COLUMNS = ("file_id", "file_name", "record_no")
RECORDS_PER_RUN = 256
OPEN_QUOTE = "open_quote"

# Spark accepts Java literals such as 12d or 0x1p3 as doubles, so these columns are read as strings and validated first.
DOUBLE_COLUMNS = [
    column for column, sql_type in EXPORT_COLUMNS.items() if sql_type == "double"
]
FIELD_TYPES = EXPORT_COLUMNS | dict.fromkeys([*DOUBLE_COLUMNS, "end_mark"], "string")
NON_NUMERIC_PATTERN = "[^0-9.eE +-]"


def extract_file_headers(files_df: DataFrame) -> DataFrame:
    """Return the ``header`` line of each file that has one."""
    header = F.regexp_extract(F.decode("content", ENCODING), FIRST_LINE_PATTERN, 1)
    return files_df.select(
        "file_id",
        "file_name",
        F.explode(F.array_remove(F.array(header), "")).alias("header"),
    )


def parse_export_files(files_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of export files into typed records.

    Each record has ``file_id``, ``file_name``, ``record_no``, ``fault`` (null if well formed) and the
    53 export columns. Lines are repartitioned in small chunks before parsing, so a single large file
    is parsed across the cluster instead of in one task.
    """
    text = F.replace(F.decode("content", ENCODING), F.lit("\r\n"), F.lit("\n"))
    split_df = files_df.withColumn("lines", F.array_remove(F.split(text, "\n"), ""))
    data_lines = F.slice("lines", 2, F.size("lines"))
    lines_df = (
        _with_header_layout(split_df.withColumn("header", F.get("lines", 0)))
        .select(
            "file_id",
            "file_name",
            "layout",
            F.posexplode(data_lines).alias("index", "line"),
        )
        .withColumn("record_no", F.col("index").cast("bigint") + 1)
    )
    return _parse_lines(
        lines_df.repartition("file_id", F.floor(F.col("record_no") / RECORDS_PER_RUN)),
        RECORD_LOCATION_COLUMNS,
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain CSV files into typed records, like ``parse_export_files`` but without the PII columns.

    Files are numbered in name order. Spark reads a large file in many splits, so a first pass finds each
    file's header. Split boundaries may differ between reads, so the second pass is staged before its
    records are numbered.
    """
    text = F.regexp_replace(
        F.decode(F.col("value").cast("binary"), ENCODING), r"\r\z", ""
    )
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .select("_metadata.file_path", "_metadata.file_block_start", text)
        .toDF("file_name", "split_start", "line")
        .filter("line != ''")
        .withColumn("read_order", F.monotonically_increasing_id())
    )
    headers_df = lines_df.groupBy("file_name").agg(
        F.min_by("line", F.struct("split_start", "read_order")).alias("header"),
        F.count("*").alias("lines"),
    )
    files_df = _with_header_layout(
        with_running_total(headers_df, [F.asc("file_name")], "lines")
    )
    with_layout_df = lines_df.join(
        files_df.select("file_name", "layout", F.col("rank").alias("file_id")),
        "file_name",
    )
    records_df = _parse_lines(
        with_layout_df, ["file_id", "file_name", "split_start", "read_order"]
    )
    return _with_record_number(staged(records_df.drop(*PII_COLUMNS))).filter(
        "record_no > 0"
    )


def locate_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the location and error of each malformed record. The raw text is omitted because it may contain PII."""
    return records_df.filter("fault IS NOT NULL").select(
        *RECORD_LOCATION_COLUMNS, "fault"
    )


def well_formed(records_df: DataFrame) -> DataFrame:
    """Filter out malformed records."""
    return records_df.filter("fault IS NULL")


def _with_record_number(lines_df: DataFrame) -> DataFrame:
    """Replace ``read_order``, which is consecutive within a split, with a zero-based ``record_no`` per file."""
    split_keys = ["file_id", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    last_record_no = (
        F.sum("lines").over(Window.partitionBy("file_id").orderBy("split_start")) - 1
    )
    offsets_df = splits_df.select(
        *split_keys, (last_record_no - F.col("last_read")).alias("offset")
    )
    numbered_df = lines_df.join(staged(offsets_df), split_keys).withColumn(
        "read_order", F.col("read_order") + F.col("offset")
    )
    return numbered_df.withColumnRenamed("read_order", "record_no").drop(
        "split_start", "offset"
    )


def _with_header_layout(files_df: DataFrame) -> DataFrame:
    """Add a per-file ``layout`` with the header's column count and each export column's index (-1 if missing).

    The indexes are null if the header has exactly the expected columns in schema order.
    """
    actual_names = F.col("names")
    expected_names = F.split(F.lit(",".join(EXPORT_COLUMNS)), ",")
    indexes = F.transform(
        expected_names,
        lambda name: F.array_position(actual_names, name).cast("int") - 1,
    )
    layout = F.struct(
        F.size(actual_names).alias("width"),
        F.when(actual_names != expected_names, indexes).alias("indexes"),
    )
    return files_df.withColumn("names", csv_text.column_names("header")).withColumn(
        "layout", layout
    )


def _detect_record_error(tokens: Column) -> Column:
    """Validate a tokenized line against its file's layout and return an error code, or null if it is valid."""
    field_count = F.size(tokens) - 1
    expected_count = F.col("layout.width")
    return (
        F.when(~csv_text.has_closed_quotes(tokens), OPEN_QUOTE)
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
    )


def _parse_lines(lines_df: DataFrame, location_columns: Sequence[str]) -> DataFrame:
    """Reorder each line's fields to match the declared schema, then parse it.

    A line is well formed if its end marker is parsed into the column after the last data column, so valid lines
    already in schema order are parsed only once. Empty fields, invalid numbers, NaN and infinity become null.
    """
    matches_schema = F.isnull("layout.indexes")
    tokens = F.col("tokens")
    reordered = F.array_join(
        F.transform("layout.indexes", lambda index: F.get(tokens, index)), ",", ""
    )
    normalized_line = F.when(matches_schema, F.col("line")).when(
        _detect_record_error(tokens).isNull(), reordered
    )
    schema_ddl = ", ".join(
        f"{column} {sql_type}" for column, sql_type in FIELD_TYPES.items()
    )
    parsed = F.from_csv(
        csv_text.append_end_mark(normalized_line), schema_ddl, {"escape": '"'}
    )

    is_valid = F.col("parsed.end_mark").eqNullSafe(csv_text.END_MARK)
    error_code = F.when(
        ~is_valid,
        F.coalesce(_detect_record_error(csv_text.tokens("line")), F.lit(OPEN_QUOTE)),
    )
    records_df = (
        lines_df.withColumn("tokens", F.when(~matches_schema, csv_text.tokens("line")))
        .withColumn("parsed", parsed)
        .withColumn("record", F.when(is_valid, F.col("parsed")))
        .select(
            *location_columns,
            error_code.alias("fault"),
            *(f"record.{column}" for column in EXPORT_COLUMNS),
        )
    )
    return records_df.withColumns(
        {column: _parse_finite_number(F.col(column)) for column in DOUBLE_COLUMNS}
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when((F.abs(number) < math.inf) & ~text.rlike(NON_NUMERIC_PATTERN), number)
