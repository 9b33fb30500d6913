"""Streaming ingestion of exports: file loading and row-level data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    EXPORT_DATE_FORMAT,
    DateFormats,
    parse_export_timestamp,
)
from orderloom.functions.labels import concat_matching_names
from orderloom.functions.numbers import total
from orderloom.functions.rules import QUANTITY_BOUND, RATE_BOUND, SALES_BOUND, is_late
from orderloom.jobs import job
from orderloom.operators.frames import any_of
from orderloom.operators.joins import broadcast_if_small
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.schema.export import (
    DATE_COLUMNS,
    EXPORT_FILES,
    ID_COLUMNS,
    ORDER_EXPORT,
    PII_COLUMNS,
)
from orderloom.schema.star import FACT
from orderloom.sources.export_files import (
    RECORD_LOCATION_COLUMNS,
    parse_export_files,
    locate_malformed_records,
    well_formed,
)
from orderloom.sources.warehouse import Output, Warehouse, resolve_output_warehouse
from orderloom.streaming.running import FILES_PER_BATCH, ParquetStreamSource, persisted
from orderloom.streaming.sinks import RunningTable, append_batch, read_appended_rows


def new_deliveries(files: DataFrame, batch_id: int, target: Warehouse) -> DataFrame:
    """Deduplicate files by content within and across batches, and record the returned files as loaded.

    Only digests are compared and shuffled, so duplicate files add very little cost. Digests are stored
    in a fixed number of partitions by hash, regardless of the number of batches.
    """
    digest = F.sha2("content", 256)
    delivery = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), "file_id").alias(
        "first"
    )
    digests = files.select(
        F.xxhash64(digest).alias("digest_hash"), digest.alias("digest"), delivery
    )
    keys = ["digest_hash", "digest"]
    aggregations = {"first": F.min("first")}
    loaded = RunningTable(
        target, "loaded_deliveries", digests, keys, aggregations, grows=True
    )
    loaded.merge(digests, batch_id)
    new_file_ids = (
        loaded.current()
        .filter(F.col("first.batch") == batch_id)
        .select("first.file_id")
        .distinct()
    )
    return files.join(broadcast_if_small(new_file_ids), "file_id", "left_semi")


@job
def stream_files_to_fact(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Append new export files to the fact table, deduplicated by content, and return totals per order day."""
    target = resolve_output_warehouse(spark, output)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records = to_typed_lines(
            parse_export_files(new_deliveries(files, batch_id, target)), date_formats
        )
        with persisted(
            records.select(*RECORD_LOCATION_COLUMNS, "fault", *FACT.columns)
        ) as parsed:
            append_batch(
                target, FACT.name, well_formed(parsed).select(*FACT.columns), batch_id
            )
            append_batch(
                target, "malformed_records", locate_malformed_records(parsed), batch_id
            )

    deliveries = ParquetStreamSource(
        Warehouse(spark, data_dir), EXPORT_FILES, files_per_batch
    )
    deliveries.run(deliveries.rows(), target, "files_to_fact", process_batch)
    fact = read_appended_rows(target, FACT.name, FACT.ddl)
    return fact.groupBy("order_date_key").agg(
        F.count("*").alias("order_lines"),
        F.count_if(is_late()).alias("late_lines"),
        total("sales").alias("total_sales"),
    )


def row_validation_checks(date_formats: DateFormats) -> dict[str, Column]:
    """Map each check name to a predicate that is true when a raw export row fails the check."""
    return {
        "missing_id": any_of(F.isnull(column) for column in ID_COLUMNS),
        "bad_date": any_of(
            parse_export_timestamp(column, date_formats).isNull()
            for column in DATE_COLUMNS
        ),
        "negative": SALES_BOUND.is_broken() | QUANTITY_BOUND.is_broken(),
        "bad_rate": RATE_BOUND.is_broken(),
    }


@job
def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Validate incoming export rows, quarantine invalid rows with PII removed, and count failures per day."""
    target = resolve_output_warehouse(spark, output)
    export = ParquetStreamSource(
        Warehouse(spark, data_dir), ORDER_EXPORT, files_per_batch
    )
    rows = export.rows().drop(*PII_COLUMNS)
    checks = row_validation_checks(date_formats)
    is_invalid = F.col("reasons") != ""
    count_conditions = {
        "export_rows": F.lit(True),
        **{
            f"{check}_rows": F.find_in_set(F.lit(check), "reasons") > 0
            for check in checks
        },
        "quarantined_rows": is_invalid,
    }
    # Drop the values of valid rows here to minimize the data cached between the two writes.
    validated = rows.withColumn("reasons", concat_matching_names(checks)).select(
        F.to_date("exported_at").alias("export_day"),
        *(
            condition.cast("int").alias(name)
            for name, condition in count_conditions.items()
        ),
        F.when(is_invalid, F.struct(*rows.columns, "reasons")).alias("faulty_row"),
    )
    daily_counts = RunningTable(
        target,
        "daily_faults",
        validated,
        ["export_day"],
        {name: F.sum(name) for name in count_conditions},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            invalid_df = batch_df.filter(F.isnotnull("faulty_row")).select(
                "faulty_row.*"
            )
            append_batch(target, "quarantined_export_rows", invalid_df, batch_id)
            daily_counts.merge(batch_df, batch_id)

    export.run(validated, target, daily_counts.name, process_batch)
    return daily_counts.current()
