"""Load CSV files into typed tables, enforcing their declared constraints.

Rows with the same key share one validation result, so constraints are checked on a narrow projection
to produce a set of invalid keys. A small set is broadcast, so the wide rows are never shuffled. A large
set is joined to them once, and a single partitioned write separates valid from invalid rows.
"""

from collections.abc import Callable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import action_pool, run_concurrently
from orderloom.errors import expect_equal
from orderloom.functions.labels import concat_matching_names
from orderloom.functions.numbers import cents, zero_if_null
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns, create_constant_rows, union_all
from orderloom.operators.joins import HotKeys, is_broadcastable
from orderloom.operators.keys import deduplicate_with_counts, find_duplicate_keys
from orderloom.operators.sizing import Workload
from orderloom.schema.star import FACT, STAR_TABLES, Table
from orderloom.sources.folders import make_folder, move, staged
from orderloom.sources.handover import read_csv, write_csv
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

# Rejection reason for exact duplicates of an otherwise valid row. One copy is still loaded.
REPEATED_ROW = "repeated_row"


def find_invalid_keys(
    df: DataFrame, table: Table, loaded_tables: TableSource, hot_keys: HotKeys
) -> DataFrame:
    """Return duplicate keys with their ``copies`` count, and keys that violate a constraint with their ``faults``."""
    checks = {
        f"null_{field.name}": F.isnull(field.name)
        for field in table.fields
        if field.required
    }
    checks |= {
        f"too_long_{f.name}": F.length(f.name) > f.max_length
        for f in table.fields
        if f.max_length
    }
    checked = df.select(table.key, *table.foreign_keys, *alias_columns(checks))
    checks = {name: F.col(name) for name in checks}
    for column, dimension in table.foreign_keys.items():
        dimension_keys = (
            loaded_tables[dimension.name]
            .select(dimension.key, F.lit(True))
            .toDF(column, f"known_{column}")
        )
        checked = hot_keys.join(checked, dimension_keys, column, "left")
        checks[f"unknown_{column}"] = F.isnotnull(column) & F.isnull(f"known_{column}")

    violations = checked.select(
        table.key, concat_matching_names(checks).alias("faults")
    ).filter("faults != ''")
    invalid_keys = union_all([violations, find_duplicate_keys(df, table.key)])
    return invalid_keys.groupBy(table.key).agg(
        F.max("copies").alias("copies"), F.max("faults").alias("faults")
    )


def summarize_rejections(invalid_rows: DataFrame, table: Table) -> DataFrame:
    """Return each distinct invalid row with its rejection ``reason`` and ``rejected_rows`` count."""
    reason = (
        F.when(F.isnull(table.key), "null_key")
        .when(F.col("identical") < F.col("copies"), "conflicting_key")
        .otherwise(F.coalesce("faults", F.lit(REPEATED_ROW)))
    )
    rejected_count = F.col("identical") - (reason == REPEATED_ROW).cast("int")
    deduplicated = deduplicate_with_counts(invalid_rows)
    return deduplicated.select(
        *table.columns, reason.alias("reason"), rejected_count.alias("rejected_rows")
    )


def _write_and_quarantine_rows(df: DataFrame, path: str) -> DataFrame:
    """Write valid (``sound``) rows to a new directory and invalid rows beside it in one pass; return the invalid rows."""
    spark = df.sparkSession
    partitioned_path = f"{path}_by_fate"
    df.write.partitionBy("sound").parquet(partitioned_path)
    move(spark, f"{partitioned_path}/sound=true", path)
    make_folder(spark, f"{partitioned_path}/sound=false")
    return spark.read.schema(df.drop("sound").schema).parquet(
        f"{partitioned_path}/sound=false"
    )


def load_table(df: DataFrame, table: Table, target: Warehouse) -> DataFrame:
    """Write a table and its ``rejected_<table>``, and return unaggregated metrics for the load report."""
    hot_keys = HotKeys(df, [table.key, *table.foreign_keys])
    workload = Workload(df)
    invalid_keys = workload.staged(find_invalid_keys(df, table, target, hot_keys))
    is_valid = F.isnotnull(table.key) & F.isnull("copies") & F.isnull("faults")
    flagged = hot_keys.join(df, invalid_keys, table.key, "left")

    with target.replacing(table.name) as path:
        if is_broadcastable(invalid_keys):
            pending_dfs, invalid_rows = [flagged.filter(is_valid)], flagged.filter(
                ~is_valid
            )
        else:
            quarantined = _write_and_quarantine_rows(
                workload.sized(flagged.select(*table.columns, is_valid.alias("sound"))),
                path,
            )
            pending_dfs, invalid_rows = [], hot_keys.join(
                quarantined, invalid_keys, table.key, "left"
            )
        rejected = target.write(
            f"rejected_{table.name}",
            workload.sized(summarize_rejections(invalid_rows, table)),
        )
        deduplicated = rejected.filter(F.col("reason") == REPEATED_ROW)
        union_all([*pending_dfs, deduplicated]).select(*table.columns).write.parquet(
            path, mode="append"
        )
    loaded = target[table.name]

    sales = {"sales_cents": cents("sales")} if table is FACT else {}
    metrics = [
        df.select(F.lit(1).alias("source_rows")),
        loaded.select(F.lit(1).alias("loaded_rows"), *alias_columns(sales)),
        rejected.select("rejected_rows"),
    ]
    return union_all(metrics).withColumn("table_name", F.lit(table.name))


def load_tables(
    read_table: Callable[[Table], DataFrame], target: Warehouse
) -> DataFrame:
    """Read and load the seven tables in dependency order, and return the row counts.

    Foreign keys are validated against the loaded tables, so rejections cascade to referencing rows.
    The job fails unless every source row was either loaded or rejected.
    """
    futures: dict[Table, Future] = {}

    def load(table: Table) -> DataFrame:
        df = staged(read_table(table))
        for dimension in table.foreign_keys.values():
            futures[dimension].result()
        return load_table(df, table, target)

    with action_pool(target.spark) as submit:
        for table in STAR_TABLES.values():
            futures[table] = submit(load, table)

    placeholder_rows = create_constant_rows(
        target.spark, [{"table_name": name} for name in STAR_TABLES]
    )
    metrics = union_all(
        [placeholder_rows, *(future.result() for future in futures.values())]
    )
    counts = [
        zero_if_null(F.sum(column)).alias(column)
        for column in ("source_rows", "loaded_rows", "rejected_rows")
    ]
    totals = metrics.groupBy("table_name").agg(
        *counts, (F.sum("sales_cents") / 100).alias("loaded_sales")
    )
    report = target.write("load_report", totals)
    for row in report.collect():
        expect_equal(
            f"{row.table_name} rows accounted for",
            row.loaded_rows + row.rejected_rows,
            row.source_rows,
        )
    return report


def handed_over(star: TableSource, handover: Warehouse, table: Table) -> DataFrame:
    """Write a table to CSV and read it back."""
    write_csv(handover, table, star[table.name])
    return read_csv(handover, table)


@job
def write_star_as_csv(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write each table as UTF-8 CSV to ``<table>.csv`` for tools that cannot read Parquet, and return row counts."""
    star = resolve_input_tables(spark, data)
    handover = resolve_output_warehouse(spark, output)

    def write_and_count(table: Table) -> DataFrame:
        df = handed_over(star, handover, table)
        return df.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_all(run_concurrently(spark, write_and_count, STAR_TABLES.values()))


@job
def load_warehouse(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the star schema to CSV and load it into typed tables, rejecting rows that violate a constraint."""
    target = resolve_output_warehouse(spark, output)
    return load_tables(
        partial(handed_over, resolve_input_tables(spark, data), target), target
    )


@job
def load_warehouse_from_csv(
    spark: SparkSession, csv_dir: str, output: Output = None, line_breaks: bool = False
) -> DataFrame:
    """Load a directory with one ``<table>.csv`` per star schema table, rejecting rows that violate a constraint."""
    read_table = partial(read_csv, Warehouse(spark, csv_dir), line_breaks=line_breaks)
    return load_tables(read_table, resolve_output_warehouse(spark, output))
