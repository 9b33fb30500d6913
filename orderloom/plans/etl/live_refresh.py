"""Apply an export to a live warehouse, preserving the paths and names of its tables and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import EXPORT_DATE_FORMAT, DateFormats
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns, union_all
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.plans.etl.merging import EXTENDED_DIMENSIONS, extend_dimension, upsert
from orderloom.plans.quality.gate import quality_gate
from orderloom.plans.reports.views import publish_views, get_view_metrics
from orderloom.schema.export import ORDER_EXPORT
from orderloom.schema.star import DIM_ORDER, FACT, STAR_TABLES
from orderloom.session import create_isolated_session
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import (
    Input,
    Output,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

FIGURE_KEY = ("object_name", "label", "metric")


@job
def apply_export(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Merge the export into all seven output tables and write the quality gate report, even if checks fail.

    Tables are updated after the tables they reference, so readers never see a line without its order or customer.
    Every step is idempotent, so an interrupted run can safely be rerun.
    """
    source = resolve_input_tables(spark, data)
    target = resolve_output_warehouse(spark, output)
    lines = staged(to_typed_lines(source[ORDER_EXPORT], date_formats))
    run_concurrently(
        spark,
        lambda table: extend_dimension(table, lines, source, target),
        EXTENDED_DIMENSIONS,
    )
    for table in (DIM_ORDER, FACT):
        upsert(table, lines, source, target)
    return target.write("gate_report", quality_gate(spark, target.root))


@job
def refresh_live_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Apply the export to a published warehouse and return view metrics and table row counts before and after.

    Tables missing from the output are first copied from the data directory. The export is applied in an isolated
    session that is unaware of the views, so the post-refresh metrics match what any other reader sees.
    """
    source = Warehouse(spark, data_dir)
    target = resolve_output_warehouse(spark, output)

    def copy_table_if_missing(name: str) -> None:
        target.recover(name)
        if name not in target:
            target.write(name, source[name])

    run_concurrently(spark, copy_table_if_missing, STAR_TABLES)
    views = publish_views(target)

    def compute_metrics(value_column: str) -> DataFrame:
        row_count_metric = {
            "label": "all",
            "metric": "row_count",
            value_column: F.count("*").cast("double"),
        }
        row_counts = [
            target[name].agg(*alias_columns({"object_name": name, **row_count_metric}))
            for name in STAR_TABLES
        ]
        return union_all(
            [
                get_view_metrics(spark, views).toDF(*FIGURE_KEY, value_column),
                *row_counts,
            ]
        )

    metrics_before = staged(compute_metrics("value_before"))
    apply_export(create_isolated_session(spark), data_dir, target.root, date_formats)
    grouped_metrics = union_all(
        [metrics_before, compute_metrics("value_after")]
    ).groupBy(*FIGURE_KEY)
    agg_exprs = [
        F.max(column).alias(column) for column in ("value_before", "value_after")
    ]
    return target.write("refresh_changes", grouped_metrics.agg(*agg_exprs))
