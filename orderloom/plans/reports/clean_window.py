"""The full analysis, restricted to the date window with reliable data capture."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.jobs import job
from orderloom.operators.frames import union_all
from orderloom.plans.dashboard.visuals import refresh_dashboard
from orderloom.plans.etl.yearly import write_year_partitions, read_fact_by_year
from orderloom.plans.reports.business_review import run_business_review
from orderloom.plans.reports.views import publish_views, get_view_metrics
from orderloom.plans.reports.windows import (
    CLEAN_FROM,
    CLEAN_TO,
    DateWindow,
    apply_date_window,
)
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Output, Warehouse, resolve_output_warehouse

log = logging.getLogger(__name__)


@job
def report_on_clean_window(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    window: Sequence = (CLEAN_FROM, CLEAN_TO),
) -> DataFrame:
    """Write the review and dashboard and publish the views for a date window, reading only its year partitions.

    Unless the window sets ``years_folder``, the fact table is first written to the output, partitioned by year.
    The ``window_coverage`` table records how many lines the window includes and excludes.
    """
    target, window = resolve_output_warehouse(spark, output), DateWindow(*window)
    source = Warehouse(spark, data_dir, target.database)
    if not window.years_folder:
        write_year_partitions(source, target)
        window = window._replace(years_folder=target.root)
    filtered_tables = apply_date_window(source, window)

    total_count = read_fact_by_year(Warehouse(spark, window.years_folder)).count()
    included_count = F.count("*")
    coverage = filtered_tables[FACT.name].agg(
        included_count.alias("lines_inside"),
        (total_count - included_count).alias("lines_left_out"),
    )
    log.info(
        "the window leaves out %d lines",
        target.write("window_coverage", coverage).first().lines_left_out,
    )

    layers = {
        "review": lambda: run_business_review(spark, data_dir, target, window),
        "dashboard": lambda: refresh_dashboard(spark, data_dir, target, window=window),
        "views": lambda: get_view_metrics(spark, publish_views(filtered_tables)),
    }

    def run_layer(layer: str) -> DataFrame:
        return (
            layers[layer]()
            .select(F.lit(layer), "*")
            .toDF("layer", "report", "label", "metric", "metric_value")
        )

    return union_all(run_concurrently(spark, run_layer, layers))
