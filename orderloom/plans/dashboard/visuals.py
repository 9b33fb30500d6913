"""Datasets for the dashboard's cards, charts, map, matrix and slicers.

A ``selection`` holds the user's slicer choices, expressed as semantic layer filters.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.errors import ConsistencyError
from orderloom.functions.labels import row_label
from orderloom.jobs import job
from orderloom.operators.frames import union_all
from orderloom.operators.subtotals import (
    LEVEL_COLUMN,
    flag_total_row,
    levels_with_total,
)
from orderloom.plans.reports.windows import OptionalWindow, apply_date_window
from orderloom.schema.star import DIM_CUSTOMER, DIM_DATE, FACT, Table
from orderloom.semantic.context import Filters
from orderloom.semantic.evaluation import evaluate_measures
from orderloom.sources.warehouse import (
    Input,
    Output,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

KPI_CARDS = (
    "on_time_rate",
    "total_sales",
    "total_profit",
    "net_margin",
    "revenue_at_risk",
    "loss_line_share",
)
SLICERS = ("year", "market", "customer_segment", "shipping_mode", "category_name")

# The counts and sums from which a dashboard can derive the rates on the KPI cards.
BASE_MEASURES = (
    "order_lines",
    "total_orders",
    "late_deliveries",
    "lines_at_loss",
    "total_sales",
    "total_profit",
    "revenue_at_risk",
)

MATRIX_MEASURES = (
    "order_lines",
    "total_orders",
    "total_sales",
    "total_profit",
    "net_margin",
    "avg_order_value",
    "late_rate",
)

DEFAULT_SELECTION = {
    "year": [2016, 2017],
    "market": ["Europe", "LATAM"],
    "customer_segment": ["Consumer", "Corporate"],
    "shipping_mode": ["First Class", "Second Class"],
    "category_name": {"all_but": ["Free Samples"]},
}


class Visual(NamedTuple):
    """The measures and axis columns of a dashboard visual."""

    measures: Sequence[str]
    by: Sequence[str]


VISUALS = {
    "cards": Visual(KPI_CARDS, by=[]),
    "shipping_mode": Visual(
        ["late_rate", "avg_promised_days", "avg_actual_days"], by=["shipping_mode"]
    ),
    "month": Visual(["late_rate"], by=["year", "month"]),
    "customer_segment": Visual(["revenue_at_risk"], by=["customer_segment"]),
    "discount_band": Visual(["avg_profit_per_line"], by=["discount_band"]),
}


def check_column_types(star: Warehouse, tables: Iterable[Table]) -> None:
    """Raise a ``ConsistencyError`` listing any declared columns that are missing or have the wrong type."""

    def find_mismatches(table: Table) -> list[str]:
        actual_types = dict(star.read(table.name).dtypes)
        return [
            f"{table.name}.{field.name} is {actual_types.get(field.name, 'absent')}, not {field.sql_type}"
            for field in table.fields
            if actual_types.get(field.name) != field.sql_type
        ]

    if mismatches := [
        error
        for errors in run_concurrently(star.spark, find_mismatches, tables)
        for error in errors
    ]:
        raise ConsistencyError("; ".join(mismatches))


@job
def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    selection: Filters | None = None,
    window: OptionalWindow = None,
) -> DataFrame:
    """Write one dataset for the KPI cards and one per chart, and return their union in long format."""
    star = apply_date_window(Warehouse(spark, data_dir), window)
    target = resolve_output_warehouse(spark, output)
    check_column_types(star, (FACT, DIM_CUSTOMER, DIM_DATE))

    def refresh_visual(name: str) -> DataFrame:
        measures, by = VISUALS[name]
        visual_df = evaluate_measures(star, measures, by, selection).withColumn(
            "label", row_label(by)
        )
        written_df = target.write(f"dashboard_{name}", visual_df).withColumn(
            "visual", F.lit(name)
        )
        return written_df.unpivot(
            ["visual", "label"], list(measures), "measure_name", "measure_value"
        )

    return union_all(run_concurrently(spark, refresh_visual, VISUALS))


@job
def sliced_kpi_cards(
    spark: SparkSession, data: Input, selection: Filters = DEFAULT_SELECTION
) -> DataFrame:
    """Evaluate the six KPI cards for a slicer selection."""
    return evaluate_measures(
        resolve_input_tables(spark, data),
        ["order_lines", *KPI_CARDS],
        filters=selection,
    )


@job
def slicer_summary_table(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Precompute the base measures, with exact order counts, for all 32 combinations of the slicers."""
    grouping_sets = {
        ",".join(subset): subset
        for size in range(len(SLICERS) + 1)
        for subset in combinations(SLICERS, size)
    }
    cube_df = evaluate_measures(
        resolve_input_tables(spark, data), BASE_MEASURES, SLICERS, levels=grouping_sets
    )
    summary_df = cube_df.withColumnRenamed(LEVEL_COLUMN, "sliced_by").withColumn(
        "year", F.col("year").cast("int")
    )
    return resolve_output_warehouse(spark, output).write("slicer_summary", summary_df)


@job
def late_rate_by_geography(
    spark: SparkSession, data: Input, selection: Filters | None = None
) -> DataFrame:
    """Compute the late rate for the map visual per destination country, per market and overall."""
    levels = {"country": ["market", "order_country"], "market": ["market"], "total": []}
    measures = ["order_lines", "late_deliveries", "late_rate"]
    return evaluate_measures(
        resolve_input_tables(spark, data),
        measures,
        levels["country"],
        selection,
        levels=levels,
    )


@job
def category_matrix(
    spark: SparkSession, data: Input, selection: Filters | None = None
) -> DataFrame:
    """Build the category matrix, with a total row that counts each order once."""
    by = ["category_name"]
    return flag_total_row(
        evaluate_measures(
            resolve_input_tables(spark, data),
            MATRIX_MEASURES,
            by,
            selection,
            levels=levels_with_total(by),
        )
    )
