"""Label and feature definitions for the late-delivery model."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import is_late
from orderloom.jobs import job
from orderloom.operators.joins import HotKeys
from orderloom.operators.sizing import Workload, scan_with_bounded_splits
from orderloom.schema.star import DIM_CATEGORY, DIM_CUSTOMER, DIM_ORDER, FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    resolve_input_tables,
    resolve_output_warehouse,
)

log = logging.getLogger(__name__)

# Delivery outcomes are unknown at order time, so using them as features causes target leakage.
OUTCOME_COLUMNS = (
    "delivery_status",
    "days_shipping_real",
    "late_delivery_risk",
    "shipping_date_key",
)

# Features joined in from dimension tables.
DIMENSION_FEATURES = {
    DIM_ORDER: "market",
    DIM_CUSTOMER: "customer_segment",
    DIM_CATEGORY: "category_name",
}


@dataclass(frozen=True)
class FeatureSet:
    """A model's categorical and numeric input columns. Outcome columns are rejected unless ``allow_leaks`` is set."""

    text: tuple[str, ...]
    numbers: tuple[str, ...]
    allow_leaks: bool = False

    def __post_init__(self) -> None:
        if self.leaks and not self.allow_leaks:
            raise ValueError(
                f"not known at order time, so no feature: {', '.join(self.leaks)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.text + self.numbers

    @property
    def leaks(self) -> list[str]:
        return [column for column in self.columns if column in OUTCOME_COLUMNS]


ORDER_TIME = FeatureSet(
    text=("shipping_mode", "market", "customer_segment", "category_name"),
    numbers=(
        "days_shipping_scheduled",
        "order_item_quantity",
        "order_item_discount_rate",
        "order_item_product_price",
    ),
)


def label() -> Column:
    """Return the ``is_late`` label column: 1 if the line was delivered late, otherwise 0."""
    return is_late().cast("int").alias("is_late")


def build_labelled_lines(
    star: TableSource, lines: DataFrame | None = None
) -> DataFrame:
    """Add ``is_late``, market, customer segment and category name to ``lines`` (default: the fact table).

    Dimension features are null for unmatched join keys. Skewed order and customer keys are salted.
    """
    hot_keys = HotKeys(
        star[FACT.name],
        [dimension.key for dimension in DIMENSION_FEATURES if dimension.grows],
    )
    lines = (
        scan_with_bounded_splits(star, FACT.name) if lines is None else lines
    ).withColumn("is_late", label())
    for dimension, feature in DIMENSION_FEATURES.items():
        lines = hot_keys.join(
            lines,
            scan_with_bounded_splits(star, dimension.name).select(
                dimension.key, feature
            ),
            dimension.key,
            "left",
        )
    return lines


@job
def late_feature_table(
    spark: SparkSession, data: Input, output: Output = None
) -> DataFrame:
    """Write the label and the eight order-time features for every line, and log the late-delivery rate."""
    star = resolve_input_tables(spark, data)
    features_df = build_labelled_lines(star).select(
        "order_item_id",
        "order_id",
        "shipping_mode",
        F.col("days_shipping_scheduled").cast("int"),
        "market",
        "customer_segment",
        "category_name",
        "order_item_quantity",
        F.col("order_item_discount_rate").cast("double"),
        F.col("order_item_product_price").cast("double"),
        "is_late",
    )
    workload = Workload(star[FACT.name])
    written_df = resolve_output_warehouse(spark, output).write(
        "late_features", workload.sized(features_df), expected_rows=workload.rows
    )
    log.info("late share of the lines: %s", *written_df.agg(F.avg("is_late")).first())
    return written_df
