"""Data profiling of the flat export, used to decide which columns to drop and the grain of each column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import equal_to_the_cent, zero_if_null, ratio
from orderloom.functions.sketches import distinct_estimate
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns, stack_rows, union_all
from orderloom.schema.export import (
    DUPLICATE_COLUMNS,
    DUPLICATE_MATCH_THRESHOLD,
    EXPORT_COLUMNS,
    ORDER_EXPORT,
    CANDIDATE_DUPLICATE_COLUMNS,
)
from orderloom.sources.warehouse import Input, resolve_input_tables

# Maps each entity key to the columns whose names or usage suggest that they belong to that entity.
GRAIN_CANDIDATES = {
    "order_id": (
        "order_profit_per_order",
        "order_date",
        "order_status",
        "market",
        "shipping_mode",
        "delivery_status",
        "customer_id",
    ),
    "customer_id": (
        "sales_per_customer",
        "customer_segment",
        "customer_city",
        "customer_zipcode",
    ),
    "product_card_id": ("product_name", "product_price", "category_id"),
}


def _nan_to_null(column: str) -> Column:
    return (
        F.nanvl(column, F.lit(None))
        if EXPORT_COLUMNS[column] == "double"
        else F.col(column)
    )


@job
def export_null_profile(spark: SparkSession, data: Input) -> DataFrame:
    """Profile missing values in each export column. Nulls, NaNs and empty strings count as missing."""

    def count_non_missing(column: str) -> Column:
        return (
            F.count_if(F.col(column) != "")
            if EXPORT_COLUMNS[column] == "string"
            else F.count(_nan_to_null(column))
        )

    counts = [
        {"column_name": column, "filled_rows": count_non_missing(column)}
        for column in EXPORT_COLUMNS
    ]
    profile = resolve_input_tables(spark, data)[ORDER_EXPORT].select(
        F.count("*").alias("all_rows"), stack_rows(counts)
    )
    missing_rows = F.col("all_rows") - F.col("filled_rows")
    return profile.select(
        "column_name",
        missing_rows.alias("missing_rows"),
        "filled_rows",
        ratio(missing_rows, "all_rows").alias("missing_share"),
        (F.col("filled_rows") == 0).alias("all_missing"),
    )


def compute_column_match_rates(
    export: DataFrame, column_pairs: Mapping[str, str]
) -> DataFrame:
    """Compute the match rate of each pair of export columns, comparing ids exactly and amounts to the cent."""

    def compare_columns(column: str, other: str) -> dict[str, object]:
        left, right = F.col(column), F.col(other)
        equal_rows = F.count_if(
            equal_to_the_cent(left, right)
            if EXPORT_COLUMNS[column] == "double"
            else left == right
        )
        match_rate = ratio(equal_rows, F.count("*"))
        return {
            "column_name": column,
            "compared_with": other,
            "equal_rows": equal_rows,
            "equal_share": match_rate,
        }

    match_rates = export.select(
        stack_rows(
            compare_columns(column, other) for column, other in column_pairs.items()
        )
    )
    return match_rates.withColumn(
        "is_duplicate", zero_if_null("equal_share") > DUPLICATE_MATCH_THRESHOLD
    )


@job
def duplicate_column_probe(spark: SparkSession, data: Input) -> DataFrame:
    """Check which export columns duplicate another column and can be dropped."""
    return compute_column_match_rates(
        resolve_input_tables(spark, data)[ORDER_EXPORT],
        DUPLICATE_COLUMNS | CANDIDATE_DUPLICATE_COLUMNS,
    )


def profile_variation_by_grain(
    export: DataFrame, grain: str, columns: Sequence[str]
) -> DataFrame:
    """For each column, count the ``grain`` keys with more than one distinct value, ignoring null and NaN.

    A column varies if and only if its minimum and maximum differ, so no distinct count is needed.
    """
    variation_flags = {
        column: F.min(_nan_to_null(column)) != F.max(_nan_to_null(column))
        for column in columns
    }
    entities = (
        export.dropna(subset=grain).groupBy(grain).agg(*alias_columns(variation_flags))
    )
    counts = [
        {
            "grain": grain,
            "column_name": column,
            "entities": F.count("*"),
            "varying_entities": F.count_if(column),
        }
        for column in columns
    ]
    return entities.select(stack_rows(counts))


@job
def grain_probe(spark: SparkSession, data: Input) -> DataFrame:
    """Check whether columns vary within an order, customer or product, to distinguish measures from attributes."""
    export = resolve_input_tables(spark, data)[ORDER_EXPORT]
    profiles = union_all(
        profile_variation_by_grain(export, grain, columns)
        for grain, columns in GRAIN_CANDIDATES.items()
    )
    return profiles.withColumn("is_constant", F.col("varying_entities") == 0)


@job
def approx_export_cardinalities(spark: SparkSession, data: Input) -> DataFrame:
    """Estimate the cardinality of every export column in one pass, to identify keys and constant columns."""
    estimates = [
        {
            "column_name": column,
            "non_null_rows": F.count(column),
            "approx_distinct": distinct_estimate(column),
        }
        for column in EXPORT_COLUMNS
    ]
    return resolve_input_tables(spark, data)[ORDER_EXPORT].select(stack_rows(estimates))
