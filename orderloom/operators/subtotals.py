"""Subtotals at multiple grouping levels, with exact distinct entity counts at each level.

``GROUPING SETS`` replicates every input row once per level before aggregating. With a distinct count,
all those copies are shuffled: 32 times the input for five columns. This module pre-aggregates first
and expands the much smaller result afterwards.

A grouping set is represented as a bitmask, with one bit per column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.labels import map_column_values
from orderloom.operators.frames import create_constant_rows, sums, union_all

# Maps each level name to its grouping columns.
Levels = Mapping[str, Sequence[str]]

LEVEL_COLUMN = "row_level"
GRAND_TOTAL_MASK = 0


def levels_with_total(by: Sequence[str]) -> Levels:
    """Return the grouping levels for one row per group plus a grand total row."""
    return {"member": by, "total": []}


def flag_total_row(df: DataFrame) -> DataFrame:
    """Replace ``row_level`` with a boolean ``is_total`` in a result grouped by ``levels_with_total``."""
    return df.withColumn(
        LEVEL_COLUMN, F.col(LEVEL_COLUMN) == "total"
    ).withColumnRenamed(LEVEL_COLUMN, "is_total")


def compute_subtotals(
    df: DataFrame,
    by: Sequence[str],
    levels: Levels,
    amounts: Sequence[str],
    entity_key: str | None = None,
    entity_counts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per ``row_level`` and group, with nulls in the columns outside that level.

    ``amounts`` are summed. Each ``entity_counts`` column must be 1 on rows whose entity should be counted
    and null otherwise. It yields a distinct count of ``entity_key`` per result row, with null counting as
    one entity. A level with no grouping columns produces a row even for empty input.
    """
    level_names = {
        sum(1 << by.index(column) for column in set(columns)): name
        for name, columns in levels.items()
    }
    masks = sorted(level_names)
    measure_columns = [*amounts, *entity_counts]
    if entity_counts:
        partials_df = _preaggregate_per_entity(
            df, by, masks, amounts, entity_key, entity_counts
        )
        count_aggs = [
            F.when(F.col("is_null"), F.max(name)).otherwise(F.sum(name)).alias(name)
            for name in entity_counts
        ]
        grouped = partials_df.withColumn("is_null", F.isnull(entity_key)).groupBy(
            "is_null", "varying", "mask", *by
        )
        aggregated_df = grouped.agg(*sums(amounts), *count_aggs)
    else:
        partials_df = df.withColumns(
            {"varying": F.lit(GRAND_TOTAL_MASK), "mask": F.lit(GRAND_TOTAL_MASK)}
        )
        aggregated_df = partials_df.groupBy("varying", "mask", *by).agg(
            *sums(measure_columns)
        )

    def matches_on_varying_columns(mask: Column) -> Column:
        return (
            mask.bitwiseXOR(F.col("mask")).bitwiseAND(F.col("varying"))
            == GRAND_TOTAL_MASK
        )

    expanded_df = _expand_grouping_sets(
        aggregated_df, by, F.filter(F.lit(masks), matches_on_varying_columns)
    )
    if GRAND_TOTAL_MASK in masks:
        expanded_df = union_all(
            [
                expanded_df,
                create_constant_rows(df.sparkSession, [{"mask": GRAND_TOTAL_MASK}]),
            ]
        )
    result_df = expanded_df.groupBy("mask", *by).agg(*sums(measure_columns))
    return result_df.select(
        map_column_values("mask", level_names).alias(LEVEL_COLUMN),
        *by,
        *measure_columns,
    )


def _preaggregate_per_entity(
    df: DataFrame,
    by: Sequence[str],
    masks: Sequence[int],
    amounts: Sequence[str],
    entity_key: str,
    entity_counts: Sequence[str],
) -> DataFrame:
    """Pre-aggregate each entity's rows over the grouping columns that vary within that entity.

    An entity's count is additive over any column in which it has a single value. Its rows are therefore
    replicated only for levels that differ in its ``varying`` columns: an order whose lines differ only
    in category needs two copies, regardless of the number of levels.

    The input must have one row per entity and group, which bounds each window partition. Only the null
    entity can occur in any number of groups, so it is split into hash buckets. These are treated as
    varying in every column and must be merged by the caller.
    """
    all_columns_mask = (1 << len(by)) - 1
    bucketed_df = df.withColumn("piece", F.when(F.isnull(entity_key), F.hash(*by)))
    entity_window = Window.partitionBy(entity_key, "piece")
    diff_mask = sum(
        F.when(F.equal_null(column, f"anchor.{column}"), 0).otherwise(1 << bit)
        for bit, column in enumerate(by)
    )
    with_anchor_df = bucketed_df.withColumn(
        "anchor", F.first(F.struct(*by)).over(entity_window)
    )
    varying_mask = F.when(F.isnull(entity_key), all_columns_mask).otherwise(
        F.bit_or(diff_mask).over(entity_window)
    )
    with_varying_df = with_anchor_df.withColumn("varying", varying_mask)

    constant_mask = all_columns_mask - F.col("varying")
    distinct_masks = F.array_distinct(
        F.transform(F.lit(masks), lambda mask: mask.bitwiseOR(constant_mask))
    )
    required_masks = F.when(
        F.col("varying") == GRAND_TOTAL_MASK, F.array(constant_mask)
    ).otherwise(distinct_masks)
    expanded_df = _expand_grouping_sets(with_varying_df, by, required_masks)
    count_aggs = [F.max(name).alias(name) for name in entity_counts]
    return expanded_df.groupBy(entity_key, "piece", "varying", "mask", *by).agg(
        *sums(amounts), *count_aggs
    )


def _expand_grouping_sets(df: DataFrame, by: Sequence[str], masks: Column) -> DataFrame:
    """Replicate each row once per mask in an array, setting grouping columns outside that ``mask`` to null."""
    masked_columns = {
        column: F.when(F.getbit("mask", F.lit(bit)) == 1, F.col(column))
        for bit, column in enumerate(by)
    }
    return df.withColumn("mask", F.explode(masks)).withColumns(masked_columns)
