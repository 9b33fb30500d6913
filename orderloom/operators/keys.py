"""Deduplication by key, distinct counts and duplicate key detection.

These use aggregations rather than window functions: each task pre-aggregates to one row per key
before the shuffle, so a key that holds a third of all rows costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import zero_if_null
from orderloom.operators.frames import alias_columns, sums


def first_per_key(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Return the full row with the lowest ``order_column`` per key, keeping nulls. Null keys form one group."""
    return _select_row_per_key(df, keys, order_column, F.min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str, **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``order_column`` per key, plus any aggregates over the key's rows."""
    return _select_row_per_key(df, keys, order_column, F.max_by, **aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    agg_func: Callable[..., Column],
    **aggregates: Column
) -> DataFrame:
    non_key_struct = F.struct(*(column for column in df.columns if column not in keys))
    per_key_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, order_column).alias("chosen"),
        *alias_columns(aggregates)
    )
    return per_key_df.select(*keys, "chosen.*", *aggregates)


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], id_column: str, **totals: Column
) -> DataFrame:
    """Compute the exact ``distinct_ids`` count and any additive totals per group. Null counts as one ID.

    IDs are packed into bitmaps of 64 consecutive values. Sequential IDs therefore shuffle 1/64 as many
    rows as a plain distinct count, and sparse IDs shuffle at most as many.
    """
    bucket = F.shiftright(id_column, 6)
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        zero_if_null(F.col(id_column).bitwiseAND(63)).cast("int"),
    )
    bitmaps_df = df.groupBy(*by, bucket).agg(
        F.bit_or(bit).alias("word"), *alias_columns(totals)
    )
    return bitmaps_df.groupBy(*by).agg(
        F.sum(F.bit_count("word")).alias("distinct_ids"), *sums(totals)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(key).agg(F.count("*").alias("copies")).filter("copies > 1")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``identical``.

    Rows are grouped as a single struct. Grouping by the individual columns would reuse the partitioning
    of an upstream join, which would prevent Spark from splitting that join's skewed partitions.
    """
    counts_df = df.groupBy(F.struct(*df.columns).alias("version")).agg(
        F.count("*").alias("identical")
    )
    return counts_df.select("version.*", "identical")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether a column has multiple distinct values in a group, counting null."""
    value = F.struct(column)
    return F.min(value) != F.max(value)
