"""Helpers for aliasing columns and reshaping DataFrames."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(values: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, keeping the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``stack`` expression for ``select`` that expands each input row into one row per mapping.

    A column must have the same type in every mapping. If the columns are aggregates, the whole
    DataFrame is aggregated first, in a single pass.
    """
    rows = list(rows)
    names = list(rows[0])
    return F.stack(
        F.lit(len(rows)), *(F.lit(row[name]) for row in rows for name in names)
    ).alias(*names)


def create_constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as placeholder rows for a report with empty input."""
    return spark.range(1, numPartitions=1).select(stack_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
