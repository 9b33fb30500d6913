"""Spark jobs that check the star schema's primary and foreign key constraints, which a database would enforce."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.labels import concat_matching_names, map_column_values
from orderloom.functions.numbers import zero_if_null, total
from orderloom.jobs import job
from orderloom.operators.frames import (
    alias_columns,
    create_constant_rows,
    stack_rows,
    union_all,
)
from orderloom.operators.joins import (
    skew_aware_join,
    broadcast_if_small,
    is_broadcastable,
)
from orderloom.operators.keys import (
    count_distinct_ids,
    deduplicate_with_counts,
    find_duplicate_keys,
    has_multiple_values,
)
from orderloom.schema.star import FACT, STAR_TABLES, Table
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import Input, TableSource, resolve_input_tables


def count_duplicate_keys(star: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return ``row_count`` and ``duplicate_keys`` (rows minus distinct keys) per table. Null counts as one key."""
    tables_by_index = dict(enumerate(tables))
    keys = union_all(
        star[t.name].select(F.lit(index), t.key).toDF("table_no", "key")
        for index, t in tables_by_index.items()
    )
    key_counts = count_distinct_ids(keys, ["table_no"], "key", row_count=F.count("*"))
    placeholder_rows = [
        {"table_no": index, "distinct_ids": 0, "row_count": 0}
        for index in tables_by_index
    ]
    all_counts = key_counts.unionByName(
        create_constant_rows(keys.sparkSession, placeholder_rows)
    )
    table_name = map_column_values(
        "table_no", {index: table.name for index, table in tables_by_index.items()}
    )
    return all_counts.groupBy(table_name.alias("table_name")).agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("distinct_ids")).alias("duplicate_keys"),
    )


def find_missing_references(
    rows: DataFrame,
    table: Table,
    star: TableSource,
    null_is_a_key: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the ``row_count`` and aggregates of orphan rows per ``source_column`` and ``missing_key``.

    A null foreign key counts as missing unless ``null_is_a_key`` is set and the dimension has a null key.
    For large dimensions, rows are pre-aggregated by foreign key before the join, which also removes skew.
    Broadcastable dimensions are all checked in a single pass, and only orphan rows are aggregated.
    """
    agg_exprs = alias_columns({"row_count": F.count("*"), **aggregates})

    def get_dimension_keys(column: str) -> DataFrame:
        dimension = table.foreign_keys[column]
        return broadcast_if_small(
            star[dimension.name].select(F.col(dimension.key).alias("member"))
        )

    def matches_key(value: Column) -> Column:
        return (
            value.eqNullSafe(F.col("member"))
            if null_is_a_key
            else value == F.col("member")
        )

    def check_large_dimension(column: str) -> DataFrame:
        aggregated = rows.groupBy(F.col(column).alias("missing_key")).agg(*agg_exprs)
        missing = aggregated.join(
            get_dimension_keys(column), matches_key(F.col("missing_key")), "left_anti"
        )
        return missing.withColumn("source_column", F.lit(column))

    def check_small_dimensions(columns: list[str]) -> DataFrame:
        missing_flags = {
            f"lacks_{c}": ~get_dimension_keys(c)
            .filter(matches_key(F.col(f"source.{c}").outer()))
            .exists()
            for c in columns
        }
        orphan_rows = (
            rows.alias("source")
            .withColumns(missing_flags)
            .filter(" OR ".join(missing_flags))
        )
        key_checks = [
            {"source_column": c, "missing_key": F.col(c), "lacks": F.col(f"lacks_{c}")}
            for c in columns
        ]
        return (
            orphan_rows.select("*", stack_rows(key_checks))
            .filter("lacks")
            .groupBy("source_column", "missing_key")
            .agg(*agg_exprs)
        )

    broadcast_columns = [
        column
        for column in table.foreign_keys
        if is_broadcastable(get_dimension_keys(column))
    ]
    large_dim_results = [
        check_large_dimension(column)
        for column in table.foreign_keys
        if column not in broadcast_columns
    ]
    return union_all(
        [check_small_dimensions(broadcast_columns), *large_dim_results]
        if broadcast_columns
        else large_dim_results
    )


def build_integrity_summary(star: TableSource) -> DataFrame:
    """Return per-table counts of rows, columns, duplicate keys and orphan references from the fact table."""
    referenced_table = map_column_values(
        "source_column",
        {column: table.name for column, table in FACT.foreign_keys.items()},
    )
    missing = find_missing_references(star[FACT.name], FACT, star, null_is_a_key=True)
    orphan_counts = missing.groupBy(referenced_table.alias("table_name")).agg(
        F.sum("row_count").alias("orphans")
    )
    counts = count_duplicate_keys(star, STAR_TABLES.values()).join(
        orphan_counts, "table_name", "left"
    )
    return counts.select(
        "table_name",
        "row_count",
        map_column_values(
            "table_name", {name: len(star[name].columns) for name in STAR_TABLES}
        ).alias("column_count"),
        "duplicate_keys",
        F.when(F.col("table_name") != FACT.name, zero_if_null("orphans")).alias(
            "orphan_references"
        ),
    )


@job
def star_inventory(spark: SparkSession, data: Input) -> DataFrame:
    """Count each star schema table's rows, columns, duplicate keys and orphan references from the fact table."""
    return build_integrity_summary(resolve_input_tables(spark, data))


@job
def duplicate_line_keys(spark: SparkSession, data: Input) -> DataFrame:
    """List duplicate line IDs, distinguishing exact duplicates from conflicting versions.

    Duplicates are detected on the key column alone, so only their rows are compared in full.
    """
    fact = resolve_input_tables(spark, data)[FACT.name]
    versions = deduplicate_with_counts(
        skew_aware_join(
            fact, staged(find_duplicate_keys(fact, FACT.key)), FACT.key, "inner"
        )
    )
    return versions.groupBy(FACT.key, "copies").agg(
        F.count("*").alias("versions"),
        concat_matching_names(
            {column: has_multiple_values(column) for column in FACT.attributes}
        ).alias("differing_columns"),
    )


@job
def orphan_references(spark: SparkSession, data: Input) -> DataFrame:
    """List the values that violate a foreign key constraint, with the affected row count and sales."""
    star = resolve_input_tables(spark, data)

    def find_orphans(table: Table) -> DataFrame:
        sales = {"affected_sales": total("sales")} if table is FACT else {}
        missing = find_missing_references(star[table.name], table, star, **sales)
        return missing.select(F.lit(table.name).alias("source_table"), "*")

    return union_all(
        find_orphans(table) for table in STAR_TABLES.values() if table.foreign_keys
    )
