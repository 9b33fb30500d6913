"""Merge a new export into existing tables.

The first merge copies a table from the input to the output, partitioned by key range. Later merges
read and rewrite only the partitions that cover the export's keys, and the changes are committed when
the write completes. An interrupted merge can therefore safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.errors import expect_equal
from orderloom.functions.dates import EXPORT_DATE_FORMAT, DateFormats
from orderloom.jobs import job
from orderloom.operators.frames import create_constant_rows
from orderloom.operators.joins import (
    skew_aware_join,
    broadcast_if_small,
    is_broadcastable,
)
from orderloom.operators.keys import latest_per_key, find_duplicate_keys
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.plans.etl.star_tables import first_members
from orderloom.schema.export import ORDER_EXPORT
from orderloom.schema.star import DIM_ORDER, DIMENSIONS, FACT, Table
from orderloom.sources.folders import staged
from orderloom.sources.key_ranges import RangePartitionedTable, is_clustered_by_range
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

# Column that records the merge action applied to each row.
ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Insert-only dimensions. Orders can change after loading, so they are upserted instead.
EXTENDED_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension is not DIM_ORDER
)


def get_current_table(
    table: Table, source: TableSource, target: Warehouse
) -> RangePartitionedTable:
    """Return the target table, falling back to the source table before the first merge."""
    target.recover(table.name)
    return RangePartitionedTable(
        target,
        table.name,
        table.key,
        (target if table.name in target else source)[table.name],
    )


def upsert(
    table: Table, lines: DataFrame, source: TableSource, target: Warehouse
) -> DataFrame:
    """Upsert each key's latest typed line, replacing all its rows. Return the changes with their ``merge_action``.

    Changes are written to ``merged_into_<table>`` and lines with a null key to ``keyless_<table>``. An order
    identical to its existing row is not a change. Only keys are joined to the existing rows, and they are staged
    so their size is known: if they are small enough to broadcast, no existing rows are shuffled.
    """
    key = table.key
    current_table = get_current_table(table, source, target)
    incoming = lines.select("export_row", *table.columns)
    latest = staged(latest_per_key(incoming.dropna(subset=key), [key], "export_row"))

    comparison_value = (
        F.struct(*table.attributes) if table is DIM_ORDER else F.lit(True)
    )
    matched = skew_aware_join(
        current_table.near(latest), latest.select(key), key, "left_semi"
    )
    candidates = latest.join(
        matched.select(key, comparison_value.alias("before")).distinct(), key, "left"
    )
    if table is DIM_ORDER:
        candidates = candidates.filter(~comparison_value.eqNullSafe(F.col("before")))
    changes = candidates.withColumn(
        ACTION, F.when(F.isnull("before"), INSERTED).otherwise(UPDATED)
    ).drop("before")
    audit_tables = {
        f"merged_into_{table.name}": changes,
        f"keyless_{table.name}": incoming.filter(F.isnull(key)),
    }
    changes, _ = target.write_all(audit_tables).values()

    updated_keys = staged(changes.filter(F.col(ACTION) == UPDATED).select(key))
    unchanged = skew_aware_join(
        current_table.near(changes), updated_keys, key, "left_anti"
    )
    merged = changes.select(*table.columns).unionByName(unchanged)
    current_table.replace(
        merged,
        gather=not (
            is_broadcastable(updated_keys)
            and is_clustered_by_range(merged, key, current_table.ranges)
        ),
    )
    return changes


def _merged(
    spark: SparkSession,
    data: Input,
    output: Output,
    table: Table,
    date_formats: DateFormats,
) -> DataFrame:
    """Upsert the export and return the full table as written, with each row's merge action."""
    source = resolve_input_tables(spark, data)
    target = resolve_output_warehouse(spark, output)
    changes = upsert(
        table, to_typed_lines(source[ORDER_EXPORT], date_formats), source, target
    )
    with_actions = skew_aware_join(
        target[table.name], changes.select(table.key, ACTION), table.key, "left"
    )
    return with_actions.fillna({ACTION: KEPT})


@job
def merge_export_into_fact(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Upsert the export into the fact table: each line's latest row replaces all existing rows with its ID."""
    return _merged(spark, data, output, FACT, date_formats).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date_key",
        "delivery_status",
        "order_item_quantity",
        "days_shipping_real",
        "sales",
        "order_item_profit",
        ACTION,
    )


@job
def merge_export_into_orders(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Upsert each order's latest exported state so that settlement reports reflect status changes.

    An order counts as updated only if one of its attributes differs from the existing row.
    """
    return _merged(spark, data, output, DIM_ORDER, date_formats)


def extend_dimension(
    table: Table, lines: DataFrame, source: TableSource, target: Warehouse
) -> dict[str, int]:
    """Insert new dimension members from the typed lines and return row counts. Fail on duplicate keys before writing."""
    dimension = get_current_table(table, source, target)
    incoming = staged(
        first_members(lines, table).dropna(subset=table.key).select(*table.columns)
    )
    existing_members = dimension.near(incoming).join(
        broadcast_if_small(incoming.select(table.key)), table.key, "left_semi"
    )
    new_members = staged(incoming.join(existing_members, table.key, "left_anti"))
    initial_count = dimension.stored.count()
    inserted_count = new_members.count()

    merged = dimension.near(new_members).unionByName(new_members)
    expect_equal(
        f"repeated keys in {table.name}",
        find_duplicate_keys(merged, table.key).count(),
        0,
    )
    if table.grows:
        dimension.replace(merged)
    else:
        target.write(table.name, merged)
    return {
        "rows_before": initial_count,
        "known_keys": incoming.count() - inserted_count,
        "added_rows": inserted_count,
        "rows_after": target[table.name].count(),
    }


@job
def add_new_dimension_members(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Insert the export's new customers, products, categories, departments and dates; leave existing members unchanged."""
    source = resolve_input_tables(spark, data)
    target = resolve_output_warehouse(spark, output)
    lines = to_typed_lines(source[ORDER_EXPORT], date_formats)

    def insert_new_members(table: Table) -> dict[str, object]:
        counts = extend_dimension(table, lines, source, target)
        return {"table_name": table.name} | {
            name: F.lit(count).cast("bigint") for name, count in counts.items()
        }

    return target.write(
        "new_members_report",
        create_constant_rows(
            spark, run_concurrently(spark, insert_new_members, EXTENDED_DIMENSIONS)
        ),
    )
