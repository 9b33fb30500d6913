"""Tables partitioned by key range, so an upsert reads and rewrites only the affected partitions.

IDs mostly increase over time, so the rows of a new export fall into a few ranges of a large table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.labels import isin_integers
from orderloom.functions.numbers import zero_if_null
from orderloom.operators.joins import estimate_size_bytes
from orderloom.sources.folders import list_folder
from orderloom.sources.warehouse import KEY_RANGE, Warehouse

# A range holds blocks of 2^24 consecutive keys. Range IDs wrap around, so sparse keys cannot create extra partitions.
RANGE_BITS = 24

# A table uses the fewest ranges that keep their average size below this limit, and is rewritten when it needs more.
RANGE_COUNTS = (16, 256, 4096)
RANGE_BYTES = 2**30

MAX_FILES_PER_TASK = 256


def key_range(key: str, num_ranges: int) -> Column:
    """Return the range ID for an integer key. Null keys map to range 0."""
    return F.pmod(F.shiftright(zero_if_null(key), RANGE_BITS), F.lit(num_ranges))


def is_clustered_by_range(
    rows: DataFrame, key: str, num_ranges: int = RANGE_COUNTS[-1]
) -> bool:
    """Return whether each Spark partition spans few enough ranges to write at most ``MAX_FILES_PER_TASK`` files."""
    range_counts_df = (
        rows.select(F.spark_partition_id().alias("task"), key_range(key, num_ranges))
        .distinct()
        .groupBy("task")
        .count()
    )
    return (
        num_ranges <= MAX_FILES_PER_TASK
        or range_counts_df.filter(F.col("count") > MAX_FILES_PER_TASK).isEmpty()
    )


class RangePartitionedTable:
    """A single upsert into a table whose current rows are ``existing_df``. For the first upsert, any source works."""

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, existing_df: DataFrame
    ):
        self.warehouse = warehouse
        self.name = name
        self.key = key
        self.stored = existing_df
        partitions = list_folder(warehouse.spark, warehouse.path(name), f"{KEY_RANGE}*")
        existing_ranges = (
            int(partitions[0].removeprefix(KEY_RANGE).partition("=")[0])
            if partitions
            else 0
        )
        required_ranges = max(
            existing_ranges, estimate_size_bytes(existing_df) // RANGE_BYTES
        )
        self.ranges = next(
            (count for count in RANGE_COUNTS if count >= required_ranges),
            RANGE_COUNTS[-1],
        )
        self.column = f"{KEY_RANGE}{self.ranges}"
        self.is_in_ranges = self.ranges == existing_ranges

    def near(self, changes_df: DataFrame) -> DataFrame:
        """Return the existing rows in the affected partitions, or all rows if the table needs repartitioning.

        Range IDs are collected to the driver so that Spark can prune the other partitions.
        """
        if not self.is_in_ranges:
            return self.stored
        affected_ranges = [
            range_id
            for (range_id,) in changes_df.select(key_range(self.key, self.ranges))
            .distinct()
            .collect()
        ]
        partitioned_df = self.warehouse.read_partitions(
            self.name, f"{self.stored.schema.toDDL()}, {self.column} bigint"
        )
        return partitioned_df.filter(isin_integers(self.column, affected_ranges)).drop(
            self.column
        )

    def replace(self, rows: DataFrame, tag: str = "", gather: bool = True) -> None:
        """Overwrite the rows returned by ``near`` with ``rows`` in a single commit.

        Set ``gather`` to shuffle rows that are not clustered by range. This also splits ranges too large for one task.
        """
        with_range_df = rows.withColumn(self.column, key_range(self.key, self.ranges))
        clustered_df = (
            with_range_df.hint("rebalance", self.column) if gather else with_range_df
        )
        self.warehouse.write_partitions(
            self.name, clustered_df, self.column, keep_others=self.is_in_ranges, tag=tag
        )
