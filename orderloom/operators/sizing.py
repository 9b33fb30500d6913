"""Scale a plan's parallelism with its input, so that the data each task sorts or hashes stays bounded.

A session has a fixed shuffle partition count, coalesces partitions by compressed size, and broadcasts a table
based on its file size, which can be a twentieth of its in-memory size. An explicit ``repartition`` would lose
the map-side aggregation that mitigates key skew. Large plans therefore run in an isolated session with their
own configuration, leaving the caller's session unchanged.
"""

import math
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import is_broadcastable
from orderloom.session import create_isolated_session
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import TableSource, Warehouse

ROWS_PER_TASK = 250_000

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
LARGE_PLAN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Small lookup tables have an explicit broadcast hint, which still applies.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame bound to the given session."""
    view_name = f"orderloom_plan_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache the original DataFrame.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@dataclass
class Workload:
    """Tunes parallelism for plans whose shuffle size grows with a table's row count."""

    table: DataFrame

    @cached_property
    def rows(self) -> int:
        """The table's exact row count, since compressed file size is a poor proxy for it."""
        return self.table.count()

    @property
    def is_large(self) -> bool:
        """Whether the table has too many rows for a single task. If not, no tuning is needed."""
        return self.rows > ROWS_PER_TASK

    @cached_property
    def _session(self) -> SparkSession:
        session = create_isolated_session(self.table.sparkSession)
        configured_partitions = [
            int(session.conf.get(name) or 0) for name in SHUFFLE_PARTITION_KEYS
        ]
        num_partitions = max(
            math.ceil(self.rows / ROWS_PER_TASK), *configured_partitions
        )
        for name, value in (
            LARGE_PLAN_SETTINGS | dict.fromkeys(SHUFFLE_PARTITION_KEYS, num_partitions)
        ).items():
            session.conf.set(name, value)
        return session

    def sized(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame for writing with bounded task sizes. The result may belong to another session."""
        return _rebind_to_session(self._session, df) if self.is_large else df

    def staged(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame with bounded write and read task sizes. The result stays in the original session."""
        staged_df = staged(self.sized(df))
        return (
            _rebind_to_session(df.sparkSession, staged_df)
            if self.is_large
            else staged_df
        )


def scan_with_bounded_splits(tables: TableSource, name: str) -> DataFrame:
    """Read a table with bounded input splits, since a task that groups or shuffles its split holds it in memory.

    Spark splits files using the configuration of the session that opened them, whichever session runs the plan,
    so a large table is opened in an isolated session. Row groups are never split, and caller-supplied DataFrames
    keep their partitioning.
    """
    df = tables[name]
    if not isinstance(tables, Warehouse) or is_broadcastable(df):
        return df
    spark = tables.spark
    num_splits = math.ceil(df.count() / ROWS_PER_TASK)
    configured_partitions = spark.conf.get(MIN_PARTITIONS_KEY) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism"
    )
    if num_splits <= int(
        configured_partitions or spark.sparkContext.defaultParallelism
    ):
        return df
    session = create_isolated_session(spark)
    session.conf.set(MIN_PARTITIONS_KEY, num_splits)
    return _rebind_to_session(spark, tables.in_session(session)[name])
