"""Idempotent streaming sinks that apply each micro-batch exactly once, even if it is replayed after a restart."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import alias_columns
from orderloom.sources.key_ranges import RangePartitionedTable
from orderloom.sources.warehouse import STREAM_BATCH, Warehouse
from orderloom.streaming.running import persisted

APPENDED = "appended"


def _empty_dataframe(target: Warehouse, schema: StructType | str) -> DataFrame:
    return target.spark.createDataFrame([], schema).filter(F.lit(False))


def append_batch(
    target: Warehouse, name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch to a table. A replayed batch overwrites its own partition, so no rows are duplicated."""
    target.recover(name)
    if name in target and target.tag(name) != APPENDED:
        raise ValueError(
            f"{name} in {target.root} was written by another job; give the stream an output of its own"
        )
    with_batch_id = batch_df.withColumn(STREAM_BATCH, F.lit(batch_id))
    target.write_partitions(
        name, with_batch_id, STREAM_BATCH, keep_others=True, tag=APPENDED
    )


def read_appended_rows(target: Warehouse, name: str, schema: str) -> DataFrame:
    """Return the rows appended so far, or an empty DataFrame before the first batch."""
    return (
        target.read(name, schema)
        if name in target
        else _empty_dataframe(target, schema)
    )


@dataclass(frozen=True)
class RunningTable:
    """Aggregate table with one row per key, updated incrementally from batches with the schema of ``stream``.

    Each expression in ``folds`` must be able to re-aggregate its own output column (e.g. sum or max), so
    stored and new rows can be aggregated together. ``finish`` can then add derived columns and drop fully
    retracted rows. Set ``grows`` for tables that scale with order volume: they are range-partitioned on
    the first key, and each batch rewrites only the affected partitions.
    """

    target: Warehouse
    name: str
    stream: DataFrame
    keys: Sequence[str]
    folds: Mapping[str, Column]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    grows: bool = False

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        schema = self.finish(self.folded(self.stream)).schema
        return (
            self.target.read(self.name, schema)
            if self.name in self.target
            else _empty_dataframe(self.target, schema)
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the range partitions that may contain the keys in ``df``."""
        return self._ranged().near(df)

    def has_merged(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last batch committed to the table."""
        self.target.recover(self.name)
        return self.target.tag(self.name) == str(batch_id)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, skipping it if it is already committed."""
        if self.has_merged(batch_id):
            return
        if not self.grows:
            self.target.write(
                self.name, self._merged(self.current(), batch_df), tag=str(batch_id)
            )
            return
        with persisted(self.folded(batch_df)) as aggregated_df:
            table = self._ranged()
            table.replace(
                self._merged(table.near(aggregated_df), aggregated_df), str(batch_id)
            )

    def folded(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return df.groupBy(*self.keys).agg(*alias_columns(self.folds))

    def _ranged(self) -> RangePartitionedTable:
        return RangePartitionedTable(
            self.target, self.name, self.keys[0], self.current()
        )

    def _merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        columns = [*self.keys, *self.folds]
        return self.finish(
            self.folded(stored_df.select(*columns).union(batch_df.select(*columns)))
        )
