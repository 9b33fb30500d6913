"""Lookup joins that broadcast small lookup tables and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sketches import COUNT_ERROR, approx_most_frequent

# Tables up to this on-disk size are always broadcast. For larger ones, the cluster configuration decides.
SMALL_TABLE_BYTES = 2 * 2**20

# A key is hot once it reaches both this row fraction and this row count,
# so there are at most 1 / HOT_KEY_THRESHOLD hot keys.
HOT_KEY_THRESHOLD = 5 * COUNT_ERROR
MIN_HOT_ROWS = 100_000
NUM_SALTS = 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast on any cluster."""
    return estimate_size_bytes(lookup_df) <= SMALL_TABLE_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if it is small enough."""
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


@dataclass
class HotKeys:
    """Detects hot keys in the given columns, for salting joins of a DataFrame or those derived from it."""

    frame: DataFrame
    columns: Sequence[str]

    @cached_property
    def values(self) -> dict[str, list[int | None]]:
        """Hot keys per column, including null, computed in one pass that shuffles only sketches."""
        sketches = [
            approx_most_frequent(column, round(1 / HOT_KEY_THRESHOLD))
            for column in self.columns
        ]
        row_count, *top_counts = self.frame.agg(F.count("*"), *sketches).first()
        min_count = max(MIN_HOT_ROWS, HOT_KEY_THRESHOLD * row_count)
        return {
            column: [key for key, count in top_k if count >= min_count]
            for column, top_k in zip(self.columns, top_counts)
        }

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

        Only the lookup rows of hot keys are replicated, once per salt. A row's salt comes from its source
        partition ID. Unlike a row hash, this also distributes identical rows. Unlike a random salt, it
        ensures that a retried task sends its rows to the same partitions.
        """
        if is_broadcastable(lookup_df):
            return rows.join(F.broadcast(lookup_df), key, how)
        if key not in self.columns or not self.values[key]:
            return rows.join(lookup_df, key, how)
        salt_count = F.when(
            F.isnull(key) | F.col(key).isin(self.values[key]), NUM_SALTS
        ).otherwise(1)
        salted_df = rows.withColumn("salt", F.spark_partition_id() % salt_count)
        salted_lookup_df = lookup_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform a one-off lookup join, detecting and salting hot keys in ``rows`` as needed."""
    return HotKeys(rows, [key]).join(rows, lookup_df, key, how)
