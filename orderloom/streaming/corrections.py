"""Convert a stream of upserts into inserts and retractions that can be summed into running aggregates.

Spark's streaming aggregations can keep the latest row per key, but do not expose the row it replaced. The latest
rows are therefore stored in a table partitioned by key range, and each batch is compared with the affected ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.running import persisted
from orderloom.streaming.sinks import RunningTable


class LatestRows:
    """Track the highest-version row per key in ``stream_df``. Keys and versions must be non-null.

    Change rows have the stream's columns plus a ``sign``: 1 for a key's new latest row, and -1 for the row it
    replaces. ``to_deltas`` converts them into input for a running aggregate table. Stale and duplicate rows are
    ignored, so arrival order does not matter.
    """

    def __init__(
        self,
        target: Warehouse,
        name: str,
        stream_df: DataFrame,
        keys: Sequence[str],
        version_column: str,
        to_deltas: Callable[[DataFrame], DataFrame],
    ):
        self.stream = stream_df
        self.keys = list(keys)
        self.version = version_column
        self.weigh = to_deltas
        agg_exprs = {
            column: F.max_by(column, version_column)
            for column in stream_df.columns
            if column not in keys
        }
        self.table = RunningTable(target, name, stream_df, keys, agg_exprs, grows=True)

    def weighed(self) -> DataFrame:
        """Return a stream with the same schema as the deltas."""
        return self.weigh(self.stream.withColumn("sign", F.lit(1)))

    def merge(
        self, aggregate_table: RunningTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch's deltas into the aggregate table, then upsert its rows into the latest-row table.

        This order makes retries idempotent: a replayed batch is either already aggregated or yields the same changes.
        """
        self.table.target.recover(self.table.name)
        with persisted(self.table.folded(batch_df)) as updates_df:
            aggregate_table.merge(self.weigh(self.changes(updates_df)), batch_id)
            self.table.merge(updates_df, batch_id)

    def changes(self, updates_df: DataFrame) -> DataFrame:
        """Return the inserts and retractions for ``updates_df``, which must have unique keys."""

        def to_signed_struct(df: DataFrame, sign: int, name: str) -> DataFrame:
            return df.select(
                *self.keys,
                F.struct(*self.table.folds, F.lit(sign).alias("sign")).alias(name)
            )

        joined_df = to_signed_struct(updates_df, 1, "new").join(
            to_signed_struct(self.table.near(updates_df), -1, "old"), self.keys, "left"
        )
        changed_df = joined_df.filter(
            F.isnull("old") | (F.col("new")[self.version] > F.col("old")[self.version])
        )
        return changed_df.select(*self.keys, F.inline(F.array("new", "old"))).dropna(
            subset="sign"
        )
