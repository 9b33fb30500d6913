"""Train/test split grouped by order and stratified by the late label.

Lines in an order usually share an outcome, so a line-level split would leak labels into the test set.
A plain hash split on order id also fails when order sizes are skewed. Instead, orders are hashed into a
fixed number of buckets per stratum (no, all or some lines late), and whole buckets are selected until
both classes reach the test fraction. Only per-bucket line counts are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.labels import isin_integers
from orderloom.jobs import job
from orderloom.operators.frames import sums
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.sizing import Workload, scan_with_bounded_splits
from orderloom.prediction.features import label
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Input, resolve_input_tables

TEST_FRACTION = 0.2
SEED = 42
NUM_SPLIT_BUCKETS = 2048


def select_holdout_buckets(
    counts_by_bucket: dict[int, np.ndarray], share: float
) -> list[int]:
    """Greedily select buckets holding about ``share`` of each class, given their (late, other) line counts.

    The first pass selects every bucket that fits within the remaining quota. The second accepts buckets
    that overshoot in one class if they reduce the overall distance to the target fraction.
    """
    candidates = dict(sorted(counts_by_bucket.items()))
    class_sizes = sum(candidates.values(), np.zeros(2))
    weights = 1 / np.maximum(class_sizes, 1)
    remaining_quota = share * class_sizes

    def fits_quota(counts: np.ndarray) -> bool:
        return (counts <= remaining_quota).all()

    def reduces_error(counts: np.ndarray) -> bool:
        return np.linalg.norm((remaining_quota - counts) * weights) < np.linalg.norm(
            remaining_quota * weights
        )

    selected = []
    for should_select in (fits_quota, reduces_error):
        for bucket in list(candidates):
            if should_select(candidates[bucket]):
                remaining_quota -= candidates.pop(bucket)
                selected.append(bucket)
    return selected


def with_holdout_flag(
    fact: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag to the fact table, assigned per order, or per line where ``order_id`` is null."""
    if not 0 < share < 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {share}")
    lines = fact.withColumn("unit", F.coalesce("order_id", "order_item_id"))
    unit_counts = lines.groupBy("unit").agg(
        F.sum(label()).alias("late"), F.sum(1 - label()).alias("other")
    )
    stratum = F.when(F.col("late") == 0, 0).when(F.col("other") == 0, 1).otherwise(2)
    bucket_id = (
        3 * F.pmod(F.xxhash64(F.lit(seed), "unit"), F.lit(NUM_SPLIT_BUCKETS)) + stratum
    )
    units = Workload(fact).staged(unit_counts.withColumn("cell", bucket_id))

    bucket_counts = units.groupBy("cell").agg(*sums(["late", "other"])).collect()
    test_buckets = select_holdout_buckets(
        {bucket: np.array(counts) for bucket, *counts in bucket_counts}, share
    )
    test_units = units.filter(isin_integers("cell", test_buckets)).select(
        "unit", F.lit(True).alias("held_out")
    )
    return (
        skew_aware_join(lines, test_units, "unit", "left")
        .fillna({"held_out": False})
        .drop("unit")
    )


@job
def holdout_split(
    spark: SparkSession, data: Input, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign every line to the training or holdout set, independently of row order and file layout."""
    fact = scan_with_bounded_splits(resolve_input_tables(spark, data), FACT.name)
    split_df = with_holdout_flag(fact, share, seed).select(
        "order_item_id", "order_id", label(), "held_out"
    )
    workload = Workload(fact)
    return workload.staged(split_df) if workload.is_large else split_df
