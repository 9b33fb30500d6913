"""Fixed-size sketch aggregates for approximate distinct counts and top-k values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets: at most 16 KB per sketch, and a standard error of about 0.8%.
SKETCH_BITS = 14

# With this many counters, the error in a value's estimated count is below COUNT_ERROR times the row count.
MAX_TRACKED_VALUES = 5000
COUNT_ERROR = 0.001


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, SKETCH_BITS)


def merged_distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def distinct_estimate(column: str) -> Column:
    """Estimate the number of distinct non-null values in a column of any type.

    Values are hashed first, because the sketch does not support doubles and ignores empty strings.
    """
    return F.hll_sketch_estimate(
        distinct_sketch(F.when(F.isnotnull(column), F.xxhash64(column)))
    )


def approx_most_frequent(column: str, k: int) -> Column:
    """Return the ``k`` most frequent values, including null, as an array of ``item`` and estimated ``count``."""
    return F.call_function("approx_top_k", column, F.lit(k), F.lit(MAX_TRACKED_VALUES))
