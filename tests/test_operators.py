"""Tests for the generic operators, using brute-force reference results and skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.keys import count_distinct_ids, first_per_key, latest_per_key
from orderloom.operators.ranking import with_running_total
from orderloom.operators.subtotals import (
    _preaggregate_per_entity,
    compute_subtotals,
    levels_with_total,
)
from tests.comparing import assert_rows_equal, physical_plan


def test_deduplication_keeps_whole_rows_and_null_keys(spark):
    rows = [
        (1, 5, "b", "x"),
        (1, 2, None, "y"),
        (1, 9, "c", None),
        (None, 4, "d", "z"),
        (None, 3, "e", None),
    ]
    df = spark.createDataFrame(rows, "key int, position int, one string, other string")
    assert_rows_equal(first_per_key(df, ["key"], "position"), [rows[1], rows[4]])
    assert_rows_equal(
        latest_per_key(df, ["key"], "position", rows=F.count("*")),
        [(*rows[2], 3), (*rows[3], 2)],
    )


def test_distinct_count_is_exact_for_sequential_sparse_and_extreme_ids(spark):
    rng = random.Random(0)
    ids = [
        *range(-130, 130),
        *(rng.getrandbits(62) for _ in range(100)),
        -(2**63),
        2**63 - 1,
        None,
    ]
    rows = [(rng.choice(["a", None]), rng.choice(ids)) for _ in range(1500)] + [
        ("b", entity_id) for entity_id in ids
    ]
    df = spark.createDataFrame(rows, "name string, id bigint")
    expected = [
        (
            name,
            len({entity_id for row_name, entity_id in rows if row_name == name}),
            row_count,
        )
        for name, row_count in Counter(name for name, _ in rows).items()
    ]
    assert_rows_equal(
        count_distinct_ids(df, ["name"], "id", rows=F.count("*")), expected
    )


@pytest.fixture
def lopsided(spark, configure, monkeypatch):
    """Return a skewed DataFrame (a third of the keys are 7, a third null) and a lookup too large to broadcast."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    skewed_df = spark.range(6 * joins.MIN_HOT_ROWS, numPartitions=32).select(
        key.alias("key")
    )
    return skewed_df, spark.range(7, 90_000, 2).select(
        row_id.alias("key"), (-row_id).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    salted_df = joins.skew_aware_join(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.count() == unsalted_df.count()
        and salted_df.exceptAll(unsalted_df).isEmpty()
    )


def test_salting_distributes_hot_keys_with_identical_rows(lopsided):
    skewed_df, lookup_df = lopsided
    hot_keys = joins.HotKeys(skewed_df, ["key"])
    assert set(hot_keys.values["key"]) == {7, None}
    partition_sizes = (
        hot_keys.join(skewed_df, lookup_df, "key", "left")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < skewed_df.count() / 4


def test_lookup_is_broadcast_only_when_measured_size_is_small(lopsided):
    skewed_df, lookup_df = lopsided
    assert "Broadcast" not in physical_plan(
        joins.skew_aware_join(skewed_df, lookup_df, "key", "left")
    )
    assert "Broadcast" in physical_plan(
        joins.skew_aware_join(skewed_df, lookup_df.limit(10), "key", "left")
    )


def test_running_totals_continue_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [(key, rng.randrange(5)) for key in range(500)]
    df = spark.createDataFrame(rows, "key int, amount int")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in sorted_rows))
    expected = [
        (*row, rank, total, totals[-1])
        for rank, (row, total) in enumerate(zip(sorted_rows, totals), start=1)
    ]
    assert_rows_equal(
        with_running_total(df, [F.desc("amount"), F.asc("key")], "amount"), expected
    )


@pytest.mark.parametrize(
    "levels",
    [
        {
            "".join(subset): subset
            for size in range(4)
            for subset in combinations("abc", size)
        },
        {"a": "a", "bc": "bc"},
        {"abc": "abc", "total": ""},
    ],
)
def test_subtotals_count_distinct_entities_per_group(spark, levels):
    rng = random.Random(0)
    entities = [None, *range(60), *[7] * 30]
    cell_counts = Counter(
        (rng.choice(entities), *rng.choices(["x", "y", None], [8, 1, 1], k=3))
        for _ in range(250)
    )
    df = spark.createDataFrame(
        [(*cell, size, 1) for cell, size in cell_counts.items()],
        ["id", *"abc", "size", "ids"],
    )

    groups = defaultdict(list)
    for (entity, *values), size in cell_counts.items():
        for level, group_columns in levels.items():
            groups[
                level,
                *(
                    v if column in group_columns else None
                    for column, v in zip("abc", values)
                ),
            ] += [entity] * size
    expected = [
        (*key, len(members), len(set(members))) for key, members in groups.items()
    ]
    assert_rows_equal(
        compute_subtotals(df, list("abc"), levels, ["size"], "id", ["ids"]), expected
    )


def test_null_entity_is_distributed_across_partitions_and_counted_once(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).selectExpr(
        "bigint(null) AS order_id", "id AS customer_id", "2 AS lines", "1 AS orders"
    )
    group_columns = ["customer_id"]
    measure_args = (["lines"], "order_id", ["orders"])

    partition_ids = (
        _preaggregate_per_entity(df, group_columns, [0, 1], *measure_args)
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 4
    totals_df = compute_subtotals(
        df, group_columns, levels_with_total(group_columns), *measure_args
    )
    assert_rows_equal(
        totals_df,
        [
            ("total", None, 8000, 1),
            *(("member", customer_id, 2, 1) for customer_id in range(4000)),
        ],
    )
