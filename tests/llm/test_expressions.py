"""Tests that span expressions match the equivalent Python string operations."""

import re
from itertools import accumulate

from pyspark.sql import functions as F

from orderloom.llm.expressions import find_regex_matches, replace_spans, prefix_scan


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    df = spark.createDataFrame(
        [(list(range(3, 3 + size)),) for size in range(20)], "numbers array<int>"
    )
    for numbers, sums in df.select("numbers", prefix_scan(F.col("numbers"))).collect():
        assert sums == list(accumulate(numbers))


def test_regex_matches_include_code_point_offsets_and_context(spark):
    df = spark.createDataFrame(
        [("",), ("none",), ("1",), ("12 é😀 345 and 6!",), ("😀7" * 5000,)],
        "text string",
    )
    matches_by_text = dict(
        df.select("text", find_regex_matches(F.col("text"), "[0-9]+", 3)).collect()
    )
    for text, matches in matches_by_text.items():
        assert [match[:3] for match in matches] == [
            (*expected.span(), expected[0]) for expected in re.finditer("[0-9]+", text)
        ]
    assert [match[3:] for match in matches_by_text["12 é😀 345 and 6!"]] == [
        ("", " é😀"),
        ("é😀 ", " an"),
        ("nd ", "!"),
    ]


def test_replace_spans_merges_overlapping_spans(spark):
    cases = [
        ("\ufeff😀bcdefg", [(2, 3), (3, 4)], "\ufeff😀##defg"),
        ("abcdefg", [(0, 5), (1, 2), (4, 6)], "#g"),
        ("a\ufeffc", [(0, 1), (2, 3)], "#\ufeff#"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    df = spark.createDataFrame(
        cases, "text string, spans array<struct<start: int, end: int>>, expected string"
    )
    replaced = df.select(
        replace_spans(F.col("text"), F.col("spans"), lambda _span: F.lit("#")),
        "expected",
    )
    assert all(actual == expected for actual, expected in replaced.collect())
