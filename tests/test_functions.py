"""Tests for column expressions, using Python dates and exact fractions as the reference."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions.csv_text import column_name
from orderloom.functions.dates import (
    calendar_attributes,
    parse_export_timestamp,
    week_start,
)
from orderloom.functions.numbers import cents, equal_to_the_cent
from orderloom.functions.rounding import rounded_ratio
from orderloom.functions.rules import discount_band, status_bucket
from orderloom.operators.frames import alias_columns
from tests.samples import NAN, date_dimension_row


def evaluate_expression(spark, schema, values, expression):
    """Evaluate an expression on each input value and return a mapping of value to result."""
    results = (
        spark.createDataFrame([(value,) for value in values], schema)
        .select(expression)
        .collect()
    )
    return {value: result for value, (result,) in zip(values, results)}


def test_parses_only_valid_dates_in_export_format(spark):
    valid_dates = {
        "2/9/2018 7:05": datetime(2018, 2, 9, 7, 5),
        "02/09/2018 07:05": datetime(2018, 2, 9, 7, 5),
        "2/29/2016 23:59": datetime(2016, 2, 29, 23, 59),
        "3/11/2018 2:30": datetime(2018, 3, 11, 2, 30),
    }
    invalid_dates = [
        "2/29/2018 1:00",
        "13/1/2018 1:00",
        "2/9/2018 24:00",
        "2/9/18 7:05",
        "2/9/2018",
        "2018-02-09 07:05",
    ]
    invalid_dates += [
        "2/9/2018 7:05:00",
        "2/9/2018 7:5",
        " 2/9/2018 7:05",
        "2/9/2018 7:05\n",
        "1/1/0000 0:00",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert (
        evaluate_expression(
            spark, "text string", list(expected), parse_export_timestamp("text")
        )
        == expected
    )


def test_calendar_attributes_match_python(spark):
    days = [date(2015, 12, 25) + timedelta(offset) for offset in range(400)]
    attributes = evaluate_expression(
        spark,
        "seen date",
        days,
        F.struct(*alias_columns(calendar_attributes(F.col("seen")))),
    )
    assert [attributes[day].asDict() for day in days] == [
        date_dimension_row(day) for day in days
    ]
    assert evaluate_expression(spark, "seen date", days, week_start("seen")) == {
        d: d - timedelta(d.weekday()) for d in days
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-4000, 4000)),
        min_size=50,
        max_size=50,
    )
)
@example(
    [
        (1005, 1000),
        (-1005, 1000),
        (2675, 1000),
        (-1, 1000),
        (10049999, 10**7),
        (1, 0),
        (0, -5),
    ]
)
def test_ratios_round_half_away_from_zero_without_negative_zero(spark, pairs):
    def compute_expected_ratio(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2)
        )
        return (hundredths if numerator * denominator > 0 else -hundredths) / 100

    ratios_df = spark.createDataFrame(pairs, "top bigint, bottom bigint").selectExpr(
        rounded_ratio("top", "bottom", 2)
    )
    expected = [
        compute_expected_ratio(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    assert [repr(ratio) for (ratio,) in ratios_df.collect()] == list(
        map(repr, expected)
    )


def test_cents_conversion_is_exact_across_decimal_range(spark):
    rng = random.Random(0)
    cent_values = [
        10**12 - 1,
        1 - 10**12,
        *(
            rng.randrange(1 - 10**digits, 10**digits)
            for digits in [*range(1, 13)] * 200
        ),
    ]
    expected = {Decimal(value).scaleb(-2): value for value in cent_values}
    assert (
        evaluate_expression(
            spark, "amount decimal(12,2)", list(expected), cents("amount")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        (19.98999977, 19.99, True),
        (0.125, 0.12, True),
        (0.135, 0.13, False),
        (NAN, NAN, False),
        (None, None, False),
    ],
)
def test_amounts_are_compared_after_rounding_half_to_even(spark, left, right, equal):
    amounts_match = equal_to_the_cent(
        F.lit(left).cast("double"), F.lit(right).cast("double")
    )
    assert spark.range(1).filter(amounts_match).count() == equal


def test_discount_band_upper_bounds_are_inclusive(spark):
    rates = {
        "0": "0%",
        "-0.1": "1-10%",
        "0.1": "1-10%",
        "0.1001": "11-20%",
        "0.2": "11-20%",
        "0.3": "21-25%",
    }
    expected = {Decimal(rate): band for rate, band in rates.items()} | {None: "21-25%"}
    assert (
        evaluate_expression(
            spark,
            "order_item_discount_rate decimal(6,4)",
            list(expected),
            discount_band(),
        )
        == expected
    )


def test_unknown_statuses_count_as_lost(spark):
    expected = {
        "CLOSED": "Settled",
        "ON_HOLD": "Stuck in pipeline",
        "CANCELED": "Lost",
        "closed": "Lost",
        None: "Lost",
    }
    assert (
        evaluate_expression(
            spark, "order_status string", list(expected), status_bucket()
        )
        == expected
    )


def test_raw_headers_are_normalized_to_column_names(spark):
    expected = {
        "order date (DateOrders)": "order_date",
        "Days for shipping (real)": "days_for_shipping_real",
        "Days for shipment(scheduled)": "days_for_shipmentscheduled",
        "  Late_delivery__risk ": "late_delivery_risk",
        "Región": "regi_n",
    }
    assert (
        evaluate_expression(spark, "raw string", list(expected), column_name("raw"))
        == expected
    )
