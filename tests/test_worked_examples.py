"""Tests that compare report output on small datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from orderloom.plans.reports import delivery, profitability, scope, settlement
from tests.comparing import assert_rows_equal
from tests.samples import (
    date_dimension_row,
    write_data_folder,
    export_row,
    fact_row,
    valid_dimensions,
)

ON_TIME = "Shipping on time"


def test_dwell_time_spans_first_observation_to_next_status_change(spark, tmp_path):
    status_snapshots = [
        (1, 0, "PENDING"),
        (1, 6, "PENDING"),
        (1, 12, None),
        # Within a single extract, the later row takes precedence.
        (1, 18, "ON_HOLD"),
        (1, 18, "COMPLETE"),
        (2, 0, "PENDING"),
        (2, 6, "CANCELED"),
        (2, 12, "PENDING"),
        (None, 0, "PENDING"),
    ]
    rows = [
        export_row(
            position,
            order_id=order_id,
            exported_at=datetime(2018, 3, 11, hour),
            order_status=status,
        )
        for position, (order_id, hour, status) in enumerate(status_snapshots)
    ]
    assert_rows_equal(
        settlement.status_dwell_times(
            spark, write_data_folder(tmp_path, order_export=rows)
        ),
        [
            ("PENDING", 3, 2, 1, 12.0, 18.0),
            ("CANCELED", 1, 1, 0, 6.0, 6.0),
            ("COMPLETE", 1, 0, 0, None, None),
        ],
    )


def test_unsettled_orders_are_aged_from_order_date(spark, tmp_path):
    age_days_by_order = {1: 0, 2: 30, 3: 31, 4: 400, 5: -1}
    orders = [
        {
            "order_id": order_id,
            "order_status": "PENDING",
            "order_date": datetime(2018, 2, 1, 23, 59) - timedelta(age),
        }
        for order_id, age in age_days_by_order.items()
    ]
    orders += [
        {"order_id": 6, "order_status": "PENDING"},
        orders[0] | {"order_id": 7, "order_status": "CLOSED"},
    ]
    lines = [
        fact_row(item_id, order_id=order_id)
        for item_id, order_id in enumerate([1, 2, 2, 3, 4, 5, 6, 7])
    ]
    data_dir = write_data_folder(tmp_path, dim_order=orders, fact_order_items=lines)

    ageing_df = settlement.unsettled_order_ageing(spark, data_dir, "2018-02-01")
    assert_rows_equal(
        ageing_df, [("PENDING", 4, 50.0, 30, 400, 400, (0 + 30 + 30 + 31 + 400) / 5)]
    )
    first_band, second_band, *_ = settlement.AGE_BANDS
    assert_rows_equal(
        settlement.unsettled_value_by_age_band(spark, data_dir, "2018-02-01").drop(
            "order_status"
        ),
        [
            (first_band, 2, 30.0),
            (second_band, 1, 10.0),
            (settlement.OLDEST_BAND, 1, 10.0),
        ],
    )


def test_rolling_on_time_rate_uses_30_calendar_day_window(spark, tmp_path):
    date_rows = [
        date_dimension_row(date(2016, 2, 1) + timedelta(offset))
        for offset in (0, 29, 30)
    ]
    orders = [
        {"order_id": order_id, "order_date_key": row["date_key"]}
        for order_id, row in enumerate(date_rows)
    ]
    lines = [fact_row(0, **orders[0]), fact_row(1, **orders[1], delivery_status=None)]
    lines += [
        fact_row(2, **orders[2], delivery_status=ON_TIME),
        fact_row(3, **orders[2], shipping_mode=None),
    ]
    data_dir = write_data_folder(
        tmp_path, dim_date=date_rows, dim_order=orders, fact_order_items=lines
    )
    assert_rows_equal(
        delivery.rolling_on_time_rate(spark, data_dir),
        [
            ("First Class", date(2016, 2, 1), 1, 1, 1, 0.0),
            ("First Class", date(2016, 3, 1), 1, 2, 1, 0.5),
            ("First Class", date(2016, 3, 2), 1, 2, 0, 1.0),
            (None, date(2016, 3, 2), 1, 1, 1, 0.0),
        ],
    )


def test_late_rate_spread_excludes_unknown_member(spark, tmp_path):
    orders = [{"order_id": 1, "market": "Europe"}, {"order_id": 2, "market": "LATAM"}]
    lines = [
        fact_row(1),
        fact_row(2, order_id=2),
        fact_row(3, order_id=2, delivery_status=ON_TIME),
    ]
    lines += [fact_row(4, order_id=9, delivery_status=ON_TIME)]
    data_dir = write_data_folder(
        tmp_path, **valid_dimensions() | {"dim_order": orders}, fact_order_items=lines
    )
    assert_rows_equal(
        scope.flatness_scan(spark, data_dir).select(
            "dimension_name", "member_name", "late_rate", "late_rate_spread"
        ),
        [
            ("market", "Europe", 1.0, 0.5),
            ("market", "LATAM", 0.5, 0.5),
            ("market", None, 0.0, 0.5),
            ("customer_segment", "Consumer", 0.5, 0.0),
            ("category_name", "Kites", 0.5, 0.0),
            ("day_of_week", "Friday", 0.5, 0.0),
        ],
    )


def test_delivery_promise_met_by_exactly_90_percent_of_shipped_lines_is_reliable(
    spark, tmp_path
):
    lines = [
        fact_row(item_id, days_shipping_real=days)
        for item_id, days in enumerate([1] * 8 + [3, 9, None])
    ]
    lines += [fact_row(20, days_shipping_real=9, delivery_status="Shipping canceled")]
    promises_df = delivery.shortest_reliable_promises(
        spark, write_data_folder(tmp_path, fact_order_items=lines)
    )
    assert_rows_equal(promises_df, [("First Class", 10, 3, 0.9)])


def test_fraud_exposure_sums_flagged_and_in_review_revenue_by_payment_type(
    spark, tmp_path
):
    statuses = ["SUSPECTED_FRAUD", "PAYMENT_REVIEW", "COMPLETE", "SUSPECTED_FRAUD"]
    orders = [
        {"order_id": order_id, "order_status": status}
        for order_id, status in enumerate(statuses)
    ]
    payments = [
        (0, "TRANSFER"),
        (0, "TRANSFER"),
        (1, "TRANSFER"),
        (2, "TRANSFER"),
        (2, "CASH"),
        (3, None),
        (9, "CASH"),
    ]
    lines = [
        fact_row(item_id, order_id=order_id, payment_type=payment_type)
        for item_id, (order_id, payment_type) in enumerate(payments)
    ]
    assert_rows_equal(
        settlement.fraud_rule_exposure(
            spark, write_data_folder(tmp_path, dim_order=orders, fact_order_items=lines)
        ),
        [
            ("TRANSFER", 1, 20.0, 10.0, 0.75, 0.5),
            ("CASH", 0, 0.0, 0.0, 0.0, 0.0),
            (None, 1, 10.0, 0.0, 1.0, 0.5),
        ],
    )


def test_loss_is_attributed_to_discount_when_line_would_otherwise_break_even(
    spark, tmp_path
):
    profit_discount_pairs = [
        (-2, Decimal(2)),
        (-5, Decimal(2)),
        (-1, None),
        (0, Decimal(2)),
    ]
    lines = [
        fact_row(
            1,
            order_item_profit=Decimal(profit),
            order_item_discount=discount,
            order_item_discount_rate=Decimal("0.1"),
        )
        for profit, discount in profit_discount_pairs
    ]
    losses_df = profitability.losses_caused_by_discounts(
        spark, write_data_folder(tmp_path, fact_order_items=lines)
    )
    assert_rows_equal(losses_df, [("1-10%", 1, 2, 8.0, 4.0)])
