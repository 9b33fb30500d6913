"""Tests for the semantic layer against a row-by-row Python reference implementation."""

from datetime import date

import pytest

from orderloom.semantic.evaluation import evaluate_measures
from orderloom.semantic.measures import MEASURES
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.samples import edge_case_tables

UNSETTLED = ("PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW")


def denormalize_lines(date_key):
    """Left join the edge-case fact rows to every dimension, using ``date_key`` as the join key for dates."""
    tables = edge_case_tables(seed=1)
    join_keys = {
        "dim_order": "order_id",
        "dim_customer": "customer_id",
        "dim_product": "product_card_id",
    }
    join_keys |= {
        "dim_category": "category_id",
        "dim_department": "department_id",
        "dim_date": "date_key",
    }
    lines = [
        line | {"date_key": line.get(date_key)} for line in tables["fact_order_items"]
    ]
    for name, key in join_keys.items():
        members = {member[key]: member for member in tables[name]}
        lines = [members.get(line.get(key), {}) | line for line in lines]
    return lines


LINES = {
    "order": denormalize_lines("order_date_key"),
    "ship": denormalize_lines("shipping_date_key"),
}


def selector(selection):
    match selection:
        case {"between": [low, high]}:
            return lambda value: value is not None and low <= value <= high
        case {"all_but": excluded}:
            return lambda value: value not in [*excluded, None]
    return lambda value: value in (
        selection if isinstance(selection, list) else [selection]
    )


def filter_lines(predicates, role):
    return [
        line
        for line in LINES[role]
        if all(predicate(line.get(column)) for column, predicate in predicates.items())
    ]


def reference_measures(predicates, role):
    """Compute all measures over the matching lines. A measure's own filter overrides the predicate on that column."""
    lines = filter_lines(predicates, role)
    late_predicates = predicates | {"delivery_status": selector("Late delivery")}
    late_lines = filter_lines(late_predicates, role)
    loss_lines = filter_lines(
        predicates | {"order_item_profit": lambda profit: (profit or 0) < 0}, role
    )
    fraud_lines = filter_lines(
        predicates | {"order_status": selector("SUSPECTED_FRAUD")}, role
    )
    unsettled_lines = filter_lines(
        predicates | {"order_status": selector(list(UNSETTLED))}, role
    )

    def sum_column(column, rows=lines):
        return float(sum(line.get(column) or 0 for line in rows))

    def count_orders(rows):
        return len({line["order_id"] for line in rows})

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    def mean(column):
        return safe_divide(
            sum_column(column), sum(line.get(column) is not None for line in lines)
        )

    promised_days = mean("days_shipping_scheduled")
    actual_days = mean("days_shipping_real")
    return {
        "order_lines": len(lines),
        "late_deliveries": len(late_lines),
        "late_deliveries_by_ship_date": len(filter_lines(late_predicates, "ship")),
        "lines_at_loss": len(loss_lines),
        "total_orders": count_orders(lines),
        "fraud_orders": count_orders(fraud_lines),
        "total_sales": sum_column("sales"),
        "total_profit": sum_column("order_item_profit"),
        "total_discount": sum_column("order_item_discount"),
        "revenue_at_risk": sum_column("sales", late_lines),
        "unsettled_value": sum_column("sales", unsettled_lines),
        "late_rate": safe_divide(len(late_lines), len(lines)),
        "loss_line_share": safe_divide(len(loss_lines), len(lines)),
        "avg_profit_per_line": safe_divide(sum_column("order_item_profit"), len(lines)),
        "net_margin": safe_divide(sum_column("order_item_profit"), sum_column("sales")),
        "revenue_at_risk_share": safe_divide(
            sum_column("sales", late_lines), sum_column("sales")
        ),
        "fraud_rate": safe_divide(count_orders(fraud_lines), count_orders(lines)),
        "avg_order_value": safe_divide(sum_column("sales"), count_orders(lines)),
        "on_time_rate": safe_divide(len(lines) - len(late_lines), len(lines)),
        "avg_promised_days": promised_days,
        "avg_actual_days": actual_days,
        "avg_discount_rate": mean("order_item_discount_rate"),
        "delivery_gap_days": (
            None
            if None in (actual_days, promised_days)
            else actual_days - promised_days
        ),
    }


@pytest.mark.parametrize(
    ("by", "filters", "role"),
    [
        ([], {}, "order"),
        ([], {"market": "Atlantis"}, "order"),
        (["year", "market"], {"customer_segment": ["Consumer", None]}, "order"),
        (["quarter", "customer_segment"], {"product_name": {"all_but": ["~"]}}, "ship"),
        (
            ["customer_id"],
            {"full_date": {"between": [date(2015, 1, 1), date(2016, 3, 1)]}},
            "order",
        ),
        (["delivery_status", "order_status"], {}, "order"),
        (
            ["payment_type"],
            {
                "delivery_status": "Shipping on time",
                "order_status": ["CLOSED", "PENDING"],
            },
            "order",
        ),
        (["department_name"], {"order_item_profit": {"between": [0, 100]}}, "ship"),
    ],
)
def test_measures_match_reference_across_filter_contexts(
    spark, awkward_data, by, filters, role
):
    predicates = {column: selector(selection) for column, selection in filters.items()}
    groups = {
        tuple(line.get(column) for column in by)
        for line in filter_lines(predicates, role) + filter_lines(predicates, "ship")
    }
    measures_by_group = {
        group: reference_measures(
            predicates | dict(zip(by, map(selector, group))), role
        )
        for group in groups
    }
    if not by:
        measures_by_group = {(): reference_measures(predicates, role)}
    expected = [
        (*group, *(values[name] for name in MEASURES))
        for group, values in measures_by_group.items()
    ]
    assert_rows_equal(
        evaluate_measures(
            Warehouse(spark, awkward_data), list(MEASURES), by, filters, role
        ),
        expected,
    )


def test_reads_only_referenced_dimensions(spark, awkward_data):
    fact_only = {"fact_order_items": Warehouse(spark, awkward_data)["fact_order_items"]}
    assert (
        evaluate_measures(
            fact_only, ["late_rate", "total_orders"], ["discount_band"]
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        ({"measures": ["sum_order_item_discount_rate"]}, "average only"),
        ({"measures": ["sum_order_item_product_price"]}, "average only"),
        ({"measures": ["avg_store_latitude"]}, "descriptive"),
        ({"measures": ["happiness"]}, "unknown measure"),
        ({"measures": []}, "at least one"),
        ({"measures": ["late_rate"], "by": ["colour"]}, "no column colour"),
        ({"measures": ["late_rate"], "date_role": "payment"}, "date role"),
        ({"measures": ["late_rate"], "filters": {"year": {"above": 3}}}, "cannot read"),
        (
            {"measures": ["late_rate"], "by": ["year"], "levels": {"month": ["month"]}},
            "subset",
        ),
    ],
)
def test_invalid_requests_raise_value_error(spark, awkward_data, request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate_measures(Warehouse(spark, awkward_data), **request_)
