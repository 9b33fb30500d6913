"""Business measure definitions.

Each measure is a formula over additive aggregates. Formulas are applied after aggregation, so a rate
is never an average of rates. Rates and shares are fractions. Counts and sums over no values are 0;
division by zero returns null.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.numbers import zero_if_null, ratio, to_unscaled_long
from orderloom.functions.rules import is_fraud, is_late, is_loss, is_unsettled
from orderloom.schema.star import FACT, FIELDS, Additivity


class MeasureFilter(NamedTuple):
    """An aggregate's filter on one column. It overrides the query's filter or grouping on that column."""

    column: str
    condition: Callable[[], Column]


@dataclass(frozen=True)
class Aggregate:
    """A line count, non-null count, distinct order count or column sum.

    Every aggregate is held as an integer internally. If set, ``date_role`` overrides the query's date role.
    """

    name: str
    sum_of: str | None = None
    count_of: str | None = None
    counts_orders: bool = False
    own_filter: MeasureFilter | None = None
    date_role: str | None = None

    @property
    def scale(self) -> int:
        return FIELDS[self.sum_of].scale if self.sum_of else 0

    def per_line(self) -> Column:
        """Return each order line's contribution, before filtering."""
        if self.sum_of:
            return to_unscaled_long(self.sum_of, self.scale)
        return (F.isnotnull(self.count_of) if self.count_of else F.lit(1)).cast(
            "bigint"
        )

    def value(self) -> Column:
        """Return the aggregated column at its original scale, treating null as 0."""
        return (
            zero_if_null(self.name) / 10**self.scale
            if self.scale
            else zero_if_null(self.name)
        )


@dataclass(frozen=True)
class Measure:
    """A formula over aggregates, whose values are passed in the order of ``totals``."""

    description: str
    totals: tuple[Aggregate, ...]
    formula: Callable[..., Column] = lambda value: value

    def value(self) -> Column:
        """Compute the measure from its aggregated columns."""
        return self.formula(*(agg.value() for agg in self.totals))


def _sum_and_count(column: str) -> tuple[Aggregate, Aggregate]:
    return Aggregate(f"sum_{column}", sum_of=column), Aggregate(
        f"lines_with_{column}", count_of=column
    )


LATE_FILTER = MeasureFilter("delivery_status", is_late)

LINES = Aggregate("order_lines")
LATE_LINES = Aggregate("late_deliveries", own_filter=LATE_FILTER)
LATE_SHIPMENTS = Aggregate(
    "late_deliveries_by_ship_date", own_filter=LATE_FILTER, date_role="ship"
)
LOSS_MAKING_LINES = Aggregate(
    "lines_at_loss", own_filter=MeasureFilter("order_item_profit", is_loss)
)
ORDERS = Aggregate("total_orders", counts_orders=True)
FRAUD_ORDERS = Aggregate(
    "fraud_orders",
    counts_orders=True,
    own_filter=MeasureFilter("order_status", is_fraud),
)
SALES = Aggregate("total_sales", sum_of="sales")
LATE_SALES = Aggregate("revenue_at_risk", sum_of="sales", own_filter=LATE_FILTER)
UNSETTLED_SALES = Aggregate(
    "unsettled_value",
    sum_of="sales",
    own_filter=MeasureFilter("order_status", is_unsettled),
)
PROFIT = Aggregate("total_profit", sum_of="order_item_profit")
DISCOUNTS = Aggregate("total_discount", sum_of="order_item_discount")
SCHEDULED_DAYS = _sum_and_count("days_shipping_scheduled")
ACTUAL_DAYS = _sum_and_count("days_shipping_real")
DISCOUNT_RATES = _sum_and_count("order_item_discount_rate")

MEASURES = {
    "order_lines": Measure("Order lines, repeats included.", (LINES,)),
    "late_deliveries": Measure("Lines that were delivered late.", (LATE_LINES,)),
    "late_deliveries_by_ship_date": Measure(
        "Late lines, dated by the day they were shipped.", (LATE_SHIPMENTS,)
    ),
    "lines_at_loss": Measure("Lines with a profit below zero.", (LOSS_MAKING_LINES,)),
    "total_orders": Measure(
        "Distinct orders; lines without one count as one.", (ORDERS,)
    ),
    "fraud_orders": Measure("Orders flagged as suspected fraud.", (FRAUD_ORDERS,)),
    "total_sales": Measure("Sales of all lines.", (SALES,)),
    "total_profit": Measure("Profit of all lines.", (PROFIT,)),
    "total_discount": Measure("Discounts given.", (DISCOUNTS,)),
    "revenue_at_risk": Measure("Sales of late lines.", (LATE_SALES,)),
    "unsettled_value": Measure(
        "Sales of orders that are not settled yet.", (UNSETTLED_SALES,)
    ),
    "late_rate": Measure(
        "The share of lines that were late.", (LATE_LINES, LINES), ratio
    ),
    "loss_line_share": Measure(
        "The share of lines that lose money.", (LOSS_MAKING_LINES, LINES), ratio
    ),
    "avg_profit_per_line": Measure(
        "Profit divided by all lines.", (PROFIT, LINES), ratio
    ),
    "net_margin": Measure("Profit as a share of sales.", (PROFIT, SALES), ratio),
    "revenue_at_risk_share": Measure(
        "The share of sales that is on late lines.", (LATE_SALES, SALES), ratio
    ),
    "fraud_rate": Measure(
        "The share of orders flagged as suspected fraud.", (FRAUD_ORDERS, ORDERS), ratio
    ),
    "avg_order_value": Measure("Sales per order.", (SALES, ORDERS), ratio),
    "on_time_rate": Measure(
        "The share of lines that were not late.",
        (LATE_LINES, LINES),
        lambda late, lines: 1 - ratio(late, lines),
    ),
    "avg_promised_days": Measure(
        "Promised shipping days per line.", SCHEDULED_DAYS, ratio
    ),
    "avg_actual_days": Measure("Actual shipping days per line.", ACTUAL_DAYS, ratio),
    "avg_discount_rate": Measure(
        "The unweighted mean discount rate.", DISCOUNT_RATES, ratio
    ),
    "delivery_gap_days": Measure(
        "Actual less promised days; positive is slower.",
        ACTUAL_DAYS + SCHEDULED_DAYS,
        lambda actual_sum, actual_count, scheduled_sum, scheduled_count: ratio(
            actual_sum, actual_count
        )
        - ratio(scheduled_sum, scheduled_count),
    ),
}


def resolve_measure(name: str) -> Measure:
    """Look up a business measure, or build ``sum_<column>`` or ``avg_<column>`` for a numeric fact column.

    Sums of non-additive columns (rates, days, unit prices) look plausible but are meaningless, so they are rejected.
    """
    if name in MEASURES:
        return MEASURES[name]
    function, _, column = name.partition("_")
    if function not in ("sum", "avg") or column not in FACT.columns:
        raise ValueError(f"unknown measure {name!r}; choose from {', '.join(MEASURES)}")
    additivity = FIELDS[column].additivity
    column_sum, column_count = _sum_and_count(column)
    if function == "sum" and additivity is Additivity.ADDITIVE:
        return Measure(f"The sum of {column}.", (column_sum,))
    if function == "avg" and additivity is not Additivity.DESCRIPTIVE:
        return Measure(
            f"The unweighted mean of {column}.", (column_sum, column_count), ratio
        )
    raise ValueError(
        f"cannot take the {function} of {column}: it is {additivity.value}"
    )
