"""Business rules for late deliveries, losses, settlement status and discount bands.

Strings are matched exactly. Predicates are null-safe and return false for unknown values. Rules shared with
the SQL views are defined once as SQL strings, so that views and DataFrame jobs cannot drift apart.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.labels import isin_strings

# Delivery statuses.
LATE = "Late delivery"
SHIPPING_CANCELED = "Shipping canceled"

# Order statuses.
PAYMENT_REVIEW = "PAYMENT_REVIEW"
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"
SETTLED_STATUSES = ("COMPLETE", "CLOSED")
UNSETTLED_STATUSES = (
    "PENDING",
    "PENDING_PAYMENT",
    "PROCESSING",
    "ON_HOLD",
    PAYMENT_REVIEW,
)
LOST_STATUSES = ("CANCELED", SUSPECTED_FRAUD)
ORDER_STATUSES = (*SETTLED_STATUSES, *UNSETTLED_STATUSES, *LOST_STATUSES)

IS_LATE_SQL = f"delivery_status <=> '{LATE}'"
IS_LOSS_SQL = "coalesce(order_item_profit < 0, false)"
IS_FRAUD_SQL = f"order_status <=> '{SUSPECTED_FRAUD}'"
GAP_DAYS_SQL = "int(days_shipping_real) - days_shipping_scheduled"
STATUS_BUCKET_SQL = f"""
    CASE WHEN order_status IN {SETTLED_STATUSES} THEN 'Settled'
         WHEN order_status IN {UNSETTLED_STATUSES} THEN 'Stuck in pipeline'
         ELSE 'Lost' END"""

DISCOUNT_BAND_SQL = """
    CASE WHEN order_item_discount_rate = 0 THEN '0%'
         WHEN order_item_discount_rate <= 0.10 THEN '1-10%'
         WHEN order_item_discount_rate <= 0.20 THEN '11-20%'
         ELSE '21-25%' END"""


def is_late() -> Column:
    """Return whether an order line's delivery status is late."""
    return F.expr(IS_LATE_SQL)


def is_canceled() -> Column:
    """Return whether an order line's shipment was cancelled."""
    return F.col("delivery_status").eqNullSafe(SHIPPING_CANCELED)


def gap_days() -> Column:
    """Return actual minus scheduled shipping days as an int, since the difference may overflow a smallint."""
    return F.expr(GAP_DAYS_SQL)


def is_over_promise() -> Column:
    """Return whether an order line's actual shipping days exceed its scheduled days."""
    return F.coalesce(gap_days() > 0, F.lit(False))


def is_loss() -> Column:
    """Return whether an order line has negative profit."""
    return F.expr(IS_LOSS_SQL)


def is_fraud() -> Column:
    """Return whether an order is flagged as suspected fraud."""
    return F.expr(IS_FRAUD_SQL)


def is_unsettled() -> Column:
    """Return whether an order is still awaiting payment or processing."""
    return isin_strings("order_status", UNSETTLED_STATUSES)


def status_bucket() -> Column:
    """Return an order's settlement bucket. Statuses not listed as settled or unsettled, even unknown ones, are Lost."""
    return F.expr(STATUS_BUCKET_SQL)


def discount_band() -> Column:
    """Return an order line's discount band. Negative rates fall into the second band, and null rates into the last."""
    return F.expr(DISCOUNT_BAND_SQL)


class ValueBound(NamedTuple):
    """Range constraint on an order line column, from 0 to an optional inclusive upper bound."""

    column: str
    fault: str
    ceiling: int | None = None

    def is_broken(self) -> Column:
        """Return whether the value is out of range. False for null and for NaN, which Spark sorts above all numbers."""
        value = F.col(self.column)
        out_of_range = value < 0
        if self.ceiling is not None:
            out_of_range |= (value > self.ceiling) & ~F.isnan(value)
        return value.isNotNull() & out_of_range


SALES_BOUND = ValueBound("sales", "negative_sales")
QUANTITY_BOUND = ValueBound("order_item_quantity", "negative_quantity")
RATE_BOUND = ValueBound("order_item_discount_rate", "rate_out_of_bounds", ceiling=1)
VALUE_BOUNDS = (SALES_BOUND, QUANTITY_BOUND, RATE_BOUND)
