"""Exact rounding for published report metrics. Helpers return SQL strings because views are stored as SQL text."""


def rounded_ratio(numerator: str, denominator: str, digits: int, times: int = 1) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero; null on division by zero.

    Floating-point division can round ties the wrong way, and decimal division would round twice. Integer
    division with one guard digit avoids both, and it cannot produce a negative zero.
    """
    scale = 10 ** (digits + 1)
    dividend = f"CAST({numerator} AS DECIMAL(38, 0)) * {times * scale}"
    return f"(round({dividend} DIV nullif({denominator}, 0), -1) / {scale})"


def rounded_percent(numerator: str, denominator: str, digits: int = 1) -> str:
    """Return SQL for a ratio expressed as a rounded percentage."""
    return rounded_ratio(numerator, denominator, digits, times=100)


def percent_of_rows(condition: str, digits: int = 1) -> str:
    """Return a SQL aggregate for the percentage of a group's rows that meet a condition."""
    return rounded_percent(f"count_if({condition})", "count(*)", digits)


def rounded_mean(int_expr: str, digits: int) -> str:
    """Return a SQL aggregate for the rounded mean of non-null integers; null if there are no values."""
    return rounded_ratio(f"sum({int_expr})", f"count({int_expr})", digits)


def summed_cents(amount: str) -> str:
    """Return a SQL aggregate that sums an amount in integer cents; null if there are no values."""
    return f"sum(bigint(rint(double({amount}) * 100)))"


def whole_units(cents: str) -> str:
    """Return SQL that rounds cents to whole currency units."""
    return rounded_ratio(cents, "100", 0)
