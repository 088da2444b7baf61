"""Arithmetic on money and counts that avoids double rounding.

Spark rounds a decimal quotient to a scale derived from the operand types, so ``round(a / b, 2)`` rounds twice
and can turn 14.99499... into 15.00. The division functions here instead truncate the quotient one digit past the
target scale. That digit alone determines the rounding, so the result always matches rounding the exact quotient.
"""

import json
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    greatest,
    least,
    lit,
    when,
)

MONEY = "decimal(10,2)"
DERIVED = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to an integer: dollars to cents, or percentages to basis points."""
    return (value * 100).cast("bigint")


def from_hundredths(value: Column) -> Column:
    """Convert integer hundredths back to a decimal. Inverse of :func:`to_hundredths`."""
    return (value * Decimal("0.01")).cast(DERIVED)


def total(amount: Column | str) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def window_total(revenue_col: str, window: WindowSpec) -> Column:
    """Sum one location's revenue over a window. Uses integer cents because decimal window sums are slow."""
    return from_hundredths(F.sum(to_hundredths(col(revenue_col))).over(window))


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Returns a bigint, or null for a zero divisor."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def divide_rounded(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide and round once, half away from zero. Returns null for a zero divisor.

    The scaled quotient must fit in a bigint, which holds for any single location's values.
    :func:`divide_totals` has no such limit but takes about twice as long.
    """
    scaled_quotient = divide_truncated(dividend * 10 ** (places + 1), divisor)
    return F.round(scaled_quotient * Decimal(1).scaleb(-places - 1), places)


def divide_totals(dividend: Column, divisor: Column) -> Column:
    """Divide scale-2 amounts of any size, rounding to two decimal places like :func:`divide_rounded`."""
    dividend = dividend.cast("decimal(32,2)")
    divisor = when(divisor != 0, divisor).cast(TOTAL)
    remainder = dividend % (divisor * Decimal("0.001"))
    return F.round((dividend - remainder) / divisor, 2).cast(TOTAL)


def scale_money(amount: Column, factor: Column) -> Column:
    """Multiply an amount by a decimal factor and round to cents, half away from zero."""
    return F.round(amount * factor, 2).cast(DERIVED)


def scale_count(count: Column, factor: Column) -> Column:
    """Multiply a count by a decimal factor and truncate toward zero."""
    return (count * factor).cast("bigint")


def clamp(value: Column, limit: Column | float) -> Column:
    """Clamp a non-null value to the range ``[-limit, limit]``."""
    return greatest(least(value, lit(limit)), lit(-limit))


def array_literal(values: list[float], element_type: str) -> Column:
    """Build a numeric lookup array from a single literal. ``lit`` would build it element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
