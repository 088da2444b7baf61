"""Display formatting for values shown on the dashboard and in alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, format_number, lit, when


def _sign_prefix(value: Column) -> Column:
    return when(value < 0, "-").otherwise("")


def money_label(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, such as ``$12,345`` or ``$-1,200``.

    Rounds half to even. A negative amount keeps its minus sign even when it rounds to zero.
    """
    return concat(
        lit("$"), _sign_prefix(amount), format_number(bround(F.abs(amount)), 0)
    )


def percent_label(pct: Column) -> Column:
    """Format a percentage with one decimal and no commas, such as ``-3.2%``. Rounds like :func:`money_label`."""
    digits = bround(F.abs(pct), 1).cast("decimal(28,1)").cast("string")
    return concat(_sign_prefix(pct), digits, lit("%"))


def anomaly_label(location_name: Column, pct: Column, anomaly_type: Column) -> Column:
    """One anomaly in a line, such as ``Harbor Club: -20.00% (under_projection)``."""
    return concat(
        location_name, lit(": "), pct.cast("string"), lit("% ("), anomaly_type, lit(")")
    )
