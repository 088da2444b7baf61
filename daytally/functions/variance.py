"""Variance between actual and projected values, and threshold-based anomaly detection."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from daytally.functions.exact import (
    DERIVED,
    divide_rounded,
    divide_totals,
    to_hundredths,
)

Threshold = int | Decimal

# The minimum absolute variance percentage that counts as an anomaly, and the labels for each direction.
THRESHOLD = 15
OVER = "over_projection"
UNDER = "under_projection"

# Below this dollar amount (1,000 times the maximum daily value), percentages can be computed in 64-bit integers.
CENTS_LIMIT = 10**11


def variance_pct(projected: Column, actual: Column) -> Column:
    """Return actual minus projected as a percentage of the projection, rounded to two decimal places.

    Returns null for a zero projection. A negative projection flips the sign.
    """
    return divide_rounded((actual - projected) * 100, projected).cast(DERIVED)


def totals_variance_pct(projected: Column, actual: Column) -> Column:
    """Compute :func:`variance_pct` for totals across any number of locations."""
    return divide_totals((actual - projected) * 100, projected)


def revenue_variance(projected: Column, actual: Column) -> Column:
    """Return actual minus projected revenue."""
    return (actual - projected).cast(DERIVED)


def revenue_variance_pct(projected: Column, actual: Column) -> Column:
    """Compute :func:`variance_pct` for revenue below ``CENTS_LIMIT``, in cents because integer division is faster."""
    return variance_pct(to_hundredths(projected), to_hundredths(actual))


def attendance_variance(projected: Column, actual: Column) -> Column:
    """Return actual minus projected attendance, widened to bigint to avoid overflow."""
    return actual.cast("bigint") - projected


def attendance_variance_pct(projected: Column, actual: Column) -> Column:
    """Compute :func:`variance_pct` for one day's attendance."""
    return variance_pct(projected.cast("bigint"), actual.cast("bigint"))


def is_anomaly(pct: Column, threshold: Threshold = THRESHOLD) -> Column:
    """Check whether a rounded percentage reaches the threshold in either direction. Returns false for null."""
    return coalesce(F.abs(pct) >= threshold, lit(False))


def anomaly_type(pct: Column, threshold: Threshold = THRESHOLD) -> Column:
    """Return the anomaly direction, or null if not anomalous. ``over_projection`` means the actual was higher."""
    return when(pct >= threshold, OVER).when(pct <= -threshold, UNDER)
