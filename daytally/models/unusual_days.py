"""Multivariate outlier scores for daily revenue, attendance and spend per visit.

Each measure is expressed as a log ratio of actual to projected. The location's weekday baseline is
subtracted, then the effect seen at the city's other locations on that date, and the residual is scaled by
the location's spread. Baselines and spreads use medians, so they are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    rint,
    signum,
    sqrt,
    struct,
    when,
)

from daytally.functions.dates import iso_weekday
from daytally.functions.exact import clamp
from daytally.sources.scratch import materialize

MEASURES = ("revenue", "attendance", "spend")

# A weekday with fewer observations than this uses the plan as its baseline.
MIN_WEEKDAY_DAYS = 3
# Floor the spread at 1% so that a tiny change in a constant series doesn't get an infinite z-score.
MIN_SPREAD = 0.01
# Cap the log ratio that each location contributes to its city effect, and shrink that effect toward zero
# as if the city had CITY_PRIOR_WEIGHT additional locations with a zero residual.
CITY_EFFECT_CAP = 0.7
CITY_PRIOR_WEIGHT = 3

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MAX_CORRELATION = 0.9
_FIXED_POINT_SCALE = 1_000_000


def compute_outlier_scores(
    pairs: DataFrame, city_cap: float = CITY_EFFECT_CAP
) -> DataFrame:
    """Return one row per pair with a z-score per measure, the joint ``score`` and the ``main_measure``.

    The score is a Mahalanobis distance: about 1.2 on a typical day, and above 3 on 1% of days.
    ``city_effect_pct`` is the change in revenue attributed to the city.
    """
    # Materialize both sides of the city join so that AQE can split skewed partitions from very large cities.
    residuals = materialize(_compute_location_residuals(pairs), "residuals")
    contributions = {
        measure: _city_contribution(measure, city_cap) for measure in MEASURES
    }
    sum_exprs = [
        F.sum(contribution).alias(f"city_{measure}")
        for measure, contribution in contributions.items()
    ]
    city_totals = materialize(
        residuals.groupBy("city", "date").agg(count("*").alias("in_city"), *sum_exprs),
        "cities",
    )

    peer_weight = col("in_city") - 1 + CITY_PRIOR_WEIGHT
    city_effects = {
        name: (col(f"city_{name}") - contribution) / _FIXED_POINT_SCALE / peer_weight
        for name, contribution in contributions.items()
    }
    z_scores = [
        ((col(name) - city_effects[name]) / col(f"{name}_spread")).alias(f"{name}_z")
        for name in MEASURES
    ]
    scored = residuals.join(city_totals, ["city", "date"]).select(
        "date",
        "location_id",
        (expm1(city_effects["revenue"]) * 100).alias("city_effect_pct"),
        *z_scores,
        _correlation().alias("correlation"),
    )
    max_abs_z = greatest(
        *(struct(F.abs(f"{name}_z"), lit(name).alias("name")) for name in MEASURES)
    )
    return scored.withColumns(
        {"score": _mahalanobis_distance(), "main_measure": max_abs_z["name"]}
    ).drop("correlation")


def _compute_location_residuals(pairs: DataFrame) -> DataFrame:
    """Subtract the location's weekday baseline from each measure and add the spread of those residuals."""
    revenue = _signed_log("actual_revenue") - _signed_log("projected_revenue")
    attendance = _signed_log("actual_attendance") - _signed_log("projected_attendance")
    log_ratios = dict(zip(MEASURES, (revenue, attendance, revenue - attendance)))

    weekday_window = Window.partitionBy("location_id", "weekday")
    has_enough_history = count("*").over(weekday_window) >= MIN_WEEKDAY_DAYS
    baselines = {
        name: when(has_enough_history, median(name).over(weekday_window)).otherwise(0)
        for name in MEASURES
    }
    location_window = Window.partitionBy("location_id")
    spreads = {
        f"{name}_spread": greatest(
            median(F.abs(name)).over(location_window) * _MAD_SCALE_FACTOR,
            lit(MIN_SPREAD),
        )
        for name in MEASURES
    }
    return (
        pairs.withColumns({"weekday": iso_weekday("date"), **log_ratios})
        .select(
            "date",
            "location_id",
            "city",
            *((col(name) - baselines[name]).alias(name) for name in MEASURES),
        )
        .withColumns(spreads)
    )


def _signed_log(column: str) -> Column:
    """Apply a signed ``log1p`` transform, which is also defined for zero and negative values."""
    value = col(column).cast("double")
    return signum(value) * log1p(F.abs(value))


def _city_contribution(measure: str, cap: float) -> Column:
    """Return a location's capped contribution to the city effect, in fixed point so sums are order-independent."""
    return rint(clamp(col(measure), cap) * _FIXED_POINT_SCALE).cast("bigint")


def _correlation() -> Column:
    """Derive the correlation of attendance and spend from the three spreads, as revenue is their sum in log space."""
    revenue, attendance, spend = (col(f"{name}_spread") for name in MEASURES)
    return clamp(
        (revenue**2 - attendance**2 - spend**2) / (2 * attendance * spend),
        _MAX_CORRELATION,
    )


def _mahalanobis_distance() -> Column:
    attendance = col("attendance_z")
    spend = col("spend_z")
    correlation = col("correlation")
    return sqrt(
        (attendance**2 - 2 * correlation * attendance * spend + spend**2)
        / (1 - correlation**2)
    )
