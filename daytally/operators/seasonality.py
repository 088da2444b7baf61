"""Weekly seasonality per location, which the plan ignores: weekday indices, adjusted anomalies and seasonal plans.

A weekday's *index* is the location's mean of a metric on that weekday divided by its mean over all days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from daytally.functions.dates import date_literal, iso_weekday
from daytally.functions.exact import (
    DERIVED,
    TOTAL,
    divide_rounded,
    scale_count,
    scale_money,
)
from daytally.functions.variance import (
    CENTS_LIMIT,
    THRESHOLD,
    Threshold,
    is_anomaly,
    revenue_variance_pct,
    variance_pct,
)
from daytally.operators.planning import (
    expand_date_spine,
    get_latest_projection_or_default,
)
from daytally.operators.skew import spread


def compute_weekday_index(actuals: DataFrame) -> DataFrame:
    """Compute unrounded revenue and attendance indices per location and weekday; null if the overall mean is 0."""
    location_window = Window.partitionBy("location_id")

    def compute_index(metric: str) -> Column:
        overall_mean = F.sum(metric).over(location_window).cast("double") / F.sum(
            "days"
        ).over(location_window)
        return try_divide(col(metric).cast("double") / col("days"), overall_mean).alias(
            f"{metric}_index"
        )

    return _aggregate_by_weekday(actuals).select(
        "location_id",
        "weekday",
        "days",
        compute_index("revenue"),
        compute_index("attendance"),
    )


def find_seasonal_anomalies(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Re-evaluate each day for anomalies after scaling its projection by the weekday index.

    The ``verdict`` column says whether an anomaly ``remains``, is ``explained`` by weekly seasonality, or is ``new``.
    """
    # Collect each weekday's pairs (one per week) so the index is computed once per weekday instead of once per pair.
    collected_pairs = collect_list(
        struct("date", "projected_revenue", "actual_revenue")
    ).alias("pairs")
    weekdays = _aggregate_by_weekday(pairs, collected_pairs).withColumn(
        "factor", _seasonal_factor("revenue")
    )

    projected = col("projected_revenue")
    actual = col("actual_revenue")
    adjusted = F.round(projected * col("factor"), 2).cast(TOTAL)
    cents_based_pct = when(
        F.abs(adjusted) < CENTS_LIMIT, revenue_variance_pct(adjusted, actual)
    )
    was_flagged = is_anomaly(col("revenue_variance_pct"), threshold)
    is_flagged = is_anomaly(col("adjusted_pct"), threshold)
    return (
        weekdays.select("location_id", "factor", inline("pairs"))
        .select(
            "date",
            "location_id",
            revenue_variance_pct(projected, actual).alias("revenue_variance_pct"),
            adjusted.alias("adjusted_revenue"),
            cents_based_pct.otherwise(variance_pct(adjusted, actual)).alias(
                "adjusted_pct"
            ),
        )
        .filter(was_flagged | is_flagged)
        .withColumn(
            "verdict",
            when(~was_flagged, "new")
            .when(is_flagged, "remains")
            .otherwise("explained"),
        )
    )


def build_seasonal_plan(
    locations: DataFrame,
    plan: DataFrame,
    actuals: DataFrame,
    first_date: date,
    days: int,
) -> DataFrame:
    """Build a plan starting at ``first_date`` by scaling each location's latest projection by the weekday index.

    Uses only earlier rows and excludes days with negative actuals. A weekday with no history has an index of 1.
    """
    is_historical = col("date") < date_literal(first_date)
    history = actuals.filter(
        is_historical & (col("actual_revenue") >= 0) & (col("actual_attendance") >= 0)
    )
    factors = struct(
        _seasonal_factor("revenue").alias("revenue"),
        _seasonal_factor("attendance").alias("attendance"),
    )
    seasonal_profiles = (
        _aggregate_by_weekday(history)
        .withColumn("factors", factors)
        .groupBy("location_id")
        .agg(
            map_from_entries(collect_list(struct("weekday", "factors"))).alias("rhythm")
        )
    )
    baselines = get_latest_projection_or_default(
        spread(locations, "id"), plan.filter(is_historical)
    ).join(seasonal_profiles, "location_id", "left")

    def get_factor(metric: str) -> Column:
        return coalesce(col("rhythm")[iso_weekday("date")][metric], lit(1))

    return expand_date_spine(baselines, first_date + timedelta(days=days), days).select(
        "date",
        "location_id",
        scale_money(col("projected_revenue"), get_factor("revenue")).alias(
            "projected_revenue"
        ),
        scale_count(col("projected_attendance"), get_factor("attendance")).alias(
            "projected_attendance"
        ),
    )


def _aggregate_by_weekday(actuals: DataFrame, *aggregates: Column) -> DataFrame:
    return actuals.groupBy("location_id", iso_weekday("date").alias("weekday")).agg(
        count("*").alias("days"),
        F.sum("actual_revenue").alias("revenue"),
        F.sum("actual_attendance").alias("attendance"),
        *aggregates,
    )


def _seasonal_factor(metric: str) -> Column:
    """Return the index of :func:`_aggregate_by_weekday` rows to four decimals; 1 unless the overall mean is positive."""
    location_window = Window.partitionBy("location_id")
    weekday_total = col(metric).cast(DERIVED)
    overall_total = F.sum(metric).over(location_window).cast(DERIVED)
    weekday_count = col("days").cast("int")
    overall_count = F.sum("days").over(location_window).cast("int")
    return when(
        overall_total > 0,
        divide_rounded(
            weekday_total * overall_count, overall_total * weekday_count, places=4
        ),
    ).otherwise(1)
