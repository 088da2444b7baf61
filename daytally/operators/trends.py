"""Actual versus planned revenue by day, week and month. Percentages here compare totals, not individual days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    unix_date,
    when,
)

from daytally.functions.dates import date_literal, month_start, week_start
from daytally.functions.exact import (
    TOTAL,
    divide_totals,
    from_hundredths,
    total,
    window_total,
)
from daytally.functions.variance import (
    THRESHOLD,
    Threshold,
    is_anomaly,
    revenue_variance_pct,
    totals_variance_pct,
)
from daytally.operators.numbering import rank_rows
from daytally.operators.series import build_variance_series

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_daily_totals(pairs: DataFrame) -> DataFrame:
    """Compute chain-wide projected and actual revenue per date."""
    return _with_total_variance_pct(
        pairs.groupBy("date").agg(count("*").alias("pairs"), *_revenue_totals())
    )


def compute_weekly_trend(pairs: DataFrame) -> DataFrame:
    """Compute each location's weekly totals and week-over-week revenue change. Weeks start on Monday."""
    weekly_totals = pairs.groupBy(
        "location_id", week_start("date").alias("week_start")
    ).agg(
        count("*").alias("days"),
        *_revenue_totals(),
        F.sum("projected_attendance").alias("projected_visits"),
        F.sum("actual_attendance").alias("actual_visits"),
    )
    week_window = Window.partitionBy("location_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    change = col("actual_total") - lag("actual_total").over(week_window)
    return weekly_totals.withColumn(
        "actual_change", when(is_consecutive_week, change).cast(TOTAL)
    )


def compute_monthly_rollup(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Compute monthly revenue and anomaly counts per location, with city and chain-wide subtotals."""
    # Pre-aggregate by location and month so the grouping sets don't triple the daily rows.
    monthly_totals = pairs.groupBy(
        month_start("date").alias("month_start"), "city", "location_id"
    ).agg(
        count("*").alias("pairs"),
        count_if(is_anomaly(col("revenue_variance_pct"), threshold)).alias("anomalies"),
        *_revenue_totals(),
    )
    keys = ["month_start", "city", "location_id"]
    rollup_df = monthly_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("pairs").alias("pairs"),
        F.sum("anomalies").alias("anomalies"),
        total("projected_total").alias("projected_total"),
        total("actual_total").alias("actual_total"),
    )
    level = (
        when(isnotnull("location_id"), "location")
        .when(isnotnull("city"), "city")
        .otherwise("chain")
    )
    return _with_total_variance_pct(
        rollup_df.select("month_start", level.alias("level"), *rollup_df.columns[1:])
    )


def compute_month_to_date(pairs: DataFrame) -> DataFrame:
    """Compute the location's month-to-date revenue totals and variance from plan for each pair."""
    mtd_window = Window.partitionBy("location_id", month_start("date")).orderBy("date")
    projected = col("projected_total")
    actual = col("actual_total")
    return (
        pairs.select("date", "location_id", *_running_totals(mtd_window))
        .withColumn("variance", (actual - projected).cast(TOTAL))
        .withColumn("variance_pct", revenue_variance_pct(projected, actual).cast(TOTAL))
    )


def compute_rolling_variance(
    pairs: DataFrame, days: int = 7, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Compute the location's revenue variance from plan over a trailing window of calendar days for each pair.

    Only windows with no missing days can be flagged, since weekday effects cancel out only over a complete window.
    """
    rolling_window = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    pct = revenue_variance_pct(col("projected_total"), col("actual_total")).cast(TOTAL)
    return (
        pairs.select(
            "date",
            "location_id",
            count("*").over(rolling_window).alias("days"),
            *_running_totals(rolling_window),
        )
        .withColumn("variance_pct", pct)
        .withColumn(
            "is_flagged",
            (col("days") == days) & is_anomaly(col("variance_pct"), threshold),
        )
    )


def rank_plan_accuracy(pairs: DataFrame) -> DataFrame:
    """Rank locations by total absolute revenue variance as a percentage of planned revenue.

    ``bias_pct`` is the same ratio using signed variances, and shows whether a plan over- or under-forecasts.
    """
    planned_total = F.sum(F.abs("projected_revenue"))
    scores = pairs.groupBy("location_id").agg(
        count("*").alias("days"),
        divide_totals(F.sum(F.abs("revenue_variance")) * 100, planned_total).alias(
            "error_pct"
        ),
        divide_totals(F.sum("revenue_variance") * 100, planned_total).alias("bias_pct"),
    )
    return rank_rows(scores, "error_pct", "location_id", "accuracy_rank")


def compute_variance_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of daily revenue variance per month, with a rank error of ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    by_month = build_variance_series(pairs).groupBy(
        month_start("date").alias("month_start")
    )
    summaries = by_month.agg(
        count("*").alias("pairs"),
        percentile_approx("miss", quantiles, accuracy).alias("estimates"),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return summaries.select(
        "month_start", "pairs", estimates.alias("percentile", "miss")
    ).select(
        "month_start",
        "percentile",
        "pairs",
        from_hundredths(col("miss")).alias("estimate"),
    )


def fit_trend(actuals: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares line per location to days with positive revenue; return the value at ``origin`` and slope."""
    elapsed_days = datediff("date", date_literal(origin))

    def fit_line(metric: str) -> list[Column]:
        value = col(f"actual_{metric}")
        slope = when(F.min(value) == F.max(value), 0.0).otherwise(
            regr_slope(value, elapsed_days)
        )
        return [
            regr_intercept(value, elapsed_days).alias(f"base_{metric}"),
            slope.alias(f"{metric}_per_day"),
        ]

    return (
        actuals.filter(col("actual_revenue") > 0)
        .groupBy("location_id")
        .agg(count("*").alias("days"), *fit_line("revenue"), *fit_line("attendance"))
        .filter(col("days") >= 2)
    )


def _revenue_totals() -> list[Column]:
    return [
        total("projected_revenue").alias("projected_total"),
        total("actual_revenue").alias("actual_total"),
    ]


def _running_totals(window: WindowSpec) -> list[Column]:
    return [
        window_total("projected_revenue", window).cast(TOTAL).alias("projected_total"),
        window_total("actual_revenue", window).cast(TOTAL).alias("actual_total"),
    ]


def _with_total_variance_pct(totals: DataFrame) -> DataFrame:
    pct = totals_variance_pct(col("projected_total"), col("actual_total"))
    return totals.withColumn("variance_pct", pct)
