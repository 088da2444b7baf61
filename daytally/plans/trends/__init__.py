"""Time series reports for management."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import seasonality, trends
from daytally.plans.common import open_folder, load_pairs
from daytally.sources.tables import DAILY_ACTUALS

TREND_ORIGIN = date(2026, 1, 1)


def daily_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total projected and actual revenue per day across all locations."""
    return trends.compute_daily_totals(load_pairs(spark, data_dir))


def location_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's weekly totals and week-over-week change."""
    return trends.compute_weekly_trend(load_pairs(spark, data_dir))


def variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly variance by location, with city subtotals and a chain-wide total."""
    return trends.compute_monthly_rollup(load_pairs(spark, data_dir))


def month_to_date_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-date variance from plan for each location and day."""
    return trends.compute_month_to_date(load_pairs(spark, data_dir))


def rolling_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's revenue variance from plan over a trailing seven-day window."""
    return trends.compute_rolling_variance(load_pairs(spark, data_dir))


def plan_accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All locations, ranked by how well their projections matched the actuals."""
    return trends.rank_plan_accuracy(load_pairs(spark, data_dir))


def variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily revenue variance for each month."""
    return trends.compute_variance_quantiles(load_pairs(spark, data_dir))


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's day-of-week seasonality index for revenue and attendance."""
    return seasonality.compute_weekday_index(
        open_folder(spark, data_dir).read(DAILY_ACTUALS)
    )


def fit_location_trend(
    spark: SparkSession, data_dir: str, origin: date = TREND_ORIGIN
) -> DataFrame:
    """Fit each location's baseline at ``origin`` and its daily trend, as input to the next plan."""
    return trends.fit_trend(open_folder(spark, data_dir).read(DAILY_ACTUALS), origin)
