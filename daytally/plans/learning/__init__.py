"""Machine learning queries. Predictive models are trained only on days before a cutoff and scored on the days after."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs import training
from daytally.models import unusual_days
from daytally.plans.common import load_pairs, open_store

CUTOFF = date(2026, 6, 1)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    store_root: str | None = None,
) -> DataFrame:
    """Forecast each planned day's revenue by correcting the plan for its systematic bias."""
    return training.publish_forecast(open_store(spark, data_dir, store_root), cutoff)


def revenue_bands(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    store_root: str | None = None,
) -> DataFrame:
    """Return a 90% prediction interval for each planned day's revenue."""
    return training.publish_bands(open_store(spark, data_dir, store_root), cutoff).drop(
        "projected_revenue"
    )


def anomaly_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    store_root: str | None = None,
) -> DataFrame:
    """Predict the probability of a revenue anomaly for each planned day."""
    return training.publish_risks(open_store(spark, data_dir, store_root), cutoff).drop(
        "projected_revenue"
    )


def location_segments(
    spark: SparkSession, data_dir: str, count: int = 4, store_root: str | None = None
) -> DataFrame:
    """Cluster locations by weekly attendance seasonality into segments that can share a seasonal plan."""
    return training.publish_segments(open_store(spark, data_dir, store_root), count)


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each location-day, given its location, weekday and city."""
    return unusual_days.compute_outlier_scores(load_pairs(spark, data_dir))
