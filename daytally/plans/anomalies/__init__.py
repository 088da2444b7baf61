"""Queries that detect anomalies the fixed threshold misses and explain the ones it flags."""

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.outputs import ANOMALY_SKETCHES
from daytally.operators import anomalies, control_charts, seasonality
from daytally.operators.reconcile import reconcile_source
from daytally.plans.common import load_pairs, open_store


def attendance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when attendance deviated from its projection, which the revenue rule doesn't detect."""
    return anomalies.find_attendance_anomalies(load_pairs(spark, data_dir))


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days when a location deviated from plan in the same direction."""
    return anomalies.find_anomaly_streaks(load_pairs(spark, data_dir))


def top_misses_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each date's largest anomalies by revenue variance amount."""
    return anomalies.get_top_anomalies_per_day(load_pairs(spark, data_dir), top_n)


def city_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when most of a city's locations deviated from plan in the same direction."""
    return anomalies.find_city_wide_anomalies(load_pairs(spark, data_dir))


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each anomaly into a volume effect (attendance) and a price effect (spend per visit)."""
    return anomalies.decompose_price_volume(load_pairs(spark, data_dir))


def slipped_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies likely caused by a misplaced decimal point, and suggest the corrected revenue."""
    return anomalies.find_decimal_shift_errors(load_pairs(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies as explained, remaining or new after adjusting the plan for weekly seasonality."""
    return seasonality.find_seasonal_anomalies(load_pairs(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each threshold from 5% to 50% would flag."""
    return anomalies.sweep_thresholds(load_pairs(spark, data_dir))


def flagged_locations_estimate(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Store a compact sketch per date and use the sketches to estimate distinct flagged locations per period."""
    store = open_store(spark, data_dir, store_root)
    return anomalies.estimate_flagged_locations(
        store.replace(
            ANOMALY_SKETCHES, anomalies.build_daily_sketches(reconcile_source(store))
        )
    )


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose variance is a z-score outlier relative to the location's earlier days."""
    return control_charts.find_zscore_anomalies(load_pairs(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point at which each location's variance shifted to a new level."""
    return control_charts.detect_level_shifts(load_pairs(spark, data_dir))


def variance_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms for small, persistent variances that stay below the daily threshold."""
    return control_charts.detect_cusum_drift(load_pairs(spark, data_dir))


def clipped_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's variance control limits, removing outliers by sigma clipping."""
    return control_charts.compute_sigma_clipped_limits(load_pairs(spark, data_dir))
