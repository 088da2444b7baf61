"""Expose the reconciliation results as temporary views for SQL users and tools."""

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.variance import THRESHOLD, Threshold
from daytally.operators.reconcile import (
    daily_variance,
    flagged_anomalies,
    sort_newest_first,
)

VARIANCE_VIEW = "daily_variance"
ANOMALY_VIEW = "flagged_anomalies"


def register_views(pairs: DataFrame, threshold: Threshold = THRESHOLD) -> None:
    """Create or replace the ``daily_variance`` temp view and the ``flagged_anomalies`` view derived from it."""
    daily_variance(pairs).createOrReplaceTempView(VARIANCE_VIEW)
    flagged_df = flagged_anomalies(pairs.sparkSession.table(VARIANCE_VIEW), threshold)
    sort_newest_first(flagged_df).createOrReplaceTempView(ANOMALY_VIEW)


def query(spark: SparkSession, sql: str, /, **parameters: object) -> DataFrame:
    """Run parameterized SQL with ``:name`` markers. Values are bound as literals, never interpolated into the SQL."""
    return spark.sql(sql, args=parameters)
