"""Reconciliation of plan and actuals. A *pair* is a known location's plan row and actual row for the same date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, when

from daytally.functions import variance
from daytally.functions.dates import is_in_dates
from daytally.functions.variance import THRESHOLD, Threshold, anomaly_type, is_anomaly
from daytally.operators.keys import filter_known_locations
from daytally.operators.numbering import repartition_for_sort
from daytally.operators.skew import broadcast_if_small
from daytally.sources.tables import (
    DAILY_ACTUALS,
    DAILY_FLASH,
    DAY_KEY,
    LOCATIONS,
    Source,
)

REVENUE_COLUMNS = [
    "projected_revenue",
    "actual_revenue",
    "revenue_variance",
    "revenue_variance_pct",
]
ATTENDANCE_COLUMNS = [
    "projected_attendance",
    "actual_attendance",
    "attendance_variance",
    "attendance_variance_pct",
]


def join_plan_and_actuals(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join plan and actual rows on location and date.

    Both sides are partitioned by location only, which can't skew with one row per location and day. The
    location join and all per-location windows and aggregations then reuse that partitioning without a shuffle.
    """
    plan, actuals = (df.drop("id").repartition("location_id") for df in (plan, actuals))
    return plan.join(actuals, DAY_KEY)


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_name`` and ``city``, dropping rows with an unknown location."""
    return df.join(
        locations.selectExpr("id AS location_id", "name AS location_name", "city"),
        "location_id",
    )


def with_variances(pairs: DataFrame) -> DataFrame:
    """Add absolute and percentage variance columns for revenue and attendance."""
    revenue = col("projected_revenue"), col("actual_revenue")
    attendance = col("projected_attendance"), col("actual_attendance")
    return pairs.withColumns(
        {
            "revenue_variance": variance.revenue_variance(*revenue),
            "revenue_variance_pct": variance.revenue_variance_pct(*revenue),
            "attendance_variance": variance.attendance_variance(*attendance),
            "attendance_variance_pct": variance.attendance_variance_pct(*attendance),
        }
    )


def reconcile(plan: DataFrame, actuals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all pairs with location attributes and variances, used as the ``pairs`` input to reports and analyses."""
    return with_variances(
        with_location(join_plan_and_actuals(plan, actuals), locations)
    )


def reconcile_source(source: Source, location_name: str | None = None) -> DataFrame:
    """Run :func:`reconcile` on a source's tables, optionally filtered to an exact ``location_name``."""
    plan, actuals, locations = (
        source.read(table) for table in (DAILY_FLASH, DAILY_ACTUALS, LOCATIONS)
    )
    if location_name is not None:
        # Spark's size estimate ignores the filter. Counting the matches lets a broadcast join drop rows before the shuffle.
        locations = broadcast_if_small(locations.filter(col("name") == location_name))
        plan = filter_known_locations(plan, locations)
        actuals = filter_known_locations(actuals, locations)
    return reconcile(plan, actuals, locations)


def daily_variance(pairs: DataFrame) -> DataFrame:
    """Return projected and actual revenue and attendance, with their variances, per location and day."""
    return pairs.select(
        "date", "location_id", "location_name", *REVENUE_COLUMNS, *ATTENDANCE_COLUMNS
    )


def flag_anomalies(pairs: DataFrame, threshold: Threshold = THRESHOLD) -> DataFrame:
    """Keep pairs whose revenue deviates from the projection by at least the threshold, and add ``anomaly_type``."""
    variance_pct = col("revenue_variance_pct")
    return pairs.filter(is_anomaly(variance_pct, threshold)).withColumn(
        "anomaly_type", anomaly_type(variance_pct, threshold)
    )


def flagged_anomalies(pairs: DataFrame, threshold: Threshold = THRESHOLD) -> DataFrame:
    """Return the exception report: the revenue columns and anomaly type of each flagged pair."""
    columns = "date", "location_id", "location_name", *REVENUE_COLUMNS, "anomaly_type"
    return flag_anomalies(pairs, threshold).select(*columns)


def find_unmatched_rows(
    plan: DataFrame, actuals: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the unmatched keys, which are excluded from all reports, with the reason for each."""
    # Unlike a full outer join, the aggregation preserves the partitioning by location for the lookup that follows.
    keys = (
        plan.unionByName(actuals, allowMissingColumns=True)
        .repartition("location_id")
        .groupBy(DAY_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("projected_revenue", "actual_revenue")
            )
        )
    )
    reason = (
        when(isnull("id"), "unknown_location")
        .when(isnull("actual_revenue"), "no_actual")
        .when(isnull("projected_revenue"), "no_projection")
    )
    return (
        keys.join(locations, col("location_id") == col("id"), "left")
        .select(
            "date",
            "location_id",
            reason.alias("reason"),
            "projected_revenue",
            "actual_revenue",
        )
        .filter(isnotnull("reason"))
    )


def filter_by_date(df: DataFrame, day: date) -> DataFrame:
    """Return the rows for the given date."""
    return df.filter(is_in_dates("date", [day]))


def filter_by_location_name(
    df: DataFrame, location_name: str | None = None
) -> DataFrame:
    """Return the rows for all locations with this exact name, or all rows if no name is given."""
    return (
        df
        if location_name is None
        else df.filter(col("location_name") == location_name)
    )


def filter_by_location_id(df: DataFrame, location_id: int) -> DataFrame:
    """Return the rows for a single location, even if others share its name."""
    return df.filter(col("location_id") == location_id)


def sort_oldest_first(df: DataFrame) -> DataFrame:
    """Sort by date ascending. Location is the tiebreaker, which also lets one date span multiple partitions."""
    return df.orderBy("date", "location_id")


def sort_newest_first(anomalies: DataFrame) -> DataFrame:
    """Sort anomalies by date descending, then by location."""
    return repartition_for_sort(anomalies, DAY_KEY).orderBy(desc("date"), "location_id")
