"""K-means clustering of locations by weekly attendance pattern."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    when,
)

from daytally.functions.dates import iso_weekday
from daytally.session import run_concurrently

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# K-means can converge to a poor local optimum, so try several initializations and keep the best fit.
# Random initialization on distinct profiles starts with no empty clusters, however few profiles there are.
KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("random", 3))

_PROFILES_PER_TASK = 500_000


def build_weekly_profiles(actuals: DataFrame) -> DataFrame:
    """Compute each location's mean attendance per weekday, normalized by the average of the seven means.

    Days without attendance are excluded, and locations left with a missing weekday are dropped.
    """
    weekday = iso_weekday("date")
    means = [
        avg(when(weekday == number, col("actual_attendance"))).alias(name)
        for number, name in enumerate(WEEKDAYS, start=1)
    ]
    complete_profiles = (
        actuals.filter(col("actual_attendance") > 0)
        .groupBy("location_id")
        .agg(*means)
        .dropna()
    )
    average = sum(map(col, WEEKDAYS)) / len(WEEKDAYS)
    # Round so that locations differing only in scale get identical profiles.
    return complete_profiles.select(
        "location_id",
        *(F.round(col(name) / average, 10).alias(name) for name in WEEKDAYS),
    )


def assign_segments(profiles: DataFrame, segments: int = 4) -> DataFrame:
    """Add a zero-based ``segment`` to each profile. The input is read several times, so materialize it first."""
    distances = array(
        *map(_squared_distance, _compute_centers(profiles, segments))
    ).cast("array<double>")
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the location count and mean profile of each segment."""
    means = [avg(name).alias(name) for name in WEEKDAYS]
    return segmented.groupBy("segment").agg(count("*").alias("locations"), *means)


def _compute_centers(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Return the sorted cluster centers, or the distinct profiles if there are at most ``segments`` of them."""
    distinct_profiles = profiles.groupBy(*WEEKDAYS).count()
    num_profiles = distinct_profiles.count()
    if num_profiles <= segments:
        return sorted(map(list, distinct_profiles.select(*WEEKDAYS).collect()))
    # K-means seeds its sampling per partition, so partitioning and row order must depend only on the data.
    points = (
        distinct_profiles.repartition(1 + num_profiles // _PROFILES_PER_TASK, *WEEKDAYS)
        .sortWithinPartitions(*WEEKDAYS)
        .select(array_to_vector(array(*WEEKDAYS)).alias("features"), "count")
    )
    fits = run_concurrently(
        profiles.sparkSession,
        *(partial(_fit_kmeans, points, segments, *init) for init in KMEANS_INITS),
    )
    return min(fits)[1]


def _fit_kmeans(
    points: DataFrame, segments: int, mode: str, seed: int
) -> tuple[tuple[int, float], list[list[float]]]:
    """Fit k-means and return its cost (empty cluster count, then sum of squared distances) and its centers."""
    model = KMeans(
        k=segments, initMode=mode, initSteps=segments, seed=seed, weightCol="count"
    ).fit(points)
    sizes = model.summary.clusterSizes
    centers = sorted(
        center.tolist() for center, size in zip(model.clusterCenters(), sizes) if size
    )
    return (segments - len(centers), model.summary.trainingCost), centers


def _squared_distance(center: list[float]) -> Column:
    return sum((col(name) - value) ** 2 for name, value in zip(WEEKDAYS, center))
