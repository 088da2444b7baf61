"""Analysis of fixed-threshold anomalies: patterns, root causes and counts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from daytally.functions.dates import month_start, week_start
from daytally.functions.exact import TOTAL, divide_totals, scale_money, total
from daytally.functions.variance import (
    OVER,
    THRESHOLD,
    UNDER,
    Threshold,
    anomaly_type,
    is_anomaly,
    revenue_variance_pct,
)
from daytally.operators.keys import union_all
from daytally.operators.reconcile import flag_anomalies
from daytally.operators.series import aggregate_consecutive_days

CANDIDATE_THRESHOLDS = tuple(range(5, 55, 5))

# Decimal point shifts, in places, to test as possible data entry errors.
DECIMAL_SHIFTS = (-2, -1, 1, 2)

# 2**14 registers keep a sketch under 17 kB and its standard error under 1%.
SKETCH_BITS = 14


def find_attendance_anomalies(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Return the days with an attendance anomaly, and whether each was also flagged for revenue."""
    variance_pct = col("attendance_variance_pct")
    return pairs.filter(is_anomaly(variance_pct, threshold)).select(
        "date",
        "location_id",
        "projected_attendance",
        "actual_attendance",
        variance_pct,
        anomaly_type(variance_pct, threshold).alias("anomaly_type"),
        is_anomaly(col("revenue_variance_pct"), threshold).alias("revenue_flagged"),
    )


def find_anomaly_streaks(
    pairs: DataFrame, min_days: int = 2, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Find streaks of consecutive days on which a location had anomalies in the same direction."""
    total_variance = total("revenue_variance").alias("revenue_variance")
    streaks = aggregate_consecutive_days(
        flag_anomalies(pairs, threshold), ["anomaly_type"], min_days, total_variance
    )
    return streaks.select(
        "location_id",
        "first_date",
        "last_date",
        "days",
        "anomaly_type",
        "revenue_variance",
    )


def get_top_anomalies_per_day(
    pairs: DataFrame, top_n: int = 10, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Return each date's top anomalies by absolute revenue variance. Each task shuffles only its ``top_n`` per date."""
    rank_window = Window.partitionBy("date").orderBy(
        F.abs("revenue_variance").desc(), "location_id"
    )
    return (
        flag_anomalies(pairs, threshold)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "date",
            "position",
            "location_id",
            "location_name",
            "revenue_variance",
            "revenue_variance_pct",
        )
    )


def find_city_wide_anomalies(
    pairs: DataFrame, min_flagged: int = 2, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Find days when most of a city's locations had anomalies in the same direction, suggesting a common cause."""
    direction = anomaly_type(col("revenue_variance_pct"), threshold)

    def summarize_direction(target_direction: str) -> Column:
        matches_direction = col("anomaly_type") == target_direction
        return struct(
            count_if(matches_direction).alias("flagged"),
            lit(target_direction).alias("anomaly_type"),
            total(when(matches_direction, col("revenue_variance"))).alias(
                "revenue_variance"
            ),
        )

    return (
        pairs.filter(col("projected_revenue") != 0)
        .withColumn("anomaly_type", direction)
        .groupBy("date", "city")
        .agg(
            count("*").alias("reporting"),
            greatest(summarize_direction(OVER), summarize_direction(UNDER)).alias(
                "majority"
            ),
        )
        .select(
            "date",
            "city",
            "majority.anomaly_type",
            "reporting",
            "majority.flagged",
            "majority.revenue_variance",
        )
        .filter(
            (col("flagged") >= min_flagged) & (col("flagged") * 2 > col("reporting"))
        )
    )


def decompose_price_volume(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Split each anomaly into a volume effect (attendance) and a residual price effect (spend per visit)."""
    volume_effect = divide_totals(
        col("projected_revenue") * col("attendance_variance"),
        col("projected_attendance"),
    )
    is_volume_driven = F.abs("volume_effect") >= F.abs("price_effect")
    return (
        flag_anomalies(pairs, threshold)
        .select(
            "date",
            "location_id",
            "revenue_variance",
            volume_effect.alias("volume_effect"),
        )
        .withColumn(
            "price_effect", (col("revenue_variance") - col("volume_effect")).cast(TOTAL)
        )
        .withColumn(
            "main_cause",
            when(is_volume_driven, "attendance").when(~is_volume_driven, "spend"),
        )
    )


def find_decimal_shift_errors(pairs: DataFrame, tolerance_pct: int = 50) -> DataFrame:
    """Find anomalies that look like a misplaced decimal point, with the likely correct revenue.

    Shifting the decimal point by one or two places must bring the revenue within ``tolerance_pct`` of
    its projection, and attendance must already be within that tolerance. ``places_slipped`` is positive
    when the stored value is too large.
    """
    corrections = [
        struct(
            lit(places).alias("places_slipped"),
            scale_money(col("actual_revenue"), lit(Decimal(10) ** -places)).alias(
                "likely_revenue"
            ),
        )
        for places in DECIMAL_SHIFTS
    ]
    return (
        flag_anomalies(pairs)
        .filter(F.abs("attendance_variance_pct") < tolerance_pct)
        .select(
            "date",
            "location_id",
            "projected_revenue",
            "actual_revenue",
            inline(array(*corrections)),
        )
        .withColumn(
            "likely_pct",
            revenue_variance_pct(col("projected_revenue"), col("likely_revenue")),
        )
        .filter(F.abs("likely_pct") < tolerance_pct)
    )


def sweep_thresholds(
    pairs: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute the anomaly counts, location count and absolute revenue variance flagged at each positive threshold."""
    variance_pct = col("revenue_variance_pct")
    highest_threshold = coalesce(
        *(
            when(col("size") >= threshold, threshold)
            for threshold in sorted(thresholds, reverse=True)
        )
    )
    # Count each pair once, under the highest threshold it reaches, so that only the aggregates are exploded.
    bucket_totals = (
        pairs.withColumn("size", F.abs(variance_pct))
        .groupBy("location_id", highest_threshold.alias("reached"))
        .agg(
            count_if(variance_pct > 0).alias("over_count"),
            count_if(variance_pct < 0).alias("under_count"),
            F.sum(F.abs("revenue_variance")).alias("missed_revenue"),
        )
    )
    candidates = explode(lit(list(thresholds))).alias("threshold")
    zero_counts = pairs.sparkSession.range(1, numPartitions=1).select(
        candidates, lit(0).alias("over_count"), lit(0).alias("under_count")
    )
    return (
        bucket_totals.select("*", candidates)
        .filter("threshold <= coalesce(reached, 0)")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.sum("over_count").alias("over_count"),
            F.sum("under_count").alias("under_count"),
            count_distinct("location_id").alias("location_count"),
            total("missed_revenue").alias("missed_revenue"),
        )
    )


def build_daily_sketches(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Return each date's anomaly count and a HyperLogLog sketch of the flagged locations."""
    return (
        flag_anomalies(pairs, threshold)
        .groupBy("date")
        .agg(
            count("*").alias("anomalies"),
            hll_sketch_agg("location_id", SKETCH_BITS).alias("locations"),
        )
    )


def estimate_flagged_locations(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_sketches` output to estimate distinct flagged locations by week, month and overall."""
    period_by_level = {
        "week": week_start("date"),
        "month": month_start("date"),
        "all": lit(None).cast("date"),
    }
    period_sketches = union_all(
        sketches.withColumns({"level": lit(level), "period": period})
        for level, period in period_by_level.items()
    )
    return (
        period_sketches.groupBy("level", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("anomalies").alias("anomalies"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("location_estimate"),
        )
        .drop("period")
    )
