"""Control charts that compare each location's revenue variance to its own history instead of a fixed threshold.

Every method operates on per-location series, whose length is bounded by the date range, and preserves
the input's existing partitioning by location.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from daytally.functions.exact import clamp, divide_truncated, from_hundredths
from daytally.functions.variance import OVER, UNDER
from daytally.operators.series import build_variance_series


def find_zscore_anomalies(
    pairs: DataFrame, z_threshold: float = 3.0, min_history: int = 14
) -> DataFrame:
    """Find days at least ``z_threshold`` standard deviations from the mean of the location's preceding days."""
    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    z_score = try_divide(
        col("miss") - avg("miss").over(preceding_window),
        stddev_samp("miss").over(preceding_window),
    )
    return (
        build_variance_series(pairs)
        .withColumns(
            {"history_days": F.count("*").over(preceding_window), "z_score": z_score}
        )
        .filter(
            (col("history_days") >= min_history) & (F.abs("z_score") >= z_threshold)
        )
        .select(
            "date", "location_id", "revenue_variance_pct", "history_days", "z_score"
        )
    )


def detect_level_shifts(
    pairs: DataFrame, min_days: int = 14, cap_pct: int = 50
) -> DataFrame:
    """Find the best single change point in each location's series, with the mean before and after it.

    Values are capped at ``cap_pct`` so that one misplaced decimal point isn't mistaken for a shift.
    Splitting ``n`` values after the first ``k`` reduces the squared error in proportion to
    ``(n * sum_before - k * sum)**2 / (k * (n - k))``, so running sums score all splits in one pass.
    """
    date_window = Window.partitionBy("location_id").orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped = build_variance_series(pairs).withColumn(
        "miss", clamp(col("miss"), cap_pct * 100)
    )
    candidate_splits = capped.select(
        "location_id",
        "date",
        F.count("*").over(preceding_window).alias("days_before"),
        F.sum("miss").over(preceding_window).alias("sum_before"),
        F.count("*").over(full_window).alias("days"),
        F.sum("miss").over(full_window).alias("sum"),
    )
    days_before = col("days_before")
    days_after = col("days") - col("days_before")
    contrast = (col("days") * col("sum_before") - days_before * col("sum")).cast(
        "decimal(18,0)"
    )
    numerator = contrast * contrast
    denominator = days_before * days_after
    # Compare integer and fractional parts separately so that equal gains tie exactly. Ties go to the earliest split.
    gain = struct(
        divide_truncated(numerator, denominator),
        (numerator % denominator).cast("double") / denominator,
        -days_before,
    )
    change_point = struct(
        col("date").alias("shift_date"),
        (col("sum_before") / (days_before * 100)).alias("mean_before"),
        ((col("sum") - col("sum_before")) / (days_after * 100)).alias("mean_after"),
    )
    return (
        candidate_splits.filter((days_before >= min_days) & (days_after >= min_days))
        .groupBy("location_id")
        .agg(max_by(change_point, gain).alias("best"))
        .select("location_id", "best.*")
    )


def detect_cusum_drift(
    pairs: DataFrame, slack_pct: int = 4, limit_pct: int = 40
) -> DataFrame:
    """Detect small, sustained drift from plan with a two-sided CUSUM.

    Each day adds its variance in excess of ``slack_pct``, and both sums are floored at zero. A sum that
    reaches ``limit_pct`` raises an alarm and resets both. The reset makes each day depend on the previous
    state, which window functions can't express, so the series is folded with ``F.aggregate`` instead.
    """
    slack_bps = slack_pct * 100
    limit_bps = limit_pct * 100
    zero = lit(0).cast("bigint")

    def build_state(
        upper_sum: Column, lower_sum: Column, days: Column, alarms: Column
    ) -> Column:
        return struct(
            upper_sum.alias("up"),
            lower_sum.alias("down"),
            days.alias("days"),
            alarms.alias("alarms"),
        )

    def update_state(state: Column, day: Column) -> Column:
        upper_sum = greatest(zero, state["up"] + day["miss"] - slack_bps)
        lower_sum = greatest(zero, state["down"] - day["miss"] - slack_bps)
        score = greatest(upper_sum, lower_sum)
        days = state["days"] + 1
        direction = when(upper_sum >= limit_bps, OVER).otherwise(UNDER)
        alarm = struct(
            day["date"].alias("date"),
            direction.alias("direction"),
            score.alias("score"),
            days.alias("days"),
        )
        reset_state = build_state(
            zero, zero, zero, concat(state["alarms"], array(alarm))
        )
        return when(score >= limit_bps, reset_state).otherwise(
            build_state(upper_sum, lower_sum, days, state["alarms"])
        )

    no_alarms = array().cast(
        "array<struct<date: date, direction: string, score: bigint, days: bigint>>"
    )
    alarms = aggregate(
        "series",
        build_state(zero, zero, zero, no_alarms),
        update_state,
        lambda state: state["alarms"],
    )
    return (
        build_variance_series(pairs)
        .groupBy("location_id")
        .agg(sort_array(collect_list(struct("date", "miss"))).alias("series"))
        .select("location_id", inline(alarms))
        .select(
            "date",
            "location_id",
            "direction",
            from_hundredths(col("score")).alias("score"),
            "days",
        )
    )


def compute_sigma_clipped_limits(pairs: DataFrame, num_sigmas: int = 3) -> DataFrame:
    """Compute each location's control limits for revenue variance, iteratively removing outliers until none remain.

    An outlier lies more than ``num_sigmas`` standard deviations from the mean of the remaining values.
    """
    series = (
        build_variance_series(pairs)
        .groupBy("location_id")
        .agg(collect_list("miss").alias("misses"))
    )
    return (
        series.filter(size("misses") >= 2)
        .select(
            "location_id", _make_sigma_clipper(num_sigmas)("misses").alias("limits")
        )
        .select("location_id", "limits.*")
    )


def _make_sigma_clipper(num_sigmas: int):
    """Build a sigma-clipping UDF, vectorized over all series in a batch, as SQL can't loop until convergence.

    The UDF is nested so that it is serialized by value and executors don't need this package installed.
    """

    def is_outlier_exact(values: np.ndarray) -> np.ndarray:
        """Test ``|value - mean| > num_sigmas * stddev`` exactly, squared and cross-multiplied in Python integers."""
        values, count = values.astype(object), len(values)
        scaled_sum_squares = count * (values * values).sum() - values.sum() ** 2
        return (count * values - values.sum()) ** 2 * (
            count - 1
        ) > num_sigmas**2 * count * scaled_sum_squares

    @arrow_udf(
        "kept bigint, removed bigint, rounds int, lower_limit double, upper_limit double"
    )
    def sigma_clip(series: pa.Array) -> pa.Array:
        sizes = series.value_lengths().to_numpy()
        values = series.flatten().to_numpy()
        series_ids = np.repeat(np.arange(len(series)), sizes)
        iterations = np.zeros(len(series), np.int32)
        while True:
            counts = np.bincount(series_ids)
            starts = np.cumsum(counts) - counts
            # Shift each series by its first value to avoid precision loss when values are large but close together.
            shifted = values - values[starts][series_ids]
            mean = np.bincount(series_ids, shifted) / counts
            distance = np.abs(shifted - mean[series_ids])
            margin = num_sigmas * np.sqrt(
                np.bincount(series_ids, distance**2) / (counts - 1)
            )
            is_outlier = distance > margin[series_ids]
            for borderline_id in np.unique(
                series_ids[np.abs(distance - margin[series_ids]) < 1e-9 * distance]
            ):
                series_slice = slice(
                    starts[borderline_id], starts[borderline_id] + counts[borderline_id]
                )
                is_outlier[series_slice] = is_outlier_exact(values[series_slice])
            if not is_outlier.any():
                center = values[starts] + mean
                columns = [
                    counts,
                    sizes - counts,
                    iterations,
                    (center - margin) / 100,
                    (center + margin) / 100,
                ]
                return pa.StructArray.from_arrays(
                    columns, ["kept", "removed", "rounds", "lower_limit", "upper_limit"]
                )
            iterations[series_ids[is_outlier]] += 1
            values = values[~is_outlier]
            series_ids = series_ids[~is_outlier]

    return sigma_clip
