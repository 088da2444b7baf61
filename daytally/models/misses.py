"""A per-location model of revenue variance against plan, used for forecasts, prediction intervals and risk.

A day's variance (the ``miss`` column), in basis points of the projection, is modeled as::

    the location's recent level + its effect for that weekday + its spread * error

The three terms are derived from a few sums per location and weekday, so fitting is a single aggregation
that scales to any number of locations. All sums are over integers, so the fit is deterministic regardless
of partitioning. The error distribution is pooled across all locations.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    lit,
    map_from_entries,
    rint,
    sqrt,
    struct,
)

from daytally.functions.dates import date_literal, iso_weekday
from daytally.functions.exact import array_literal, clamp
from daytally.functions.variance import THRESHOLD, Threshold

BASIS_POINTS = 10_000

# Variances are capped at 50% during training so that a misplaced decimal point can't skew the level.
VARIANCE_CAP_BPS = 5_000
# Weights decay exponentially with a three-week half-life so that the level tracks sustained shifts.
HALF_LIFE_DAYS = 21
# Short histories are shrunk toward an on-plan prior with an 8% spread, weighted as this many additional
# days of observations.
PRIOR_DAYS = 2
PRIOR_SPREAD = 800
# Length of the holdout period before the cutoff, used to measure out-of-sample errors.
CALIBRATION_DAYS = 49
# Errors are binned in hundredths of a spread, up to this many spreads. Larger ones go in the edge bins.
MAX_ERROR_SPREADS = 10

_WEIGHT_SCALE = 10_000
_BINS_PER_SPREAD = 100


def fit_profiles(
    series: DataFrame,
    cutoff: date,
    miss_cap: int = VARIANCE_CAP_BPS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Fit each location's ``level``, ``weekday_effects`` and ``spread`` on its history before ``cutoff``."""
    capped_variance = clamp(col("miss"), miss_cap)
    weight = _round_to_bigint(
        F.pow(0.5, datediff(date_literal(cutoff), "date") / half_life_days)
        * _WEIGHT_SCALE
    )
    weekday_stats = (
        series.filter(col("date") < date_literal(cutoff))
        .groupBy("location_id", iso_weekday("date").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.sum(capped_variance).alias("total"),
            F.sum(capped_variance * capped_variance).alias("squares"),
            F.sum(weight).alias("weight"),
            F.sum(weight * capped_variance).alias("weighted_total"),
        )
    )
    location_window = Window.partitionBy("location_id")
    days, total = col("days"), col("total")
    mean = F.sum(total).over(location_window) / F.sum(days).over(location_window)
    weekday_stats = weekday_stats.withColumn(
        "effect", _round_to_bigint((total - days * mean) / (days + PRIOR_DAYS))
    )

    weighted_residual_sum = F.sum(col("weighted_total") - col("weight") * col("effect"))
    sum_squared_deviations = F.sum(
        col("squares") - _round_to_bigint(total * (total / days))
    )
    return weekday_stats.groupBy("location_id").agg(
        (weighted_residual_sum / (F.sum("weight") + PRIOR_DAYS * _WEIGHT_SCALE)).alias(
            "level"
        ),
        map_from_entries(collect_list(struct("weekday", "effect"))).alias(
            "weekday_effects"
        ),
        sqrt(
            (sum_squared_deviations + PRIOR_DAYS * PRIOR_SPREAD**2)
            / (F.sum(days - 1) + PRIOR_DAYS)
        ).alias("spread"),
    )


def with_expected_variance(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each day's ``expected_miss`` and ``spread``. Locations without history default to the on-plan prior."""
    effect = col("weekday_effects")[iso_weekday("date")]
    return df.join(profiles, "location_id", "left").select(
        *df.columns,
        (coalesce("level", lit(0)) + coalesce(effect, lit(0))).alias("expected_miss"),
        coalesce("spread", lit(PRIOR_SPREAD)).alias("spread"),
    )


@dataclass(frozen=True)
class Errors:
    """The empirical CDF of the model's standardized errors, with one cumulative probability per bin."""

    shares: np.ndarray

    @classmethod
    def measure(
        cls,
        series: DataFrame,
        cutoff: date,
        calibration_days: int = CALIBRATION_DAYS,
        error_spreads: int = MAX_ERROR_SPREADS,
        **fit_kwargs: float,
    ) -> "Errors":
        """Fit on earlier history and estimate the error distribution on a holdout period ending at ``cutoff``.

        In-sample errors would be too small and would not reflect later level shifts.
        """
        split_date = cutoff - timedelta(days=calibration_days)
        bins_per_side = error_spreads * _BINS_PER_SPREAD
        holdout = series.filter(
            (col("date") >= date_literal(split_date))
            & (col("date") < date_literal(cutoff))
        )
        predictions = with_expected_variance(
            holdout, fit_profiles(series, split_date, **fit_kwargs)
        )
        histogram = (
            predictions.groupBy(
                _histogram_bin(col("miss"), bins_per_side).alias("step")
            )
            .count()
            .collect()
        )

        # Smooth with a weak Gaussian prior in case there is little or no holdout data.
        gaussian = np.exp(
            -0.5
            * (np.arange(-bins_per_side, bins_per_side + 1) / _BINS_PER_SPREAD) ** 2
        )
        counts = PRIOR_DAYS * gaussian / gaussian.sum()
        for bin_index, count in histogram:
            counts[bin_index] += count
        cumulative_counts = counts.cumsum()
        return cls(cumulative_counts / cumulative_counts[-1])

    def quantile(self, probability: float) -> float:
        """Return the error quantile at ``probability``, in units of spread."""
        return (
            int(np.searchsorted(self.shares, probability)) - len(self.shares) // 2
        ) / _BINS_PER_SPREAD

    def chance_below(self, variance_bps: float) -> Column:
        """Return the probability of a variance at most ``variance_bps``, for rows of :func:`with_expected_variance`."""
        return array_literal(self.shares.tolist(), "double")[
            _histogram_bin(lit(variance_bps), len(self.shares) // 2)
        ]


def forecast(plan: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``predicted_revenue`` to plan rows."""
    predicted = _revenue_from_variance(col("expected_miss")).alias("predicted_revenue")
    return with_expected_variance(plan, profiles).select(*plan.columns, predicted)


def with_prediction_intervals(
    plan: DataFrame, profiles: DataFrame, errors: Errors, coverage: float = 0.9
) -> DataFrame:
    """Add ``lower_revenue`` and ``upper_revenue``, the prediction interval bounds for the given ``coverage``."""
    quantile_levels = {
        "lower_revenue": (1 - coverage) / 2,
        "upper_revenue": (1 + coverage) / 2,
    }
    bounds = [
        _revenue_from_variance(
            col("expected_miss") + col("spread") * errors.quantile(probability)
        ).alias(name)
        for name, probability in quantile_levels.items()
    ]
    return with_expected_variance(plan, profiles).select(*plan.columns, *bounds)


def with_anomaly_risk(
    plan: DataFrame,
    profiles: DataFrame,
    errors: Errors,
    threshold: Threshold = THRESHOLD,
) -> DataFrame:
    """Add ``risk``, the probability that the day is an anomaly in either direction."""
    threshold_bps = float(threshold * 100)
    prob_within_threshold = errors.chance_below(threshold_bps) - errors.chance_below(
        -threshold_bps
    )
    return with_expected_variance(plan, profiles).select(
        *plan.columns, (1 - prob_within_threshold).alias("risk")
    )


def _round_to_bigint(value: Column) -> Column:
    return rint(value).cast("bigint")


def _histogram_bin(variance_bps: Column, bins_per_side: int) -> Column:
    """Return the zero-based error histogram bin for a variance."""
    bin_offset = (
        (variance_bps - col("expected_miss")) / col("spread") * _BINS_PER_SPREAD
    )
    return (_round_to_bigint(clamp(bin_offset, bins_per_side)) + bins_per_side).cast(
        "int"
    )


def _revenue_from_variance(variance_bps: Column) -> Column:
    return col("projected_revenue").cast("double") * (1 + variance_bps / BASIS_POINTS)
