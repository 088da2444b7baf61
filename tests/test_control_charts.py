"""Test per-location statistics against brute-force reference implementations that use exact fractions."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest

from daytally.operators import anomalies, control_charts
from tests.building import day, make_pairs_with_pcts, collect_rows
from tests.comparing import assert_same_rows


def generate_noisy_series(seed, length):
    rng = random.Random(seed)
    levels = [rng.uniform(-8, 8)] * rng.randrange(length) + [
        rng.uniform(-20, 20)
    ] * length
    return [
        (
            None
            if rng.random() < 0.05
            else round(level + rng.gauss(0, 5) * rng.choice([1] * 15 + [8, 60]), 2)
        )
        for level in levels[:length]
    ]


SERIES = {
    1: [5] * 40,
    2: [0] * 14 + [9] * 14 + [0] * 14,
    3: [0] * 17 + [0.3, -0.3],
    4: [0] * 18 + [0.3, -0.3],
    5: [1, -1] * 20 + [10**power for power in range(1, 8)],
    6: [44, 43.99, 4.01, -44, -24, -24, 3],
    7: [7],
    8: [None, None],
    9: [1, 2] * 13 + [3],
    10: [1, 2] * 14,
    11: [0] * 17 + [99_999_899.99, -99_999_899.99],
    **{seed: generate_noisy_series(seed, 10 * seed - 100) for seed in range(12, 24)},
}


@pytest.fixture(scope="module")
def pairs(spark):
    return make_pairs_with_pcts(spark, SERIES)


def iter_series():
    for location_id, pcts in SERIES.items():
        observations = [
            (str(day(offset)), Fraction(str(pct)))
            for offset, pct in enumerate(pcts)
            if pct is not None
        ]
        yield location_id, [date for date, _ in observations], [
            pct for _, pct in observations
        ]


def test_z_scores_use_only_earlier_days(pairs):
    expected = []
    for location_id, dates, pcts in iter_series():
        for day_index in range(14, len(pcts)):
            stddev = statistics.stdev(pcts[:day_index])
            z_score = (
                stddev
                and float(pcts[day_index] - statistics.mean(pcts[:day_index])) / stddev
            )
            if abs(z_score) >= 3:
                expected.append((dates[day_index], location_id, day_index, z_score))
    result_df = control_charts.find_zscore_anomalies(pairs).drop("revenue_variance_pct")
    assert_same_rows(collect_rows(result_df), expected)


def test_level_shifts_use_earliest_optimal_change_point(pairs):
    def sum_squared_errors(segment):
        return statistics.pvariance(segment) * len(segment)

    expected = []
    for location_id, dates, pcts in iter_series():
        pcts = [Fraction(max(-50, min(50, pct))) for pct in pcts]
        errors = {
            split: sum_squared_errors(pcts[:split]) + sum_squared_errors(pcts[split:])
            for split in range(14, len(pcts) - 13)
        }
        if errors:
            split = min(errors, key=errors.get)
            expected.append(
                (
                    location_id,
                    dates[split],
                    statistics.mean(pcts[:split]),
                    statistics.mean(pcts[split:]),
                )
            )
    assert_same_rows(collect_rows(control_charts.detect_level_shifts(pairs)), expected)


def test_cusum_alarm_resets_both_sums(pairs):
    expected = []
    for location_id, dates, pcts in iter_series():
        upper_sum = lower_sum = run_length = 0
        for date, pct in zip(dates, pcts):
            upper_sum = max(0, upper_sum + pct - 4)
            lower_sum = max(0, lower_sum - pct - 4)
            run_length = run_length + 1
            for direction, score in (
                ("over_projection", upper_sum),
                ("under_projection", lower_sum),
            ):
                if score >= 40:
                    expected.append(
                        (
                            date,
                            location_id,
                            direction,
                            str(Decimal(int(score * 100)).scaleb(-2)),
                            run_length,
                        )
                    )
                    upper_sum = lower_sum = run_length = 0
    assert_same_rows(collect_rows(control_charts.detect_cusum_drift(pairs)), expected)


def test_sigma_clipping_iterates_until_all_values_are_within_inclusive_limits(pairs):
    expected = []
    for location_id, _, pcts in iter_series():
        remaining, iterations = pcts, 0
        while len(remaining) >= 2:
            mean, variance = statistics.mean(remaining), statistics.variance(remaining)
            inliers = [pct for pct in remaining if (pct - mean) ** 2 <= 9 * variance]
            if inliers == remaining:
                margin = 3 * variance**0.5
                expected.append(
                    (
                        location_id,
                        len(remaining),
                        len(pcts) - len(remaining),
                        iterations,
                        mean - margin,
                        mean + margin,
                    )
                )
                break
            remaining, iterations = inliers, iterations + 1
    assert max(row[3] for row in expected) >= 5
    assert_same_rows(
        collect_rows(control_charts.compute_sigma_clipped_limits(pairs)), expected
    )


@pytest.mark.parametrize("min_days", [1, 3])
def test_streaks_are_maximal_runs_of_same_flag(pairs, min_days):
    expected = []
    for location_id, pcts in SERIES.items():
        directions = [(pct >= 15) - (pct <= -15) if pct else 0 for pct in pcts]
        for direction, run in groupby(range(len(pcts)), key=directions.__getitem__):
            offsets = list(run)
            if direction and len(offsets) >= min_days:
                expected.append(
                    (
                        location_id,
                        str(day(offsets[0])),
                        str(day(offsets[-1])),
                        len(offsets),
                    )
                )
    streaks_df = anomalies.find_anomaly_streaks(pairs, min_days)
    assert_same_rows(
        collect_rows(streaks_df, "location_id", "first_date", "last_date", "days"),
        expected,
    )
