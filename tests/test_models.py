"""Test the ML models: holdout accuracy, no data leakage, determinism, and edge-case inputs."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from daytally.jobs import training
from daytally.models import segments, unusual_days
from daytally.operators.reconcile import with_variances
from daytally.plans import learning
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, DAY_KEY
from tests.awkward import (
    KNOWN_LOCATION_IDS,
    NO_HISTORY_LOCATION_ID,
    generate_edge_case_tables,
)
from tests.building import MATCHED, day, make_df, collect_rows, collect_sorted_rows

PREDICTORS = [learning.revenue_forecast, learning.revenue_bands, learning.anomaly_risk]


@pytest.fixture
def chain(spark, medium_dir, tmp_path):
    return Store(spark, str(tmp_path), base=Folder(spark, medium_dir))


def held_out(store, predictions_df):
    holdout_df = predictions_df.join(store.read(DAILY_ACTUALS), DAY_KEY).drop("date")
    return holdout_df.toArrow().to_pandas().astype(float)


def read_scorecard(store, table):
    return dict(collect_rows(store.read(training.scorecard_of(table))))


def test_forecast_has_lower_error_than_plan(chain):
    holdout = held_out(chain, training.publish_forecast(chain, learning.CUTOFF)).query(
        "actual_revenue > 0"
    )
    model_error = (
        (holdout.predicted_revenue / holdout.actual_revenue - 1).abs().median()
    )
    plan_error = (holdout.projected_revenue / holdout.actual_revenue - 1).abs().median()
    assert model_error <= 0.75 * plan_error
    expected = {
        "days": len(holdout),
        "model_error": model_error,
        "plan_error": plan_error,
    }
    assert read_scorecard(chain, training.FORECAST) == pytest.approx(expected, rel=0.01)


def test_prediction_intervals_have_90_percent_coverage(chain):
    holdout = held_out(chain, training.publish_bands(chain, learning.CUTOFF))
    coverage = holdout.actual_revenue.between(
        holdout.lower_revenue, holdout.upper_revenue
    ).mean()
    width = (
        (holdout.upper_revenue - holdout.lower_revenue) / holdout.projected_revenue
    ).median()
    assert 0.87 <= coverage <= 0.93
    assert width <= 0.25
    expected = {"days": len(holdout), "coverage": coverage, "width": width}
    assert read_scorecard(chain, training.BANDS) == pytest.approx(expected, rel=0.01)


def test_risk_scores_meet_minimum_auc_and_match_anomaly_rate(chain):
    holdout = held_out(chain, training.publish_risks(chain, learning.CUTOFF))
    is_anomaly = (
        holdout.actual_revenue / holdout.projected_revenue - 1
    ).abs() >= 0.14995 - 1e-12
    u_statistic = (
        holdout.risk.rank()[is_anomaly].sum()
        - is_anomaly.sum() * (is_anomaly.sum() + 1) / 2
    )
    auc = u_statistic / (is_anomaly.sum() * (~is_anomaly).sum())
    assert auc >= 0.7
    assert holdout.risk.mean() == pytest.approx(is_anomaly.mean(), abs=0.03)
    assert read_scorecard(chain, training.RISKS)["auc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize("predict", PREDICTORS)
def test_predictions_ignore_holdout_actuals_and_row_order(spark, folder_of, predict):
    tables = generate_edge_case_tables()
    tables[DAILY_FLASH].append((1, learning.CUTOFF, NO_HISTORY_LOCATION_ID, 100, 1))
    predictions = collect_sorted_rows(
        predict(spark, folder_of(tables).path).drop("projected_revenue")
    )

    plan_keys = [
        row[1:3]
        for row in tables[DAILY_FLASH]
        if row[1] >= learning.CUTOFF and row[3] > 0
    ]
    assert [row[:2] for row in predictions] == sorted(
        (str(row_date), location_id)
        for row_date, location_id in plan_keys
        if location_id in KNOWN_LOCATION_IDS
    )
    assert all(math.isfinite(value) for row in predictions for value in row[2:])
    assert all(row[2] <= row[-1] for row in predictions)
    assert predict is not learning.anomaly_risk or all(
        0 <= row[2] <= 1 for row in predictions
    )

    tables[DAILY_ACTUALS] = [
        row for row in reversed(tables[DAILY_ACTUALS]) if row[1] < learning.CUTOFF
    ]
    assert (
        collect_sorted_rows(
            predict(spark, folder_of(tables).path).drop("projected_revenue")
        )
        == predictions
    )


@pytest.mark.parametrize(
    "query", [*PREDICTORS, learning.location_segments, learning.unusual_day_scores]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_segments_explain_most_weekly_profile_variance(chain):
    assignments = (
        training.publish_segments(chain)
        .toArrow()
        .to_pandas()
        .set_index("location_id")
        .segment
    )
    actuals = (
        chain.read(DAILY_ACTUALS).where("actual_attendance > 0").toArrow().to_pandas()
    )
    weekday_means = actuals.groupby(
        ["location_id", actuals.date.map(lambda d: d.weekday())]
    ).actual_attendance.mean()
    profiles = weekday_means.unstack().apply(lambda week: week / week.mean(), axis=1)

    centroids = profiles.groupby(assignments).mean()
    within_cluster_sse = (
        ((profiles - profiles.groupby(assignments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        within_cluster_sse <= 0.1 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert np.allclose(
        [row[2:] for row in collect_sorted_rows(chain.read(training.SEGMENT_PROFILES))],
        centroids,
    )


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_identical_profiles_share_a_segment_and_rare_profiles_are_separated(
    spark, rhythms
):
    peak_days = [0] * 40 + list(range(1, rhythms))
    rows = [
        (
            0,
            day(offset),
            location_id,
            1,
            (location_id + 1) * (11 if offset == peak_day else 10),
        )
        for location_id, peak_day in enumerate(peak_days)
        for offset in range(7)
    ]
    closed_on_monday = [(0, day(offset), -1, 1, offset) for offset in range(7)]
    profiles_df = segments.build_weekly_profiles(
        make_df(spark, DAILY_ACTUALS, rows + closed_on_monday)
    )
    locations_by_segment = defaultdict(set)
    for location_id, segment in collect_rows(
        segments.assign_segments(profiles_df), "location_id", "segment"
    ):
        locations_by_segment[segment].add(location_id)
    assert sorted(locations_by_segment) == list(range(rhythms))
    assert sorted(map(len, locations_by_segment.values())) == [1] * (rhythms - 1) + [40]


def test_isolated_outliers_score_above_weekly_seasonality_and_city_effects(spark):
    rng, rows = random.Random(2), []
    for location_id in range(30):
        for offset in range(70):
            attendance = (
                1000
                * rng.gauss(1, 0.04)
                * (1.6 if offset % 7 == 5 else 1)
                * (0.6 if offset == 20 else 1)
            )
            spend = (
                10
                * rng.gauss(1, 0.03)
                * (1.4 if (location_id, offset) == (3, 40) else 1)
            )
            attendance *= 0.6 if (location_id, offset) == (4, 41) else 1
            rows.append(
                (
                    location_id,
                    day(offset),
                    10_000,
                    round(attendance * spend),
                    1000,
                    round(attendance),
                    "Port",
                )
            )
    scores = (
        unusual_days.compute_outlier_scores(
            with_variances(make_df(spark, MATCHED, rows))
        )
        .toArrow()
        .to_pandas()
    )

    top_outliers = scores.nlargest(2, "score").set_index("location_id")
    assert top_outliers.date.to_dict() == {3: day(40), 4: day(41)}
    assert top_outliers.main_measure.to_dict() == {3: "spend", 4: "attendance"}
    assert scores[scores.date == day(20)].city_effect_pct.between(-45, -30).all()
    assert 1 < scores.score.median() < 1.5


def test_every_matched_pair_has_finite_outlier_score(spark, awkward_dir):
    scores = learning.unusual_day_scores(spark, awkward_dir).toArrow().to_pandas()
    plan_keys, actuals_keys = (
        {row[1:3] for row in generate_edge_case_tables()[table]}
        for table in (DAILY_FLASH, DAILY_ACTUALS)
    )
    assert sorted(zip(scores.date, scores.location_id)) == sorted(
        key for key in plan_keys & actuals_keys if key[1] in KNOWN_LOCATION_IDS
    )
    assert np.isfinite(scores.select_dtypes("number")).all(axis=None)
