"""Jobs that fit a model, store its predictions and report evaluation metrics."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daytally.functions.dates import date_literal
from daytally.functions.exact import MONEY
from daytally.models import misses, scorecards, segments
from daytally.operators.keys import filter_known_locations
from daytally.operators.reconcile import reconcile_source
from daytally.operators.series import build_variance_series
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import (
    DAILY_ACTUALS,
    DAILY_FLASH,
    LOCATIONS,
    Table,
    declare_table,
)

log = logging.getLogger(__name__)

_PLANNED_DAY_COLUMNS = {
    "date": "date",
    "location_id": "bigint",
    "projected_revenue": MONEY,
}

PROFILES = declare_table(
    "miss_profiles",
    location_id="bigint",
    level="double",
    weekday_effects="map<int,bigint>",
    spread="double",
)
FORECAST = declare_table(
    "revenue_forecast", **_PLANNED_DAY_COLUMNS, predicted_revenue="double"
)
BANDS = declare_table(
    "revenue_bands",
    **_PLANNED_DAY_COLUMNS,
    lower_revenue="double",
    upper_revenue="double",
)
RISKS = declare_table("anomaly_risk", **_PLANNED_DAY_COLUMNS, risk="double")
SEGMENTS = declare_table("location_segments", location_id="bigint", segment="int")
SEGMENT_PROFILES = declare_table(
    "segment_profiles",
    segment="int",
    locations="bigint",
    **dict.fromkeys(segments.WEEKDAYS, "double"),
)


def scorecard_of(predictions: Table) -> Table:
    """Return the evaluation table for a predictions table, with one row per metric."""
    return declare_table(
        f"{predictions.name}_scorecard", measure="string", value="double"
    )


_PREDICTION_TABLES = (FORECAST, BANDS, RISKS)
TABLES = (
    PROFILES,
    *_PREDICTION_TABLES,
    *map(scorecard_of, _PREDICTION_TABLES),
    SEGMENTS,
    SEGMENT_PROFILES,
)


def publish_forecast(store: Store, cutoff: date) -> DataFrame:
    """Train on dates before ``cutoff`` and forecast revenue for every planned day on or after it."""
    profiles = store.replace(
        PROFILES,
        misses.fit_profiles(_read_history(store, cutoff), cutoff),
        arranged=True,
    )
    predictions = misses.forecast(_read_planned_days(store, cutoff), profiles)
    return _publish_predictions(
        store, FORECAST, predictions, scorecards.score_forecast, cutoff
    )


def publish_bands(store: Store, cutoff: date, coverage: float = 0.9) -> DataFrame:
    """Like :func:`publish_forecast`, but publish a prediction interval for each day's revenue."""
    predictions = misses.with_prediction_intervals(
        _read_planned_days(store, cutoff), *_fit_with_errors(store, cutoff), coverage
    )
    return _publish_predictions(
        store, BANDS, predictions, scorecards.score_bands, cutoff
    )


def publish_risks(store: Store, cutoff: date) -> DataFrame:
    """Like :func:`publish_forecast`, but publish each day's anomaly probability."""
    predictions = misses.with_anomaly_risk(
        _read_planned_days(store, cutoff), *_fit_with_errors(store, cutoff)
    )
    return _publish_predictions(
        store, RISKS, predictions, scorecards.score_risks, cutoff
    )


def publish_segments(store: Store, num_segments: int = 4) -> DataFrame:
    """Cluster locations by weekly seasonality, and store the assignments and each segment's mean profile."""
    profiles = materialize(
        segments.build_weekly_profiles(store.read(DAILY_ACTUALS)), "profiles"
    )
    assignments = segments.assign_segments(profiles, num_segments)
    return run_concurrently(
        store.spark,
        partial(store.replace, SEGMENTS, assignments, arranged=True),
        partial(
            store.replace, SEGMENT_PROFILES, segments.segment_profiles(assignments)
        ),
    )[0]


def _read_history(store: Store, cutoff: date) -> DataFrame:
    series = build_variance_series(reconcile_source(store)).select(
        "location_id", "date", "miss"
    )
    return series.filter(col("date") < date_literal(cutoff))


def _read_planned_days(store: Store, cutoff: date) -> DataFrame:
    is_forecast_day = (col("date") >= date_literal(cutoff)) & (
        col("projected_revenue") > 0
    )
    return filter_known_locations(
        store.read(DAILY_FLASH).filter(is_forecast_day), store.read(LOCATIONS)
    ).select(*_PLANNED_DAY_COLUMNS)


def _fit_with_errors(store: Store, cutoff: date) -> list:
    history = materialize(_read_history(store, cutoff), "history")
    return run_concurrently(
        store.spark,
        lambda: store.replace(
            PROFILES, misses.fit_profiles(history, cutoff), arranged=True
        ),
        partial(misses.Errors.measure, history, cutoff),
    )


def _publish_predictions(
    store: Store,
    table: Table,
    predictions: DataFrame,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
    cutoff: date,
) -> DataFrame:
    stored_predictions = store.replace(table, predictions)
    scorecard = score_fn(
        stored_predictions,
        store.read(DAILY_ACTUALS).filter(col("date") >= date_literal(cutoff)),
    )
    metrics = store.replace(
        scorecard_of(table),
        scorecard.unpivot([], None, "measure", "value"),
        arranged=True,
    )
    log.info("%s since %s: %s", table.name, cutoff, dict(metrics.collect()))
    return stored_predictions
