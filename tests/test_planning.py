"""Test trend plans, roll-forwards and scenarios."""

from datetime import date

import pytest

from daytally.jobs.roll_forward import roll_plan_forward
from daytally.operators import planning, seasonality
from daytally.sources.tables import (
    DAILY_ACTUALS,
    DAILY_FLASH,
    GROWTH_RATES,
    LOCATIONS,
    PLAN_BASELINES,
    SCENARIO_RATES,
)
from tests.building import make_df, collect_rows, collect_sorted_rows

RUN_DATE = date(2026, 7, 20)
PROJECTION_COLUMNS = "projected_revenue", "projected_attendance"


@pytest.fixture
def locations(spark):
    return make_df(spark, LOCATIONS, [(1, "Old", "Port"), (2, "New", "Port")])


def test_trend_avoids_intermediate_rounding_and_ends_day_before_run_date(spark):
    baselines_df = make_df(
        spark,
        PLAN_BASELINES,
        [(1, 1, "2000.00", 90, "0.10"), (2, None, "1.00", 1, "0")],
    )
    projections = collect_sorted_rows(
        planning.project_trend(baselines_df, RUN_DATE), "date", *PROJECTION_COLUMNS
    )
    assert len(projections) == 90
    assert [projections[offset] for offset in (0, 30, 45, 89)] == [
        ("2026-04-21", "2000.00", 90),
        ("2026-05-21", "2066.67", 93),
        ("2026-06-05", "2100.00", 94),
        ("2026-07-19", "2197.78", 98),
    ]
    with pytest.raises(ValueError, match="at least one day"):
        planning.project_trend(baselines_df, RUN_DATE, days=0)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [(False, ("2026-07-30", "1.50", 230)), (True, ("2026-07-19", "2.68", 115))],
)
def test_roll_forward_applies_growth_to_latest_projection_or_default(
    spark, locations, as_of, expected
):
    plan_df = make_df(
        spark,
        DAILY_FLASH,
        [(2, "2026-07-19", 1, "5.35", 100), (1, "2026-07-30", 1, "3.00", 200)],
    )
    rate_rows = [
        (5, RUN_DATE, 1, "0.5", "1.15"),
        (6, RUN_DATE, 1, "9", "9"),
        (7, RUN_DATE, 2, "1.02", "1.02"),
    ]
    rolled_df = planning.roll_forward(
        locations, plan_df, make_df(spark, GROWTH_RATES, rate_rows), RUN_DATE, as_of
    )
    assert collect_sorted_rows(
        rolled_df, "location_id", "base_date", *PROJECTION_COLUMNS
    ) == [(1, *expected), (2, None, "2550.00", 153)]


def test_roll_forward_chain_compounds_rounding_uses_stored_rows_and_keeps_value_on_overflow(
    spark, locations
):
    plan_df = make_df(
        spark,
        DAILY_FLASH,
        [(1, "2026-07-19", 1, "0.05", 3), (2, "2026-07-22", 1, "90000000.00", 10)],
    )
    rates_df = make_df(
        spark,
        GROWTH_RATES,
        [(day, f"2026-07-{day}", 1, "1.5", "1.5") for day in range(20, 24)],
    )
    rolled_df = planning.roll_forward_chain(
        locations, plan_df, rates_df, RUN_DATE, 5
    ).filter("location_id = 1")
    assert [row[2:] for row in collect_sorted_rows(rolled_df)] == [
        ("0.08", 4, "rolled"),
        ("0.12", 6, "rolled"),
        ("90000000.00", 10, "stored"),
        ("90000000.00", 10, "held"),
        ("90000000.00", 10, "rolled"),
    ]


def test_roll_forward_inserts_only_missing_rows_and_is_idempotent(spark, store):
    run_date = date(2026, 7, 22)
    rates_df = make_df(
        spark, GROWTH_RATES, [(n, run_date, n, "1.1", None) for n in (1, 3)]
    )
    assert collect_sorted_rows(roll_plan_forward(store, rates_df, run_date)) == [
        (1, "2026-07-22", False, "1000.00", 100),
        (2, "2026-07-22", False, "1000.00", 100),
        (3, "2026-07-21", True, "1100.00", 100),
    ]
    stored_rows = collect_sorted_rows(store.read(DAILY_FLASH))
    assert (
        collect_rows(roll_plan_forward(store, rates_df, run_date), "inserted")
        == [(False,)] * 3
    )
    assert collect_sorted_rows(store.read(DAILY_FLASH)) == stored_rows


@pytest.mark.parametrize(
    ("as_of", "second_base"), [(False, "2026-09-05"), (True, "2026-07-22")]
)
def test_roll_forward_extends_lookback_for_location_without_recent_rows(
    spark, store, as_of, second_base
):
    store.append(
        DAILY_FLASH,
        make_df(
            spark,
            DAILY_FLASH,
            [(9, "2026-08-31", 1, 1, 1), (10, "2026-09-05", 2, 1, 1)],
        ),
    )
    rolled_df = roll_plan_forward(
        store, make_df(spark, GROWTH_RATES, []), date(2026, 9, 1), as_of
    )
    assert collect_sorted_rows(rolled_df, "location_id", "base_date") == [
        (1, "2026-08-31"),
        (2, second_base),
        (3, "2026-07-21"),
    ]


def test_seasonal_plan_uses_weekday_pattern_of_historical_actuals(spark, locations):
    plan_df = make_df(
        spark,
        DAILY_FLASH,
        [(1, "2026-07-19", 1, "100.00", 10), (2, RUN_DATE, 1, "999.00", 99)],
    )
    history = [
        ("2026-07-13", "300.00", 10),
        ("2026-07-14", "100.00", 30),
        ("2026-07-15", "-1.00", 5),
    ]
    rows = [
        (i, day, 1, *measures)
        for i, (day, *measures) in enumerate([*history, (RUN_DATE, "900.00", 90)])
    ]
    seasonal_df = seasonality.build_seasonal_plan(
        locations, plan_df, make_df(spark, DAILY_ACTUALS, rows), RUN_DATE, 3
    )
    assert collect_sorted_rows(
        seasonal_df.filter("location_id = 1"), "date", *PROJECTION_COLUMNS
    ) == [
        ("2026-07-20", "150.00", 5),
        ("2026-07-21", "50.00", 15),
        ("2026-07-22", "100.00", 10),
    ]
    assert (
        collect_rows(seasonal_df.filter("location_id = 2"), *PROJECTION_COLUMNS)
        == [("2500.00", 150)] * 3
    )
