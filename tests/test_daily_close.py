"""Test the daily close, catch-up and dashboard refresh jobs."""

from datetime import date
from pathlib import Path

import pytest

from daytally.jobs import dashboard
from daytally.jobs.daily_close import ValidationFailed, catch_up, close_date, run_day
from daytally.jobs.outputs import ANOMALY_REPORT, DATE_STATUS
from daytally.jobs.roll_forward import roll_plan_forward
from daytally.plans import loads
from daytally.sources.store import Store
from daytally.sources.tables import (
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAILY_FLASH,
    FLASH_FEED,
    GROWTH_RATES,
    LOCATIONS,
)
from tests.building import collect_rows, collect_sorted_rows
from tests.faults import crash_before_write

COMPLETED = date(2026, 7, 22)
INCOMPLETE = date(2026, 7, 23)


@pytest.fixture
def feeds(folder_of):
    """Return feeds with the missing rows for July 22, a resent row for July 21 and a single refund for July 23."""
    return folder_of(
        {
            FLASH_FEED: [
                (1, "2026-07-24", COMPLETED, 3, "900.00", 90),
                (2, "2026-07-24", "2026-07-21", 1, "1", 1),
            ],
            ACTUALS_FEED: [
                (1, "2026-07-24", COMPLETED, 2, "500.00", 50),
                (2, "2026-07-24", INCOMPLETE, 1, "-5.00", 0),
                (3, "2026-07-24", "2026-07-24", 99, "5.00", 1),
            ],
        }
    )


def test_close_date_is_idempotent_after_crash(store, feeds):
    with crash_before_write(DAILY_ACTUALS):
        close_date(store, feeds, COMPLETED)
    for _ in range(2):
        close_date(store, feeds, COMPLETED)
    assert collect_sorted_rows(store.read(ANOMALY_REPORT), "line_no", "message") == [
        (0, "1 anomaly(ies) flagged for 2026-07-22:"),
        (1, "  - Harbor Club: -50.00% (under_projection)"),
    ]
    assert collect_rows(store.read(DATE_STATUS), "date", "status") == [
        ("2026-07-22", "passed")
    ]
    for table in (DAILY_FLASH, DAILY_ACTUALS):
        assert (
            store.read(table).count()
            == store.read(table).select("id").distinct().count()
            == 9
        )


def test_failed_validation_keeps_loaded_rows_and_skips_report(store, feeds):
    with pytest.raises(
        ValidationFailed,
        match="expected 3 locations, got 0 flash rows and 1 actuals rows",
    ):
        close_date(store, feeds, INCOMPLETE)
    assert collect_rows(store.read(DAILY_ACTUALS, [INCOMPLETE]), "actual_revenue") == [
        ("-5.00",)
    ]
    assert store.read(ANOMALY_REPORT).isEmpty()


def test_jobs_fail_before_writing_when_locations_are_missing(spark, feeds, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    jobs = (
        lambda: close_date(store, feeds, COMPLETED),
        lambda: run_day(store, feeds, COMPLETED),
        lambda: catch_up(store, feeds),
        lambda: roll_plan_forward(store, feeds.read(GROWTH_RATES), COMPLETED),
    )
    for job in jobs:
        with pytest.raises(ValueError, match="no locations"):
            job()
    assert not Path(store.root).exists()


def test_daily_run_rolls_forward_missing_plans_and_continues_after_failed_date(
    spark, folder_of, tmp_path
):
    day1, day2 = "2026-07-20", "2026-07-21"
    actuals = [
        (day1, 1, "1.00"),
        (day1, 2, "1.00"),
        (day1, 3, "1.00"),
        (day1, 4, "1.00"),
    ]
    actuals += [
        (day2, 1, "100.00"),
        (day2, 2, "300.00"),
        (day2, 3, "2500.00"),
        (day2, 4, "99999999.00"),
    ]
    source = folder_of(
        {
            LOCATIONS: [(location_id, "Club", "Port") for location_id in (1, 2, 3, 4)],
            DAILY_FLASH: [
                (1, day1, 1, "100.00", 10),
                (2, "2026-08-01", 4, "99999999.00", 4),
            ],
            FLASH_FEED: [
                (1, "2026-07-19", day1, 1, "7.00", 7),
                (2, "2026-07-19 23:59:59", day1, 2, "200.05", 20),
                (3, "2026-07-20 00:00:00", day1, 3, "7.00", 7),
            ],
            ACTUALS_FEED: [(n, "2026-09-01", *row, 1) for n, row in enumerate(actuals)],
            GROWTH_RATES: [
                (1, day1, 4, "1.03", 1),
                (3, day2, 2, "2", "2"),
                (2, day2, 2, "1.1", "1.09"),
            ],
        }
    )
    root = str(tmp_path / "store")
    assert collect_sorted_rows(
        loads.daily_run(spark, source.path, days=2, store_root=root)
    ) == [
        (day1, 1, "stored", "100.00", 10, False, None),
        (day1, 2, "feed", "200.05", 20, False, None),
        (day1, 3, "rolled", "2500.00", 150, False, None),
        (day1, 4, None, None, None, False, None),
        (day2, 1, "rolled", "100.00", 10, True, None),
        (day2, 2, "rolled", "220.06", 21, True, "36.33"),
        (day2, 3, "rolled", "2500.00", 150, True, None),
        (day2, 4, "rolled", "99999999.00", 4, True, None),
    ]
    store = Store(spark, root, base=source)
    tables = (DAILY_FLASH, DAILY_ACTUALS, ANOMALY_REPORT)
    snapshot = [collect_sorted_rows(store.read(table)) for table in tables]
    run_day(store, source, date.fromisoformat(day2))
    assert [collect_sorted_rows(store.read(table)) for table in tables] == snapshot


def test_catch_up_validates_each_date_independently(store, feeds):
    assert collect_sorted_rows(catch_up(store, feeds)) == [
        ("2026-07-21", 0, 3, 3, "invalid_values", None),
        ("2026-07-22", 2, 3, 3, "passed", 1),
        ("2026-07-23", 1, 0, 1, "count_mismatch", None),
    ]
    assert collect_rows(catch_up(store, feeds), "inserted_rows") == [(0,)] * 3
    assert collect_rows(store.read(ANOMALY_REPORT), "date") == [("2026-07-22",)] * 2


def test_dashboard_refresh_overwrites_all_panels(store, golden_pairs):
    panels = (
        dashboard.HEADLINES,
        dashboard.OPTIONS,
        dashboard.TREND,
        dashboard.MEAN_VARIANCE,
        dashboard.ANOMALIES,
    )
    dashboard.refresh_dashboard(store, golden_pairs)
    assert [store.read(panel).count() for panel in panels] == [3, 3, 14, 2, 4]
    assert collect_sorted_rows(store.read(dashboard.MEAN_VARIANCE)) == [
        ("Harbor Club", -20.0),
        ("North Club", -9.302),
    ]
    assert store.read(dashboard.NOTICES).isEmpty()

    dashboard.refresh_dashboard(store, golden_pairs.filter("date = DATE'2026-07-22'"))
    assert [store.read(panel).count() for panel in panels] == [2, 2, 2, 1, 0]
    assert collect_rows(store.read(dashboard.NOTICES)) == [
        ("No anomalies currently flagged.",)
    ]
