"""After a full refresh, inputs still use the register's location ids and must be mapped to the renumbered ids."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from daytally import inventory
from daytally.jobs import loading
from daytally.jobs.daily_close import run_day
from daytally.jobs.dashboard import refresh_dashboard
from daytally.jobs.full_refresh import full_refresh
from daytally.jobs.outputs import NEW_LOCATION_IDS, rejects_of
from daytally.jobs.register import apply_register
from daytally.jobs.restate import restate_actuals
from daytally.operators.reconcile import reconcile_source, with_location
from daytally.sources.tables import (
    ACTUALS,
    ACTUALS_FEED,
    DAILY_ACTUALS,
    FLASH_FEED,
    GROWTH_RATES,
    LOCATION_FEED,
    LOCATIONS,
    MEMBER_FEED,
    MEMBERS,
    SHEET_LINES,
)
from daytally.streaming.inbox import Inbox
from daytally.streaming.ingest import ingest
from daytally.streaming.projections import get_latest_projections
from daytally.streaming.publishers import ALERTS
from daytally.streaming.watch import update_live_tables
from tests.building import make_df, collect_rows, collect_sorted_rows

# The full refresh renumbers location ids 2 and 3 to 1 and 2.
LOCATION_MESSAGES = [
    (1, "2026-07-01", 2, "Club Two", "Port"),
    (2, "2026-07-01", 3, "Club Three", "Port"),
]
DAY = date(2026, 8, 1)
ACTUALS_MESSAGES = [
    (location_id, "2026-08-02", DAY, location_id, location_id * 111, 1)
    for location_id in (1, 2, 3)
]


@pytest.fixture
def refreshed(store, folder_of):
    full_refresh(store, folder_of({LOCATION_FEED: LOCATION_MESSAGES}))
    return store


def collect_by_location_name(store, df, *columns):
    return collect_sorted_rows(
        with_location(df, store.read(LOCATIONS)), "location_name", *columns
    )


def test_daily_run_restatement_and_onboarding_map_location_ids(
    spark, refreshed, folder_of
):
    flash_rows = [(1, "2026-07-31", DAY, 2, "200.00", 1)]
    rate_rows = [(1, DAY, 3, "0.5", 1)]
    run_day(
        refreshed,
        folder_of(
            {
                FLASH_FEED: flash_rows,
                ACTUALS_FEED: ACTUALS_MESSAGES,
                GROWTH_RATES: rate_rows,
            }
        ),
        DAY,
    )
    restate_actuals(
        refreshed,
        make_df(spark, ACTUALS_FEED, [(9, "2026-08-03", DAY, 2, "223.00", 1)]),
    )
    assert collect_sorted_rows(
        reconcile_source(refreshed),
        "location_name",
        "projected_revenue",
        "actual_revenue",
    ) == [
        ("Club Three", "1250.00", "333.00"),
        ("Club Two", "200.00", "223.00"),
    ]
    assert collect_rows(refreshed.read(rejects_of(ACTUALS_FEED)), "location_id") == [
        (1,)
    ]

    register_df = make_df(
        spark,
        LOCATION_FEED,
        [*LOCATION_MESSAGES, (3, "2026-08-04", 1, "Club One", "Port")],
    )
    for _ in range(2):
        loading.onboard_locations(refreshed, register_df)
    loading.readmit_rejects(refreshed, ACTUALS)
    apply_register(
        refreshed,
        make_df(spark, LOCATION_FEED, [(4, "2026-08-05", 3, "Club III", "Port")]),
    )
    assert collect_by_location_name(
        refreshed, refreshed.read(DAILY_ACTUALS), "location_id", "actual_revenue"
    ) == [
        ("Club III", 2, "333.00"),
        ("Club One", 3, "111.00"),
        ("Club Two", 1, "223.00"),
    ]


def test_sheet_backfill_and_member_load_map_location_ids(spark, refreshed):
    lines = [(n, n, "a.csv", f"2025-12-01,1,1,{n},1") for n in (1, 2)]
    loading.load_sheet_lines(refreshed, make_df(spark, SHEET_LINES, lines))
    loading.backfill_from_sheets(refreshed)
    assert collect_by_location_name(
        refreshed, refreshed.read(DAILY_ACTUALS), "actual_revenue"
    ) == [("Club Two", "2.00")]

    # Synthetic sign-up records.
    sign_ups = [(n, "2026-09-01", n, '{"join_date": "2026-08-30"}') for n in (1, 3)]
    loading.load_members(refreshed, make_df(spark, MEMBER_FEED, sign_ups))
    assert collect_by_location_name(refreshed, refreshed.read(MEMBERS)) == [
        ("Club Three",)
    ]


def test_streams_map_location_ids_and_second_refresh_clears_old_rows(
    spark, refreshed, folder_of, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.deliver(
        FLASH_FEED, make_df(spark, FLASH_FEED, [(1, "2026-07-31", DAY, 2, "111.00", 1)])
    )
    inbox.deliver(ACTUALS_FEED, make_df(spark, ACTUALS_FEED, ACTUALS_MESSAGES))
    ingest(refreshed, inbox)
    update_live_tables(refreshed, inbox)
    actuals = collect_by_location_name(
        refreshed, refreshed.read(DAILY_ACTUALS), "actual_revenue"
    )
    assert actuals == [("Club Three", "333.00"), ("Club Two", "222.00")]
    assert collect_rows(refreshed.read(ALERTS), "message") == [
        ("Club Two: 100.00% (over_projection)",)
    ]
    latest_projections = collect_by_location_name(
        refreshed, get_latest_projections(refreshed), "projected_revenue"
    )
    assert latest_projections == [("Club Three", "2500.00"), ("Club Two", "111.00")]

    refresh_dashboard(refreshed, reconcile_source(refreshed))
    loading.load_sheet_lines(
        refreshed, make_df(spark, SHEET_LINES, [(1, 2, "a.csv", "2025-12-01,1,1,1,1")])
    )
    full_refresh(refreshed, folder_of({LOCATION_FEED: LOCATION_MESSAGES}))
    non_empty_tables = [
        table
        for table in inventory.list_tables(refreshed)
        if not refreshed.read(table).isEmpty()
    ]
    assert non_empty_tables == [LOCATIONS, NEW_LOCATION_IDS]


def test_missing_member_status_column_defaults_to_active(store, folder_of):
    source = folder_of(
        {LOCATION_FEED: LOCATION_MESSAGES, MEMBERS: [(7, 3, "2025-01-01", None)]}
    )
    members_path = f"{source.path}/members.parquet"
    pq.write_table(pq.read_table(members_path).drop_columns("status"), members_path)
    assert full_refresh(store, source)["members"] == 1
    assert collect_rows(store.read(MEMBERS)) == [(1, 2, "2025-01-01", "active")]
