"""A mistyped year must not fail a load: the row is stored if it is otherwise valid, and rejected if not."""

import pytest

from daytally.jobs import variance_table
from daytally.jobs.daily_close import catch_up
from daytally.jobs.outputs import VARIANCE_TABLE, rejects_of
from daytally.jobs.restate import restate_actuals
from daytally.operators.keys import collect_distinct_dates
from daytally.sources.tables import ACTUALS_FEED, DAILY_ACTUALS, FLASH_FEED
from daytally.streaming.inbox import Inbox
from daytally.streaming.ingest import ingest
from daytally.streaming.overdue import get_overdue_notices
from daytally.streaming.publishers import LIVE_VARIANCE
from daytally.streaming.watch import update_live_tables
from tests.building import make_df, collect_rows, collect_sorted_rows

FAR = "+20260-07-26"
FURTHER = "+2026000-07-26"
ANCIENT = "-2026000-07-26"


@pytest.fixture
def feeds(folder_of):
    rows = [
        (location_id, "2026-07-27", FAR, location_id, "100.00", 1)
        for location_id in (1, 2, 3)
    ]
    plan_rows = [
        *rows,
        (4, "2026-07-27", FURTHER, 1, "1.00", 1),
        (5, "2026-07-27", ANCIENT, 1, "1.00", 1),
    ]
    actuals_rows = [
        *rows,
        (4, "2026-07-27", FURTHER, 1, "9.00", 1),
        (5, "2026-07-27", FAR, None, "1.00", 1),
    ]
    return folder_of({FLASH_FEED: plan_rows, ACTUALS_FEED: actuals_rows})


def collect_far_date_rows(df, *columns):
    return collect_sorted_rows(
        df.filter("year(date) != 2026").selectExpr("string(date)", *columns)
    )


STORED_ROWS = [
    (FAR, 1, "100.00"),
    (FAR, 2, "100.00"),
    (FAR, 3, "100.00"),
    (FURTHER, 1, "9.00"),
]


def test_far_dates_are_closed_independently_and_can_be_restated(spark, store, feeds):
    variance_table.rebuild(store)
    assert collect_far_date_rows(catch_up(store, feeds), "status", "anomalies") == [
        (FAR, "passed", 0),
        (FURTHER, "count_mismatch", None),
        (ANCIENT, "count_mismatch", None),
    ]
    assert collect_far_date_rows(store.read(rejects_of(ACTUALS_FEED)), "reason") == [
        (FAR, "location_id: not_null")
    ]

    restate_actuals(
        store, make_df(spark, ACTUALS_FEED, [(6, "2026-07-28", FAR, 1, "50.00", 1)])
    )
    for table in (DAILY_ACTUALS, VARIANCE_TABLE):
        assert collect_far_date_rows(
            store.read(table), "location_id", "actual_revenue"
        ) == [(FAR, 1, "50.00"), *STORED_ROWS[1:]]


def test_all_streams_handle_far_dates(spark, store, feeds, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for _ in inbox.replay(feeds, [FLASH_FEED, ACTUALS_FEED], 1):
        ingest(store, inbox)
        update_live_tables(store, inbox)
    for table in (DAILY_ACTUALS, LIVE_VARIANCE):
        assert (
            collect_far_date_rows(store.read(table), "location_id", "actual_revenue")
            == STORED_ROWS
        )
    assert collect_rows(store.read(rejects_of(ACTUALS_FEED)), "feed_id") == [(5,)]
    assert collect_far_date_rows(get_overdue_notices(store)) == [(ANCIENT,)]


def test_collect_distinct_dates_collapses_far_dates_to_none(spark):
    assert collect_distinct_dates(
        spark.range(10**5, 10**6).selectExpr("date_from_unix_date(int(id)) AS date")
    ) == [None]
