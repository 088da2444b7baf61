"""Streaming results must match batch results regardless of micro-batch boundaries and crashes."""

from functools import partial

import pytest

from daytally import inventory
from daytally.jobs.outputs import rejects_of
from daytally.operators.keys import union_all
from daytally.plans import streams
from daytally.plans.common import get_expected_sql
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.sources.tables import (
    ACTUALS,
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAILY_FLASH,
    FLASH_FEED,
    SIDES,
)
from daytally.streaming import health, overdue, projections, publishers
from daytally.streaming.arrivals import ARRIVALS, follow_feeds
from daytally.streaming.inbox import Inbox
from daytally.streaming.ingest import ingest
from daytally.streaming.watch import update_live_tables
from tests.building import make_df, collect_rows, collect_sorted_rows
from tests.comparing import assert_matches_sql, run_sql
from tests.faults import crash_after_write, crash_before_write

FEEDS = FLASH_FEED, ACTUALS_FEED


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def awkward(spark, awkward_dir, tmp_path):
    return Store(spark, str(tmp_path / "awkward"), base=Folder(spark, awkward_dir))


def run_with_crashes(store, inbox, job, crash_points):
    """Replay the feeds in one delivery per crash point, crashing the job at that point and then restarting it."""
    for _, crash_point in zip(
        inbox.replay(store.base, FEEDS, len(crash_points)), crash_points, strict=True
    ):
        with crash_point:
            job(store, inbox)
        job(store, inbox)


def assert_equals_batch(store, actual_df, query):
    sql = get_expected_sql(query)
    data_dir = store.base.path
    assert_matches_sql(
        actual_df.select(run_sql(sql, data_dir).column_names), sql, data_dir
    )


def test_ingest_stores_each_key_once(awkward, inbox):
    rejects_table = rejects_of(ACTUALS_FEED)
    run_with_crashes(
        awkward,
        inbox,
        ingest,
        [crash_after_write(DAILY_FLASH), crash_after_write(rejects_table)],
    )
    stored_df = union_all(side.stackable(awkward.read(side.table)) for side in SIDES)
    assert_equals_batch(awkward, stored_df, streams.stream_ingest)
    assert stored_df.select("table_name", "id").distinct().count() == stored_df.count()
    hourly_health = run_sql(
        get_expected_sql(streams.stream_feed_health), awkward.base.path
    )
    assert awkward.read(rejects_table).count() == sum(
        hourly_health["invalid"].to_pylist()
    )


def test_restart_does_not_reprocess_files(spark, store, inbox):
    inbox.deliver(
        ACTUALS_FEED,
        make_df(spark, ACTUALS_FEED, [(1, "2026-08-02", "2026-08-01", 1, "1.00", 1)]),
    )
    for _ in range(2):
        ingest(store, inbox)
    assert (store.last_load(DAILY_ACTUALS), store.last_load(DAILY_FLASH)) == (1, 0)


def test_backlog_drains_in_bounded_micro_batches_and_matches_batch_result(
    spark, awkward, inbox, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for _ in inbox.replay(awkward.base, FEEDS, 1):
        ingest(awkward, Inbox(spark, inbox.path, batch_bytes=1))
    assert awkward.last_load(DAILY_ACTUALS) == 3
    stored_df = union_all(side.stackable(awkward.read(side.table)) for side in SIDES)
    assert_equals_batch(awkward, stored_df, streams.stream_ingest)


def test_live_tables_write_only_changed_keys(spark, store, inbox):
    for day, location_ids in (("2026-08-01", (1, 2, 3)), ("2026-08-02", (2,))):
        for feed in FEEDS:
            rows = [
                (int(day[-1]) * 10 + location_id, day, day, location_id, "1.00", 1)
                for location_id in location_ids
            ]
            inbox.deliver(feed, make_df(spark, feed, rows))
        update_live_tables(store, inbox)
    for table in (
        publishers.LIVE_KPIS,
        projections.NEWEST_PLAN,
        health.health_table(ACTUALS),
    ):
        assert store.read_load(table, store.last_load(table)).count() == 1
    store.compact(publishers.LIVE_KPIS, publishers.merge_kpis)
    assert (
        collect_rows(store.read(publishers.LIVE_KPIS), "actual_total")
        == [("2.00",)] * 2
    )


def test_stream_failure_stops_other_polling_streams(spark, store, inbox):
    inbox.deliver(
        ACTUALS_FEED,
        make_df(spark, ACTUALS_FEED, [(1, "2026-08-02", "2026-08-01", 1, "1.00", 1)]),
    )
    with crash_before_write(DAILY_ACTUALS):
        ingest(store, Inbox(spark, inbox.path, poll_interval="1 second"))
    assert not spark.streams.active


def test_publishers_share_one_stream_and_publish_exactly_once(awkward, inbox):
    job = partial(
        follow_feeds, publishers=[*publishers.ALL_PUBLISHERS, overdue.publish_overdue]
    )
    crash_points = [
        crash_after_write(ARRIVALS),
        crash_before_write(overdue.NOTICE_EVENTS),
        crash_before_write(publishers.ALERTS),
    ]
    run_with_crashes(awkward, inbox, job, crash_points)
    assert_equals_batch(
        awkward, awkward.read(publishers.LIVE_VARIANCE), streams.stream_variance
    )
    assert_equals_batch(
        awkward, awkward.read(publishers.ALERTS), streams.stream_anomaly_alerts
    )
    assert_equals_batch(
        awkward,
        publishers.merge_kpis(awkward.read(publishers.LIVE_KPIS)),
        streams.stream_kpis,
    )
    assert_equals_batch(
        awkward, awkward.read(publishers.LIVE_STATUS), streams.stream_validation
    )
    assert_equals_batch(
        awkward, overdue.get_overdue_notices(awkward), streams.stream_overdue_actuals
    )


def test_publisher_added_later_catches_up(awkward, inbox):
    publishers_per_run = [
        [publishers.publish_status],
        [publishers.publish_kpis, overdue.publish_overdue],
    ]
    for _, active_publishers in zip(
        inbox.replay(awkward.base, FEEDS, 2), publishers_per_run
    ):
        follow_feeds(awkward, inbox, active_publishers)
    assert_equals_batch(
        awkward,
        publishers.merge_kpis(awkward.read(publishers.LIVE_KPIS)),
        streams.stream_kpis,
    )
    assert_equals_batch(
        awkward, overdue.get_overdue_notices(awkward), streams.stream_overdue_actuals
    )


def test_compaction_between_batches_does_not_publish_duplicates(awkward, inbox):
    for _ in inbox.replay(awkward.base, FEEDS, 3):
        inventory.compact(awkward)
        follow_feeds(
            awkward, inbox, [publishers.publish_alerts, overdue.publish_overdue]
        )
    assert awkward.superseded(ARRIVALS)
    assert_equals_batch(
        awkward, awkward.read(publishers.ALERTS), streams.stream_anomaly_alerts
    )
    assert_equals_batch(
        awkward, overdue.get_overdue_notices(awkward), streams.stream_overdue_actuals
    )


def test_overdue_notice_opens_after_deadline_and_is_resolved_or_withdrawn(
    spark, store, inbox
):
    def deliver_and_collect_notices(feed, messages):
        inbox.deliver(feed, make_df(spark, feed, messages))
        follow_feeds(store, inbox, [overdue.publish_overdue])
        return collect_sorted_rows(
            overdue.get_overdue_notices(store), "location_id", "resolved_at"
        )

    deadline = "2026-08-02 06:00:00"
    day = "2026-08-01"
    assert (
        deliver_and_collect_notices(
            FLASH_FEED, [(n, deadline, day, n, "1.00", 1) for n in (1, 2, 3)]
        )
        == []
    )
    invalid_message_after_deadline = (4, f"{deadline}.000001", None, None, None, None)
    assert deliver_and_collect_notices(
        FLASH_FEED, [invalid_message_after_deadline]
    ) == [(1, None), (2, None), (3, None)]
    actuals = [(1, deadline, day, 1, "1.00", 1), (2, "2026-11-01", day, 2, "1.00", 1)]
    assert deliver_and_collect_notices(ACTUALS_FEED, actuals) == [
        (2, "2026-11-01 00:00:00"),
        (3, None),
    ]


def test_latest_projections_are_independent_of_delivery_order(awkward, inbox):
    for batch_index in range(2):
        inbox.deliver(
            FLASH_FEED,
            awkward.base.read(FLASH_FEED).filter(f"pmod(feed_id, 2) = {batch_index}"),
        )
        with crash_after_write(projections.NEWEST_PLAN):
            projections.follow_projections(awkward, inbox)
        projections.follow_projections(awkward, inbox)
    assert_equals_batch(
        awkward,
        projections.get_latest_projections(awkward),
        streams.stream_latest_projection,
    )


def test_feed_health_counts_each_message_once_across_batches_and_crashes(
    awkward, inbox
):
    table = health.health_table(ACTUALS)
    run_with_crashes(
        awkward,
        inbox,
        health.follow_health,
        [crash_after_write(table), crash_before_write(table)],
    )
    inbox.deliver(ACTUALS_FEED, awkward.base.read(ACTUALS_FEED))
    health.follow_health(awkward, inbox)
    assert_equals_batch(
        awkward, health.merge_hours(awkward.read(table)), streams.stream_feed_health
    )
