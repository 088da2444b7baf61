"""Streaming jobs run against a folder of archived feeds.

The archive is replayed into an inbox in arrival order. After each delivery the job starts, processes
the new data and stops, so every delivery after the first restarts the job from its checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.keys import union_all
from daytally.operators.reports import KPI_COLUMNS
from daytally.plans.common import open_folder, open_store
from daytally.sources.scratch import create_scratch_folder
from daytally.sources.store import Store
from daytally.sources.tables import ACTUALS, ACTUALS_FEED, FLASH_FEED, SIDES, Table
from daytally.streaming import health, overdue, projections, publishers
from daytally.streaming.arrivals import Publisher, follow_feeds
from daytally.streaming.inbox import Inbox
from daytally.streaming.ingest import ingest

DELIVERIES = 2

_DAILY_FEEDS = (FLASH_FEED, ACTUALS_FEED)


def stream_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream both feeds into the daily tables, and return the union of both tables."""
    store = _replay(spark, data_dir, _DAILY_FEEDS, ingest, deliveries)
    return union_all(
        side.stackable(store.read(side.table)).drop("id") for side in SIDES
    )


def stream_variance(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Reconcile plan and actual messages as they arrive, in either order."""
    store = _replay_with_publisher(
        spark, data_dir, publishers.publish_variance, deliveries
    )
    return store.read(publishers.LIVE_VARIANCE)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Emit one alert per anomaly as soon as it is detected."""
    store = _replay_with_publisher(
        spark, data_dir, publishers.publish_alerts, deliveries
    )
    return store.read(publishers.ALERTS)


def stream_kpis(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Incrementally update the KPIs per location name from the feeds."""
    store = _replay_with_publisher(spark, data_dir, publishers.publish_kpis, deliveries)
    return publishers.merge_kpis(store.read(publishers.LIVE_KPIS)).select(
        "location_name", *KPI_COLUMNS
    )


def stream_validation(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Track each date's validation status and the time its data became complete."""
    store = _replay_with_publisher(
        spark, data_dir, publishers.publish_status, deliveries
    )
    return store.read(publishers.LIVE_STATUS).drop("last_arrival")


def stream_overdue_actuals(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Emit a notice for each planned day whose actuals missed their deadline, with their arrival time if any."""
    return overdue.get_overdue_notices(
        _replay_with_publisher(spark, data_dir, overdue.publish_overdue, deliveries)
    )


def stream_latest_projection(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Track each location's latest projection from the plan feed."""
    store = _replay(
        spark, data_dir, [FLASH_FEED], projections.follow_projections, deliveries
    )
    return projections.get_latest_projections(store)


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Count total, invalid and late messages in the actuals feed per hour."""
    store = _replay(spark, data_dir, [ACTUALS_FEED], health.follow_health, deliveries)
    return health.merge_hours(store.read(health.health_table(ACTUALS)))


def _replay_with_publisher(
    spark: SparkSession, data_dir: str, publisher: Publisher, deliveries: int
) -> Store:
    return _replay(
        spark,
        data_dir,
        _DAILY_FEEDS,
        partial(follow_feeds, publishers=[publisher]),
        deliveries,
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Table],
    job: Callable[[Store, Inbox], None],
    deliveries: int,
) -> Store:
    store = open_store(spark, data_dir)
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    for _ in inbox.replay(open_folder(spark, data_dir), feeds, deliveries):
        job(store, inbox)
    return store
