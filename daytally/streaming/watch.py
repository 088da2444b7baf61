"""Entry point for running all monitoring streams concurrently."""

from daytally.session import run_concurrently
from daytally.sources.store import Store
from daytally.streaming import health, overdue, projections, publishers
from daytally.streaming.arrivals import follow_feeds
from daytally.streaming.inbox import Inbox


def update_live_tables(store: Store, inbox: Inbox) -> None:
    """Update all live tables: variances, alerts, KPIs, statuses, overdue notices, projections and feed health."""
    run_concurrently(
        store.spark,
        lambda: follow_feeds(
            store, inbox, [*publishers.ALL_PUBLISHERS, overdue.publish_overdue]
        ),
        lambda: projections.follow_projections(store, inbox),
        lambda: health.follow_health(store, inbox),
    )
