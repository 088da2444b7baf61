"""Streaming ingestion from the inbox into the two daily tables."""

from functools import partial

from daytally.jobs.loading import load_daily_rows
from daytally.session import run_concurrently
from daytally.sources.store import Store
from daytally.sources.tables import SIDES, Side
from daytally.streaming.inbox import Inbox


def ingest(store: Store, inbox: Inbox) -> None:
    """Load new plan and actuals messages into their tables, deduplicated by location and date.

    Messages are deduplicated against the target tables. A watermark would drop late rows, and streaming
    state without one would grow to the size of the full history.
    """

    def ingest_side(side: Side) -> None:
        checkpoint = store.checkpoint_folder(side.table.name)
        inbox.consume(
            inbox.stream(side.feed), checkpoint, partial(load_daily_rows, store, side)
        )

    run_concurrently(store.spark, *(partial(ingest_side, side) for side in SIDES))
