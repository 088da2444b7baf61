"""Upsert corrections into the stored actuals. Unlike in the daily load, the latest message wins."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from daytally.functions.dates import month_start, utc_date
from daytally.jobs import reissue, variance_table
from daytally.jobs.footprint import Footprint
from daytally.jobs.loading import append_with_ids, insert_if_absent, set_aside
from daytally.jobs.outputs import RESTATEMENTS
from daytally.jobs.source_ids import senders, with_stored_ids
from daytally.operators.constraints import get_rejected_rows
from daytally.operators.feeds import get_latest_messages, get_valid_keys
from daytally.operators.keys import (
    filter_known_locations,
    collect_distinct_dates,
    get_new_rows,
)
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import ACTUALS, DAILY_ACTUALS, DAY_KEY, LOCATIONS

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def restate_actuals(
    store: Store, messages: DataFrame, load_no: int | None = None
) -> DataFrame:
    """Upsert the latest valid message per key, quarantine invalid ones, and return the changes with their ``action``.

    Updated rows keep their ID. Updates are written to ``restatements`` (old and new values) and the variance table
    first, so a retry after a partial failure detects the same updates. Only dates with an update are
    rewritten; new keys are appended. The variance table and the statuses and reports of closed dates
    are then refreshed. Report changes are recorded under ``load_no``.
    """
    store = store.for_job()
    footprint = Footprint.of(with_stored_ids(store, messages))
    rejected = get_rejected_rows(messages, DAILY_ACTUALS, senders(store))
    changes, _ = run_concurrently(
        store.spark,
        partial(_find_restatements, store, footprint),
        partial(set_aside, store, ACTUALS.feed, rejected, footprint.dates),
    )
    is_new = isnull("id")

    updates = changes.filter(~is_new)
    if dates := collect_distinct_dates(updates):
        insert_if_absent(store, RESTATEMENTS, updates, ["feed_id"], dates)
        if variance_table.is_maintained(store):
            variance_table.apply_corrections(store, updates, dates)
        unchanged = get_new_rows(store.read(DAILY_ACTUALS, dates), updates, ["id"])
        store.replace_dates(
            DAILY_ACTUALS, dates, unchanged.unionByName(DAILY_ACTUALS.conform(updates))
        )
    append_with_ids(
        store, DAILY_ACTUALS, changes.filter(is_new).drop("id"), footprint.dates
    )

    if variance_table.is_maintained(store):
        months = collect_distinct_dates(
            messages.select(month_start(utc_date("received_at")).alias("date"))
        )
        variance_table.update(store, max(filter(None, months), default=None))
    reissue.reissue_reports(
        store, get_valid_keys(footprint.rows, ACTUALS, store.read(LOCATIONS)), load_no
    )
    return changes.withColumn("action", when(is_new, INSERTED).otherwise(UPDATED))


def _find_restatements(store: Store, footprint: Footprint) -> DataFrame:
    column_renames = {
        "actual_revenue": "previous_revenue",
        "actual_attendance": "previous_attendance",
    }
    existing = footprint.stored_rows(store, DAILY_ACTUALS).withColumnsRenamed(
        column_renames
    )
    changes = (
        get_latest_messages(footprint.rows, ACTUALS)
        .join(existing, DAY_KEY, "left")
        .filter(
            "id IS NULL OR actual_revenue != previous_revenue OR actual_attendance != previous_attendance"
        )
    )
    return materialize(
        filter_known_locations(changes, store.read(LOCATIONS)), "restatements"
    )
