"""Overdue notices for planned days whose actuals missed their deadline.

Deadlines are evaluated in event time, using the latest ``received_at`` of any message, so a replay raises
the same notices as the live run. A date is *due* once event time has passed its deadline.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, unix_micros

from daytally.functions.dates import REPORT_DELAY, date_literal, report_deadline
from daytally.sources.store import Store
from daytally.sources.tables import DAY_KEY, declare_table
from daytally.streaming.arrivals import ARRIVALS, MicroBatch

# One row is written when a notice is raised and, if it was still open, another when its actuals arrive.
NOTICE_EVENTS = declare_table(
    "overdue_events",
    date="date",
    location_id="bigint",
    deadline="timestamp",
    resolved_at="timestamp",
)

_LAST_DUE_DATE_KEY = "last_due_date"


def publish_overdue(batch: MicroBatch) -> None:
    """Raise and resolve notices for newly due dates and for previously due dates with new arrivals."""
    store = batch.store
    due_date = _last_due_date(batch.messages)
    # On the first batch the entire ledger is unprocessed, so no dates need to be reread.
    prev_due_date = date.fromisoformat(
        store.progress(NOTICE_EVENTS).get(_LAST_DUE_DATE_KEY, due_date.isoformat())
    )

    arrivals_df = batch.arrivals.unseen_by(NOTICE_EVENTS).filter(
        col("date") <= date_literal(prev_due_date)
    )
    if due_date > prev_due_date:
        arrivals_df = arrivals_df.unionByName(
            store.read_between(ARRIVALS, prev_due_date + timedelta(days=1), due_date)
        )
    progress = {
        **batch.arrivals.position(),
        _LAST_DUE_DATE_KEY: max(due_date, prev_due_date).isoformat(),
    }
    store.append(
        NOTICE_EVENTS,
        _build_notice_events(arrivals_df, prev_due_date),
        progress=progress,
    )


def get_overdue_notices(store: Store) -> DataFrame:
    """Return one row per notice. ``resolved_at`` is null while the actuals are still missing.

    If one feed's files lag behind the other's, a notice can be raised for actuals that were received on
    time. Such notices are filtered out here once those actuals have been processed.
    """
    return (
        store.read(NOTICE_EVENTS)
        .groupBy("date", "location_id", "deadline")
        .agg(F.max("resolved_at").alias("resolved_at"))
        .filter("resolved_at IS NULL OR resolved_at > deadline")
    )


def _last_due_date(messages_df: DataFrame) -> date:
    """Return the latest date whose deadline is strictly before the latest ``received_at``."""
    max_micros = messages_df.agg(unix_micros(F.max("received_at"))).first()[0]
    if max_micros is None:
        return date.min
    return (
        datetime(1970, 1, 1) + timedelta(microseconds=max_micros - 1) - REPORT_DELAY
    ).date()


def _build_notice_events(arrivals_df: DataFrame, prev_due_date: date) -> DataFrame:
    """Build the events that raise new notices or resolve open ones, from the arrivals for due dates."""
    is_overdue = isnull("resolved_at") | (col("resolved_at") > col("deadline"))
    was_open = ~col("is_newly_planned") & (col("date") <= date_literal(prev_due_date))
    return (
        arrivals_df.filter(isnotnull("plan"))
        .groupBy(DAY_KEY)
        .agg(
            F.max("actuals.received_at").alias("resolved_at"),
            bool_or("plan.is_new").alias("is_newly_planned"),
        )
        .withColumn("deadline", report_deadline("date"))
        .filter(is_overdue | was_open)
    )
