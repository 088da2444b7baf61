"""Hourly counts of total, invalid and late messages for a daily feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, count, count_if

from daytally.functions.dates import days_late, utc_date, utc_hour
from daytally.jobs.source_ids import senders
from daytally.operators.constraints import is_well_formed
from daytally.operators.feeds import ON_TIME_DAYS
from daytally.operators.keys import collect_distinct_dates, get_new_rows, with_is_known
from daytally.sources.store import Store
from daytally.sources.tables import ACTUALS, Side, Table, declare_table
from daytally.streaming.inbox import Inbox
from daytally.streaming.ledger import Ledger, merge_aggregates


def health_table(side: Side) -> Table:
    """Return the health table for a side's feed, to which each batch appends its counts per UTC hour."""
    count_columns = dict.fromkeys(["messages", "invalid", "late"], "bigint")
    return declare_table(
        f"{side.feed.name}_health", hour_start="timestamp", **count_columns
    )


def receipts_table(side: Side) -> Table:
    """Return the ledger table of a feed's deduplicated messages, where ``date`` is the UTC date of receipt."""
    return declare_table(
        f"{side.feed.name}_receipts",
        date="date",
        feed_id="bigint",
        hour_start="timestamp",
        is_valid="boolean",
        is_late="boolean",
        entry="int",
    )


def follow_health(store: Store, inbox: Inbox, side: Side = ACTUALS) -> None:
    """Incrementally update a feed's :func:`health_table`, counting redelivered messages only once.

    Redeliveries have the same ``received_at``, so deduplication only needs to read that day's receipts.
    """
    table = health_table(side)

    def process_batch(messages_df: DataFrame) -> None:
        job_store = store.for_job()
        ledger = Ledger(job_store, receipts_table(side))
        dates = collect_distinct_dates(
            messages_df.select(utc_date("received_at").alias("date"))
        )
        receipts_df = _receipts(messages_df, side, senders(job_store))
        ledger.record(
            get_new_rows(receipts_df, job_store.read(ledger.table, dates), ["feed_id"]),
            job_store.leaves_few_files(dates),
        )
        job_store.append(
            table,
            _hourly_counts(ledger.unseen_by(table)),
            arranged=True,
            progress=ledger.position(),
        )

    inbox.consume(
        inbox.stream(side.feed), store.checkpoint_folder(table.name), process_batch
    )


def merge_hours(rows: DataFrame) -> DataFrame:
    """Sum the per-batch rows of a :func:`health_table` into current hourly totals."""
    return merge_aggregates(rows, "hour_start")


def _receipts(messages_df: DataFrame, side: Side, locations_df: DataFrame) -> DataFrame:
    """Build one receipt per ``feed_id``. Duplicate deliveries are identical, so ``any_value`` is safe."""
    return (
        with_is_known(messages_df, locations_df)
        .groupBy("feed_id")
        .agg(
            any_value(utc_hour("received_at")).alias("hour_start"),
            any_value(
                col("is_known") & is_well_formed(messages_df.columns, side.table)
            ).alias("is_valid"),
            any_value(days_late("date", "received_at") > ON_TIME_DAYS).alias("is_late"),
        )
        .withColumn("date", utc_date("hour_start"))
    )


def _hourly_counts(receipts_df: DataFrame) -> DataFrame:
    return receipts_df.groupBy("hour_start").agg(
        count("*").alias("messages"),
        count_if(~col("is_valid")).alias("invalid"),
        count_if(col("is_valid") & col("is_late")).alias("late"),
    )
