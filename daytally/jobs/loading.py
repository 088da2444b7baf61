"""Incremental loads of raw input: quarantine invalid rows and insert only new keys (first write wins).

New rows are always identified by comparing against the store. Loads therefore need no other state, accept
arbitrarily late data, and are idempotent.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, when

from daytally.functions.dates import Dates
from daytally.jobs.footprint import Footprint
from daytally.jobs.outputs import SHEET_ROWS, SIGN_UPS, rejects_of
from daytally.jobs.source_ids import assign_location_ids, senders, with_stored_ids
from daytally.operators import sheets
from daytally.operators.constraints import get_rejected_rows, filter_well_formed
from daytally.operators.feeds import get_new_messages
from daytally.operators.keys import filter_known_locations, first_per_key, get_new_rows
from daytally.operators.members import LOADED, parse_sign_ups
from daytally.operators.numbering import assign_unique_ids
from daytally.operators.reconcile import filter_by_date
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import (
    ARRIVAL_ORDER,
    DATE_ORDER,
    DAY_KEY,
    LOCATION_FEED,
    LOCATIONS,
    MEMBER_FEED,
    MEMBERS,
    SHEET_LINES,
    SIDES,
    Side,
    Table,
)


def insert_if_absent(
    store: Store,
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    dates: Dates | None = None,
) -> int:
    """Append the rows whose key is not in the table and return the load number. Expects at most one row per key.

    Pass ``dates`` to read only those dates of the table. It must include every date in ``rows``.
    """
    store, arranged = store.for_job(), dates is not None and store.leaves_few_files(
        dates
    )
    return store.append(
        table, get_new_rows(rows, store.read(table, dates), keys), arranged
    )


def append_with_ids(store: Store, table: Table, rows: DataFrame, dates: Dates) -> int:
    """Append new rows for ``dates`` to a daily table with IDs above its current maximum. Returns the load number."""
    rows_with_ids = assign_unique_ids(rows, DATE_ORDER, above=store.last_id(table))
    return store.append(table, rows_with_ids, arranged=store.leaves_few_files(dates))


def set_aside(
    store: Store, feed: Table, rejected: DataFrame, dates: Dates | None = None
) -> None:
    """Quarantine a feed's rejected messages, deduplicating across redeliveries and reruns."""
    insert_if_absent(store, rejects_of(feed), rejected.distinct(), ["feed_id"], dates)


def load_daily_rows(
    store: Store, side: Side, messages: DataFrame, only_date: date | None = None
) -> int:
    """Merge plan or actual messages into their table, optionally for a single date, and return the load number."""
    store = store.for_job()
    messages = messages if only_date is None else filter_by_date(messages, only_date)
    mapped_messages = with_stored_ids(store, messages)
    # A daily close includes every key for its date, so filtering the stored rows by key would not prune anything.
    footprint, last_id, rejected = run_concurrently(
        store.spark,
        lambda: None if only_date else Footprint.of(mapped_messages),
        partial(store.last_id, side.table),
        lambda: get_rejected_rows(messages, side.table, senders(store)),
    )
    dates = footprint.dates if footprint else [only_date]

    def insert_new_rows() -> int:
        existing = (
            footprint.stored_rows(store, side.table)
            if footprint
            else store.read(side.table, dates)
        )
        new_rows = get_new_messages(
            mapped_messages, side, existing, store.read(LOCATIONS)
        )
        return store.append(
            side.table,
            assign_unique_ids(new_rows, DATE_ORDER, last_id),
            store.leaves_few_files(dates),
        )

    return run_concurrently(
        store.spark,
        insert_new_rows,
        partial(set_aside, store, side.feed, rejected, dates),
    )[0]


def readmit_rejects(store: Store, side: Side) -> int:
    """Reprocess a feed's rejected messages and return the load number.

    Run this after onboarding, since new locations often send data before they are registered.
    The messages remain in the rejects table as an audit trail.
    """
    return load_daily_rows(
        store, side, store.read(rejects_of(side.feed)).drop("reason")
    )


def onboard_locations(store: Store, register: DataFrame) -> int:
    """Insert new locations from the register, ignoring renames, and return the load number.

    Locations keep their source IDs unless a full refresh has renumbered the store.
    """
    store = store.for_job()
    entries = assign_location_ids(
        store,
        first_per_key(
            filter_well_formed(register, LOCATIONS), ["location_id"], ARRIVAL_ORDER
        ),
    )
    load_no, _ = run_concurrently(
        store.spark,
        partial(
            insert_if_absent,
            store,
            LOCATIONS,
            entries.withColumnRenamed("location_id", "id"),
            ["id"],
        ),
        partial(
            set_aside, store, LOCATION_FEED, get_rejected_rows(register, LOCATIONS)
        ),
    )
    return load_no


def load_members(store: Store, messages: DataFrame) -> DataFrame:
    """Load valid sign-up messages as members, and return each message's outcome and stored member record.

    Member IDs are recorded in ``sign_ups`` before the rows are copied to ``members``, so if a run
    fails between the two writes, the next run completes it.
    """
    store = store.for_job()
    parsed = materialize(parse_sign_ups(messages, senders(store)), "sign-ups")
    is_valid = col("outcome") == LOADED
    # Message IDs are roughly chronological, so this range filter lets scans skip sign-ups from earlier batches.
    is_in_batch = col("feed_id").between(
        *parsed.agg(F.min("feed_id"), F.max("feed_id")).first()
    )

    def insert_members() -> None:
        last_member_id = store.last_id(MEMBERS)
        valid_rows = with_stored_ids(store, parsed.filter(is_valid))
        new_rows = get_new_rows(
            valid_rows, store.read(SIGN_UPS).filter(is_in_batch), ["feed_id"]
        )
        rows_with_ids = assign_unique_ids(
            new_rows, ["feed_id"], above=max(last_member_id, store.last_id(SIGN_UPS))
        )
        store.append(SIGN_UPS, rows_with_ids, arranged=True)
        store.append(
            MEMBERS,
            store.read(SIGN_UPS).filter(col("id") > last_member_id),
            arranged=True,
        )

    rejected = parsed.filter(~is_valid).withColumnRenamed("outcome", "reason")
    run_concurrently(
        store.spark, insert_members, partial(set_aside, store, MEMBER_FEED, rejected)
    )
    members = (
        store.read(SIGN_UPS).filter(is_in_batch).withColumnRenamed("id", "member_id")
    )
    return parsed.select("feed_id", "outcome").join(members, "feed_id", "left")


def load_sheet_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Store valid spreadsheet lines as typed rows, quarantine the rest, and return all conformed lines."""
    conformed = materialize(sheets.conform_sheet_lines(lines), "sheet-lines")
    invalid_fields = [
        when(isnull(name), name) for name in ("location_id", *sheets.FIELD_PARSERS)
    ]
    reason = concat(lit("missing or unreadable: "), concat_ws(", ", *invalid_fields))
    rejected = conformed.filter(~col("accepted")).withColumn("reason", reason)
    run_concurrently(
        store.spark,
        partial(
            insert_if_absent,
            store,
            SHEET_ROWS,
            conformed.filter("accepted"),
            ["line_id"],
        ),
        partial(
            insert_if_absent, store, rejects_of(SHEET_LINES), rejected, ["line_id"]
        ),
    )
    return conformed


def backfill_from_sheets(store: Store) -> dict[Side, int]:
    """Backfill both daily tables from stored spreadsheet rows for known locations, and return the load numbers.

    Existing rows take precedence. Spreadsheet lines are deduplicated by location and date, keeping the first imported.
    """
    store = store.for_job()
    footprint = Footprint.of(with_stored_ids(store, store.read(SHEET_ROWS)))
    daily_rows = filter_known_locations(
        first_per_key(footprint.rows, DAY_KEY, ["line_id"]), store.read(LOCATIONS)
    )

    def backfill(table: Table) -> int:
        new_rows = get_new_rows(
            daily_rows, footprint.stored_rows(store, table), DAY_KEY
        )
        return append_with_ids(store, table, new_rows, footprint.dates)

    return dict(
        zip(
            SIDES,
            run_concurrently(
                store.spark, *(partial(backfill, side.table) for side in SIDES)
            ),
        )
    )
