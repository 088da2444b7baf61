"""Load jobs that read a folder of input tables, write to the store and return the result."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from daytally.functions.dates import in_utc_month, month_start, utc_date, utc_midnight
from daytally.jobs import daily_close as closing
from daytally.jobs import full_refresh as refreshing
from daytally.jobs import loading, register, reissue, restate, variance_table
from daytally.jobs.outputs import (
    ANOMALY_REPORT,
    DATE_STATUS,
    REPORT_CHANGES,
    VARIANCE_TABLE,
    conflicts_of,
)
from daytally.operators import sheets
from daytally.operators.audits import summarize_locations
from daytally.operators.feeds import get_valid_keys
from daytally.operators.keys import (
    collect_distinct_dates,
    first_per_key,
    get_location_ids,
    get_new_rows,
    union_all,
)
from daytally.operators.numbering import assign_ids
from daytally.operators.planning import (
    expand_date_spine,
    get_latest_projection_or_default,
)
from daytally.operators.reconcile import with_location
from daytally.operators.reports import ANOMALY_COLUMNS
from daytally.operators.validation import PASSED
from daytally.plans.common import RUN_DATE, open_folder, open_store
from daytally.session import run_concurrently
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.sources.tables import (
    ACTUALS,
    DAILY_ACTUALS,
    DAILY_FLASH,
    DATE_ORDER,
    DAY_KEY,
    LOCATION_FEED,
    LOCATIONS,
    MEMBER_FEED,
    PLAN,
    SHEET_LINES,
    SIDES,
    STORED_TABLES,
    Side,
    Table,
)

log = logging.getLogger(__name__)

RESTART_DATE = date(2026, 7, 22)
SECOND_LOAD_DATE = date(2026, 7, 23)


def full_refresh(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Truncate and reload all four tables from raw input, and return a summary per location."""
    store = open_store(spark, data_dir, store_root)
    refreshing.full_refresh(store, open_folder(spark, data_dir))
    return summarize_locations(*(store.read(table) for table in STORED_TABLES))


def daily_close(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store_root: str | None = None,
) -> DataFrame:
    """Run the daily close and return the date's anomalies. If validation fails, log it and return no rows."""
    report_df = _close_or_log(
        open_store(spark, data_dir, store_root), open_folder(spark, data_dir), run_date
    )
    return report_df.filter(col("line_no") > 0).select(ANOMALY_COLUMNS)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RUN_DATE,
    days: int = 3,
    store_root: str | None = None,
) -> DataFrame:
    """Run the daily pipeline for consecutive dates, rolling the plan forward where none arrived on time.

    Returns one row per date and location with its plan, the plan's ``origin``, whether the date ``passed``
    validation, and the variance percentage in the anomaly report. Validation failures are logged and the run continues.
    """
    store = open_store(spark, data_dir, store_root)
    inputs = open_folder(spark, data_dir)
    dates = [first_date + timedelta(days=n) for n in range(days)]
    base_load = store.last_load(DAILY_FLASH)
    rolled = []
    for run_date in dates:
        try:
            closing.run_day(store, inputs, run_date)
        except closing.ValidationFailed as exc:
            log.error("%s No anomaly report was written.", exc)
        rolled.append(store.last_load(DAILY_FLASH))

    origin = (
        when(col("load") <= base_load, "stored")
        .when(col("load").isin(rolled), "rolled")
        .otherwise("feed")
    )
    plan_df = store.read_with_load(DAILY_FLASH, dates).withColumn("origin", origin)
    status_df = store.read(DATE_STATUS, dates).select(
        "date", (col("status") == PASSED).alias("passed")
    )
    report_df = store.read(ANOMALY_REPORT, dates).select(
        *DAY_KEY, col("revenue_variance_pct").alias("reported_pct")
    )
    return (
        expand_date_spine(
            get_location_ids(store.read(LOCATIONS)),
            first_date + timedelta(days=days),
            days,
        )
        .join(broadcast(status_df), "date")
        .join(first_per_key(plan_df, DAY_KEY, ["id"]), DAY_KEY, "left")
        .join(report_df, DAY_KEY, "left")
        .select(
            *DATE_ORDER,
            "origin",
            PLAN.revenue,
            PLAN.attendance,
            "passed",
            "reported_pct"
        )
    )


def daily_close_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RESTART_DATE,
    store_root: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: fail the daily close between its two writes, then rerun it from the start.

    Returns the date's stored rows with the ``attempt`` that wrote each one, or 0 for pre-existing rows.
    """
    feeds = open_folder(spark, data_dir)
    store = open_store(spark, data_dir, store_root)
    base_loads = {side: store.last_load(side.table) for side in SIDES}
    with suppress(ConnectionError):
        closing.close_date(store, _ActualsOutage(feeds), run_date)
    loads_at_failure = {side: store.last_load(side.table) for side in SIDES}
    _close_or_log(open_store(spark, data_dir, store.root), feeds, run_date)

    load = col("load")
    return union_all(
        side.stackable(store.read_with_load(side.table, [run_date]))
        .withColumn(
            "attempt",
            when(load > loads_at_failure[side], 2)
            .when(load > base_loads[side], 1)
            .otherwise(0),
        )
        .drop("id", "load")
        for side in SIDES
    )


def daily_close_catch_up(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Close every date with pending messages, including late arrivals, and return each date's outcome."""
    return closing.catch_up(
        open_store(spark, data_dir, store_root), open_folder(spark, data_dir)
    )


def ingest_actuals(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Merge the actuals feed twice to simulate a retry, and return the table with new rows flagged ``inserted``."""
    store = open_store(spark, data_dir, store_root)
    feed_df = open_folder(spark, data_dir).read(ACTUALS.feed)
    base_load = store.last_load(DAILY_ACTUALS)
    for _ in range(2):
        loading.load_daily_rows(store, ACTUALS, feed_df)
    return (
        store.read_with_load(DAILY_ACTUALS)
        .withColumn("inserted", col("load") > base_load)
        .drop("load")
    )


def restate_actuals(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Upsert the latest record per key from the actuals feed, and return the table with each row's ``action``."""
    store = open_store(spark, data_dir, store_root)
    is_inserted = col("id") > store.last_id(DAILY_ACTUALS)
    changes_df = restate.restate_actuals(
        store, open_folder(spark, data_dir).read(ACTUALS.feed)
    )
    updates_df = changes_df.filter(col("action") == restate.UPDATED).select(
        "id", "action", "previous_revenue"
    )
    audit_columns = {
        "action": when(is_inserted, restate.INSERTED).otherwise(
            coalesce("action", lit(restate.UNCHANGED))
        ),
        "previous_revenue": when(
            ~is_inserted, coalesce("previous_revenue", "actual_revenue")
        ),
    }
    return (
        store.read(DAILY_ACTUALS)
        .join(updates_df, "id", "left")
        .withColumns(audit_columns)
        .drop("id")
    )


def reissue_anomaly_reports(
    spark: SparkSession,
    data_dir: str,
    second_load_from: date = SECOND_LOAD_DATE,
    store_root: str | None = None,
) -> DataFrame:
    """Backfill all reports, apply the actuals feed as corrections in two loads, and return the changed lines."""
    store = open_store(spark, data_dir, store_root)
    feed_df = open_folder(spark, data_dir).read(ACTUALS.feed)
    if not reissue.is_history_reported(store):
        reissue.report_history(store)
    is_before_cutoff = col("received_at") < utc_midnight(second_load_from)
    for load_no, is_in_load in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        # Replaying an earlier load would overwrite the later load's corrections.
        if load_no >= reissue.last_load_no(store):
            restate.restate_actuals(store, feed_df.filter(is_in_load), load_no)
    return store.read(REPORT_CHANGES)


def refresh_variance_table(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Build the variance table, refresh it incrementally with one load per arrival month, and return it."""
    store = open_store(spark, data_dir, store_root)
    data = open_folder(spark, data_dir)
    feeds = {side: data.read(side.feed) for side in SIDES}
    if not variance_table.is_maintained(store):
        variance_table.rebuild(store)
    months_df = union_all(
        df.select(month_start(utc_date("received_at")).alias("date"))
        for df in feeds.values()
    )
    for month in collect_distinct_dates(months_df):
        is_in_load = in_utc_month("received_at", month)
        variance_table.apply_load(
            store, {side: df.filter(is_in_load) for side, df in feeds.items()}, month
        )
    return store.read(VARIANCE_TABLE)


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the plan feed's new keys, starting after the highest stored id."""
    data = open_folder(spark, data_dir)
    plan_df = data.read(DAILY_FLASH)
    new_keys_df = get_new_rows(
        get_valid_keys(data.read(PLAN.feed), PLAN, data.read(LOCATIONS)),
        plan_df,
        DAY_KEY,
    )
    return assign_ids(
        new_keys_df.select(DATE_ORDER),
        DATE_ORDER,
        start=(plan_df.agg(F.max("id")).first()[0] or 0) + 1,
    )


def load_members(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the sign-up messages, and return each message's outcome and the resulting member."""
    return loading.load_members(
        open_store(spark, data_dir, store_root),
        open_folder(spark, data_dir).read(MEMBER_FEED),
    )


def onboard_locations(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Insert new locations from the location feed, and return all locations with their base revenue and attendance."""
    store = open_store(spark, data_dir, store_root)
    load_no = loading.onboard_locations(
        store, open_folder(spark, data_dir).read(LOCATION_FEED)
    )
    locations_df = store.read_with_load(LOCATIONS)
    return get_latest_projection_or_default(
        locations_df, store.read(DAILY_FLASH), "name", "city", "load"
    ).select(
        "location_id",
        "name",
        "city",
        (col("load") == load_no).alias("is_new"),
        col("projected_revenue").alias("base_revenue"),
        col("projected_attendance").alias("base_attendance"),
    )


def location_history(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Apply name and city changes from the location feed, and return each version with its validity period."""
    store = open_store(spark, data_dir, store_root)
    return register.apply_register(
        store, open_folder(spark, data_dir).read(LOCATION_FEED)
    )


def readmit_rejects(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load both feeds, onboard new locations, then reprocess the rejected rows and return those recovered."""
    store = open_store(spark, data_dir, store_root)
    data = open_folder(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(loading.load_daily_rows, store, side, data.read(side.feed))
            for side in SIDES
        )
    )
    loading.onboard_locations(store, data.read(LOCATION_FEED))
    load_numbers = run_concurrently(
        spark, *(partial(loading.readmit_rejects, store, side) for side in SIDES)
    )
    return _read_inserted_rows(store, dict(zip(SIDES, load_numbers)))


def conform_sheet_lines(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Store valid spreadsheet lines as typed rows, and return every line with its ``accepted`` flag."""
    store = open_store(spark, data_dir, store_root)
    lines_df = loading.load_sheet_lines(
        store, open_folder(spark, data_dir).read(SHEET_LINES)
    )
    return lines_df.select("line_id", "location_id", *sheets.FIELD_PARSERS, "accepted")


def backfill_from_sheets(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Backfill both daily tables from historical spreadsheets, and return the inserted rows."""
    store = open_store(spark, data_dir, store_root)
    loading.load_sheet_lines(store, open_folder(spark, data_dir).read(SHEET_LINES))
    return _read_inserted_rows(store, loading.backfill_from_sheets(store))


@dataclass(frozen=True)
class _ActualsOutage:
    """Source wrapper that simulates an actuals feed outage, so the daily close fails after writing only the plan."""

    feeds: Folder

    def read(self, table: Table) -> DataFrame:
        if table is ACTUALS.feed:
            raise ConnectionError("The actuals feed can't be reached.")
        return self.feeds.read(table)


def _read_inserted_rows(store: Store, loads: Mapping[Side, int]) -> DataFrame:
    return union_all(
        side.stackable(store.read_load(side.table, load_no)).drop("id")
        for side, load_no in loads.items()
    )


def _close_or_log(store: Store, feeds: Folder, run_date: date) -> DataFrame:
    try:
        return closing.close_date(store, feeds, run_date)
    except closing.ValidationFailed as exc:
        log.error("%s No anomaly report was written.", exc)
        return store.read(ANOMALY_REPORT, dates=[])
