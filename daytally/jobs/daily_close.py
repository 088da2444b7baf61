"""Daily close job: load a date's plan and actuals, validate them, and report anomalies if validation passes.

Validation runs after the load. If a date fails, its rows stay in the store so that late-arriving data can complete
it, but any existing report for that date is removed.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from daytally.functions.dates import Dates, is_in_dates, utc_midnight
from daytally.jobs.loading import load_daily_rows
from daytally.jobs.outputs import ANOMALY_REPORT, DATE_STATUS
from daytally.jobs.roll_forward import store_rolled_plan
from daytally.jobs.source_ids import senders
from daytally.operators.constraints import require_locations
from daytally.operators.feeds import get_valid_messages
from daytally.operators.keys import collect_distinct_dates, union_all
from daytally.operators.reconcile import flag_anomalies, reconcile
from daytally.operators.reports import build_anomaly_log
from daytally.operators.validation import (
    PASSED,
    build_calendar_from_dates,
    validate_dates,
)
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import (
    ACTUALS,
    DAILY_ACTUALS,
    DAILY_FLASH,
    GROWTH_RATES,
    LOCATIONS,
    PLAN,
    SIDES,
    Side,
    Source,
)

log = logging.getLogger(__name__)


class ValidationFailed(ValueError):
    """Raised when a loaded date is incomplete or has negative revenue."""


def load_date(store: Store, feeds: Source, side: Side, run_date: date) -> None:
    """Load one side's messages for ``run_date``, regardless of when they were received."""
    load_daily_rows(store, side, feeds.read(side.feed), run_date)


def validate(store: Store, dates: Dates) -> DataFrame:
    """Validate stored dates, write the results to ``date_status`` and return them, one row per date."""
    plan, actuals, locations = _read_stored_tables(store, dates)
    calendar = build_calendar_from_dates(store.spark, filter(None, dates))
    if None in dates:
        stored_dates = union_all(df.select("date") for df in (plan, actuals))
        calendar = calendar.union(stored_dates.filter(is_in_dates("date", [None])))
    return store.replace_dates(
        DATE_STATUS,
        dates,
        validate_dates(plan, actuals, locations, calendar),
        arranged=True,
    )


def build_report_lines(store: Store, dates: Dates) -> DataFrame:
    """Build the report lines for already validated dates, skipping those that did not pass."""
    passed_df = (
        store.read(DATE_STATUS, dates).filter(col("status") == PASSED).select("date")
    )
    passed_dates = collect_distinct_dates(passed_df)
    anomalies = flag_anomalies(reconcile(*_read_stored_tables(store, passed_dates)))
    # Dates outside the calendar range are all read together, so filter out those that did not pass.
    return build_anomaly_log(
        (
            anomalies.join(passed_df, "date", "left_semi")
            if None in passed_dates
            else anomalies
        ),
        passed_df,
    )


def report_anomalies(store: Store, dates: list[date]) -> DataFrame:
    """Overwrite the ``anomaly_report`` lines for the given dates and return the new lines."""
    lines = build_anomaly_log(
        flag_anomalies(reconcile(*_read_stored_tables(store, dates))),
        build_calendar_from_dates(store.spark, dates),
    )
    return store.replace_dates(ANOMALY_REPORT, dates, lines, arranged=True)


def close_date(store: Store, feeds: Source, run_date: date) -> DataFrame:
    """Run the daily close for one date and return its report lines. Anomalies never fail the job.

    Raises ``ValueError`` before any write if there are no locations, and :class:`ValidationFailed` after
    the load if the date fails validation.
    """
    store = store.for_job()
    require_locations(store.read(LOCATIONS))
    run_concurrently(
        store.spark,
        *(partial(load_date, store, feeds, side, run_date) for side in SIDES),
    )
    return _validate_and_report(store, run_date)


def run_day(store: Store, source: Source, run_date: date) -> DataFrame:
    """Like :func:`close_date`, but roll the plan forward for locations that sent none before the date started.

    This keeps a missing plan from failing validation. Afterwards, the plan table's latest load holds the
    rolled-forward rows, and the previous load holds the rows from the feed.
    """
    store = store.for_job()
    require_locations(store.read(LOCATIONS))
    on_time_messages = source.read(PLAN.feed).filter(
        col("received_at") < utc_midnight(run_date)
    )

    def load_plan() -> None:
        load_daily_rows(store, PLAN, on_time_messages, run_date)
        store_rolled_plan(store, source.read(GROWTH_RATES), run_date)

    run_concurrently(
        store.spark, load_plan, partial(load_date, store, source, ACTUALS, run_date)
    )
    return _validate_and_report(store, run_date)


def catch_up(store: Store, feeds: Source) -> DataFrame:
    """Close every date that has a valid message and return one summary row per date.

    All dates are processed as one batch, so a backlog of months takes as many passes as a single day.
    A date that fails validation is recorded and gets no report, but doesn't block the others.
    """
    store = store.for_job()
    require_locations(store.read(LOCATIONS))
    message_dates = union_all(
        get_valid_messages(feeds.read(side.feed), side, senders(store)).select("date")
        for side in SIDES
    )
    pending_df, *loads = run_concurrently(
        store.spark,
        partial(materialize, message_dates.distinct(), "waiting-dates"),
        *(
            partial(load_daily_rows, store, side, feeds.read(side.feed))
            for side in SIDES
        ),
    )
    dates = collect_distinct_dates(pending_df)
    statuses = validate(store, dates)
    lines = store.replace_dates(
        ANOMALY_REPORT,
        dates,
        build_report_lines(store, dates),
        store.leaves_few_files(dates),
    )

    inserted_df = union_all(
        store.read_load(side.table, load).select("date")
        for side, load in zip(SIDES, loads)
    )
    return (
        statuses.join(pending_df, "date", "left_semi")
        .join(
            inserted_df.groupBy("date").agg(count("*").alias("inserted_rows")),
            "date",
            "left",
        )
        .join(
            lines.groupBy("date").agg(F.max("line_no").alias("anomalies")),
            "date",
            "left",
        )
        .fillna(0, ["inserted_rows"])
        .select(
            "date", "inserted_rows", "flash_rows", "actual_rows", "status", "anomalies"
        )
    )


def _validate_and_report(store: Store, run_date: date) -> DataFrame:
    (result,) = validate(store, [run_date]).collect()
    log.info(
        "Loaded the messages about %s for a chain of %d locations.",
        run_date,
        result.expected,
    )
    if result.status != PASSED:
        store.replace_dates(
            ANOMALY_REPORT,
            [run_date],
            store.read(ANOMALY_REPORT, dates=[]),
            arranged=True,
        )
        raise ValidationFailed(result.message)
    log.info(result.message)
    return report_anomalies(store, [run_date])


def _read_stored_tables(
    store: Store, dates: Dates
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        store.read(DAILY_FLASH, dates),
        store.read(DAILY_ACTUALS, dates),
        store.read(LOCATIONS),
    )
