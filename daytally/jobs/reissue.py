"""Refresh the statuses and anomaly reports of closed dates when their actuals change."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from daytally.jobs import variance_table
from daytally.jobs.daily_close import build_report_lines, validate
from daytally.jobs.loading import insert_if_absent
from daytally.jobs.outputs import ANOMALY_REPORT, DATE_STATUS, REPORT_CHANGES
from daytally.operators.keys import collect_distinct_dates, union_all
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import DATE_ORDER, SIDES

RAISED = "raised"
REVISED = "revised"
WITHDRAWN = "withdrawn"

# Report progress keys: the last reissue's load number, and whether the report covers all dates or only closed ones.
_LAST_REISSUE = "load_no"
_COVERS_ALL = "covers_all_dates"


def is_history_reported(store: Store) -> bool:
    """Return whether :func:`report_history` has run."""
    return _COVERS_ALL in store.progress(ANOMALY_REPORT)


def last_load_no(store: Store) -> int:
    """Return the load number of the last reissue, or 0 if reports have never been reissued."""
    return store.progress(ANOMALY_REPORT).get(_LAST_REISSUE, 0)


def report_history(store: Store) -> None:
    """Backfill the variance table, statuses and reports for every stored date. All dates then count as closed."""
    store = store.for_job()

    def backfill_reports() -> None:
        dates = collect_distinct_dates(
            union_all(store.read(side.table).select("date") for side in SIDES)
        )
        validate(store, dates)
        progress = {**store.progress(ANOMALY_REPORT), _COVERS_ALL: 1}
        store.replace(
            ANOMALY_REPORT,
            build_report_lines(store, dates),
            store.leaves_few_files(dates),
            progress,
        )

    run_concurrently(
        store.spark, backfill_reports, partial(variance_table.update, store, None)
    )


def reissue_reports(
    store: Store, affected: DataFrame, load_no: int | None = None
) -> None:
    """Revalidate the closed dates that appear in ``affected`` and regenerate their reports.

    Raised, revised and withdrawn lines are logged to ``report_changes`` under ``load_no``, which defaults to the next
    number. The report is overwritten last, so if a run fails before then, the next run completes it.
    """
    store = store.for_job()
    progress = store.progress(ANOMALY_REPORT)
    if not store.last_load(DATE_STATUS):
        return
    affected = affected.select("date").distinct()
    closed = (
        affected
        if _COVERS_ALL in progress
        else affected.join(store.read(DATE_STATUS), "date", "left_semi")
    )
    if not (dates := collect_distinct_dates(closed)):
        return
    load_no = load_no or last_load_no(store) + 1
    validate(store, dates)
    lines = materialize(build_report_lines(store, dates), "report")
    changes = report_changes(store.read(ANOMALY_REPORT, dates), lines).withColumn(
        "load_no", lit(load_no)
    )
    insert_if_absent(store, REPORT_CHANGES, changes, ["load_no", *DATE_ORDER], dates)
    progress = {**progress, _LAST_REISSUE: load_no}
    store.replace_dates(
        ANOMALY_REPORT, dates, lines, store.leaves_few_files(dates), progress
    )


def report_changes(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Diff two reports by date and location, returning ``old_pct``, ``new_pct`` and the ``change`` type."""
    old, new = (
        lines.filter("line_no > 0").select(
            *DATE_ORDER, col("revenue_variance_pct").alias(name)
        )
        for lines, name in ((old_lines, "old_pct"), (new_lines, "new_pct"))
    )
    change = (
        when(isnull("old_pct"), RAISED)
        .when(isnull("new_pct"), WITHDRAWN)
        .otherwise(REVISED)
    )
    return (
        old.join(new, DATE_ORDER, "full")
        .filter("old_pct IS DISTINCT FROM new_pct")
        .withColumn("change", change)
    )
