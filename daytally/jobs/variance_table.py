"""Incrementally maintain a materialized variance table from the daily tables.

The table's progress is a high-water mark: the last processed load of each daily table. An update picks up rows
added since then by any job, and is idempotent.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from daytally.functions.dates import Dates, date_literal
from daytally.functions.variance import revenue_variance_pct
from daytally.jobs.footprint import Footprint
from daytally.jobs.loading import load_daily_rows
from daytally.jobs.outputs import VARIANCE_TABLE
from daytally.operators.keys import get_new_rows, union_all
from daytally.operators.reconcile import reconcile_source, reconcile
from daytally.session import run_concurrently
from daytally.sources.store import Progress, Store
from daytally.sources.tables import (
    DAILY_ACTUALS,
    DAILY_FLASH,
    DAY_KEY,
    LOCATIONS,
    SIDES,
    Side,
)


def rebuild(store: Store) -> None:
    """Rebuild the variance table from the full stored history."""
    store = store.for_job()
    store.replace(
        VARIANCE_TABLE,
        reconcile_source(store).withColumn("added_in", lit(None)),
        progress=_get_last_loads(store),
    )


def is_maintained(store: Store) -> bool:
    """Return whether the store has a variance table to maintain."""
    return bool(store.progress(VARIANCE_TABLE))


def update(store: Store, label: date | None) -> None:
    """Append the plan/actual pairs matched since the last update, with ``added_in`` set to ``label``.

    Loads are insert-only, so appending the missing pairs is sufficient. Only dates with new rows
    are read, regardless of age. If the table does not exist yet, it is built in full instead.
    """
    store = store.for_job()
    watermarks = store.progress(VARIANCE_TABLE)
    progress = _get_last_loads(store)
    if not watermarks:
        rebuild(store)
        return
    footprint = Footprint.of(
        union_all(
            store.read_after(side.table, watermarks[side.table.name]).select(DAY_KEY)
            for side in SIDES
        )
    )
    plan, actuals, existing = (
        footprint.stored_rows(store, table)
        for table in (DAILY_FLASH, DAILY_ACTUALS, VARIANCE_TABLE)
    )
    new_pairs = get_new_rows(
        reconcile(plan, actuals, store.read(LOCATIONS)), existing, DAY_KEY
    )
    labeled_pairs = new_pairs.withColumn(
        "added_in", date_literal(label) if label else lit(None)
    )
    store.append(
        VARIANCE_TABLE,
        labeled_pairs,
        arranged=store.leaves_few_files(footprint.dates),
        progress=progress,
    )


def apply_load(store: Store, messages: Mapping[Side, DataFrame], label: date) -> None:
    """Load one batch of messages and :func:`update` the variance table."""
    run_concurrently(
        store.spark,
        *(
            partial(load_daily_rows, store, side, rows)
            for side, rows in messages.items()
        )
    )
    update(store, label)


def apply_corrections(store: Store, actuals: DataFrame, dates: Dates) -> None:
    """Rewrite the variance rows for ``dates`` with corrected revenue. All ``actuals`` must fall on those dates."""
    corrections = actuals.select(
        *DAY_KEY, col("actual_revenue").alias("corrected_revenue")
    )
    revenue = coalesce("corrected_revenue", "actual_revenue")
    variance_pct = revenue_variance_pct(col("projected_revenue"), revenue)
    pairs = store.read(VARIANCE_TABLE, dates).join(corrections, DAY_KEY, "left")
    corrected = pairs.withColumns(
        {"actual_revenue": revenue, "revenue_variance_pct": variance_pct}
    )
    store.replace_dates(VARIANCE_TABLE, dates, corrected)


def _get_last_loads(store: Store) -> Progress:
    return {side.table.name: store.last_load(side.table) for side in SIDES}
