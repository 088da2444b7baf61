"""Roll the plan forward to a run date for locations that have not submitted one."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daytally.jobs.loading import append_with_ids
from daytally.jobs.source_ids import with_stored_ids
from daytally.operators.constraints import require_locations, filter_well_formed
from daytally.operators.keys import get_location_ids, get_new_rows
from daytally.operators.planning import roll_forward
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import DAILY_FLASH, DAY_KEY, LOCATIONS

log = logging.getLogger(__name__)

# Lookback window: nearly every location has a projection within this many days before a run.
RECENT_DAYS = 7


def roll_plan_forward(
    store: Store, rates: DataFrame, run_date: date, as_of: bool = False
) -> DataFrame:
    """Insert missing plan rows for ``run_date`` by applying growth rates to each location's latest projection.

    Results that overflow the table's column types are skipped. Returns one row per location: its base date,
    whether a row was ``inserted``, and the values now stored for the run date.
    """
    store = store.for_job()
    proposed = materialize(
        _build_proposed_plan(
            store, require_locations(store.read(LOCATIONS)), rates, run_date, as_of
        ),
        "plan",
    )
    load_no = _append_plan_rows(
        store,
        get_new_rows(proposed, store.read(DAILY_FLASH, [run_date]), DAY_KEY),
        run_date,
    )

    stored_plan = store.read_with_load(DAILY_FLASH, [run_date])
    log.info("The plan for %s covers %d locations.", run_date, stored_plan.count())
    return (
        proposed.select("location_id", "base_date")
        .join(stored_plan, "location_id", "left")
        .withColumn("inserted", col("load").eqNullSafe(load_no))
        .select(
            "location_id",
            "base_date",
            "inserted",
            "projected_revenue",
            "projected_attendance",
        )
    )


def store_rolled_plan(store: Store, rates: DataFrame, run_date: date) -> int:
    """Like :func:`roll_plan_forward`, but return the load number instead of a per-location summary."""
    store = store.for_job()
    planned_ids = store.read(DAILY_FLASH, [run_date]).selectExpr("location_id AS id")
    return _append_plan_rows(
        store,
        _build_proposed_plan(
            store,
            get_new_rows(store.read(LOCATIONS), planned_ids, ["id"]),
            rates,
            run_date,
        ),
        run_date,
    )


def _build_proposed_plan(
    store: Store,
    locations: DataFrame,
    rates: DataFrame,
    run_date: date,
    as_of: bool = False,
) -> DataFrame:
    base_rows = _read_candidate_base_rows(store, locations, run_date)
    return roll_forward(
        locations, base_rows, with_stored_ids(store, rates), run_date, as_of
    )


def _append_plan_rows(store: Store, proposed: DataFrame, run_date: date) -> int:
    return append_with_ids(
        store,
        DAILY_FLASH,
        filter_well_formed(proposed.drop("base_date"), DAILY_FLASH),
        [run_date],
    )


def _read_candidate_base_rows(
    store: Store, locations: DataFrame, run_date: date
) -> DataFrame:
    """Read recent plan rows, plus older rows for locations with no projection in the lookback window."""
    window_start = run_date - timedelta(days=RECENT_DAYS)
    window_end = run_date - timedelta(days=1)
    recent = store.read_between(DAILY_FLASH, window_start, None)
    missing_ids = get_new_rows(
        get_location_ids(locations),
        store.read_between(DAILY_FLASH, window_start, window_end),
        ["location_id"],
    )
    if missing_ids.isEmpty():
        return recent
    older = store.read_between(DAILY_FLASH, None, window_start - timedelta(days=1))
    return recent.unionByName(
        older.join(
            materialize(missing_ids, "quiet-locations"), "location_id", "left_semi"
        )
    )
