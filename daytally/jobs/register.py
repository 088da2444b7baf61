"""Track name and city changes from the location register as a slowly changing dimension (SCD Type 2)."""

from functools import partial

from pyspark.sql import DataFrame

from daytally.jobs.loading import insert_if_absent, set_aside
from daytally.jobs.outputs import LOCATION_HISTORY, REGISTER_ENTRIES
from daytally.jobs.source_ids import assign_location_ids
from daytally.operators.constraints import get_rejected_rows, filter_well_formed
from daytally.operators.keys import get_new_rows
from daytally.operators.locations import versions
from daytally.session import run_concurrently
from daytally.sources.store import Store
from daytally.sources.tables import LOCATION_FEED, LOCATIONS


def apply_register(store: Store, register: DataFrame) -> DataFrame:
    """Update ``location_history`` and each location's current name and city, and return the history.

    A stored location with no history gets an initial version with a null ``valid_from``. All valid entries are
    retained in ``register_entries``, so split, late or repeated deliveries produce the same history.
    """
    store = store.for_job()
    entries = assign_location_ids(
        store, filter_well_formed(register, LOCATIONS)
    ).distinct()
    run_concurrently(
        store.spark,
        partial(insert_if_absent, store, REGISTER_ENTRIES, entries, ["feed_id"]),
        partial(
            set_aside, store, LOCATION_FEED, get_rejected_rows(register, LOCATIONS)
        ),
    )
    first_versions = store.read(LOCATION_HISTORY).filter("version = 1")
    untracked = get_new_rows(
        store.read(LOCATIONS).withColumnRenamed("id", "location_id"),
        first_versions,
        ["location_id"],
    )
    baseline = untracked.unionByName(
        first_versions.filter("valid_from IS NULL").select(untracked.columns)
    )
    history = store.replace(
        LOCATION_HISTORY,
        versions(baseline, store.read(REGISTER_ENTRIES)),
        arranged=True,
    )
    store.replace(
        LOCATIONS,
        history.filter("valid_to IS NULL").withColumnRenamed("location_id", "id"),
        arranged=True,
    )
    return history
