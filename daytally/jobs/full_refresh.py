"""Full loads of a store, either from raw input or from tables that already satisfy its constraints."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daytally import inventory
from daytally.jobs.outputs import rejects_of
from daytally.jobs.source_ids import record_renumbering
from daytally.operators.constraints import (
    summarize_integrity,
    get_rejected_rows,
    filter_well_formed,
)
from daytally.operators.feeds import get_first_messages
from daytally.operators.keys import first_per_key, union_all
from daytally.operators.numbering import assign_ids, number_daily_rows
from daytally.operators.skew import lookup_join
from daytally.session import run_concurrently
from daytally.sources.store import Store
from daytally.sources.tables import (
    ARRIVAL_ORDER,
    LOCATION_FEED,
    LOCATIONS,
    MEMBERS,
    SIDES,
    STORED_TABLES,
    Side,
    Source,
    Table,
)

log = logging.getLogger(__name__)


def full_refresh(store: Store, raw_source: Source) -> dict[str, int]:
    """Truncate the store and reload it from the location register, the member list and the two daily feeds.

    IDs restart at 1 in every table. Child rows are remapped to the new location IDs, and the mapping is saved in
    ``new_location_ids`` for later loads. All derived tables are truncated too. Locations are written before their
    child rows, so an interrupted run leaves no orphans. Returns the loaded row count per table.
    """
    store = store.for_job()
    # Open all inputs first so that a missing table fails the job before anything is truncated.
    register = raw_source.read(LOCATION_FEED)
    members = raw_source.read(MEMBERS)
    feeds = {side: raw_source.read(side.feed) for side in SIDES}
    entries = first_per_key(
        filter_well_formed(register, LOCATIONS), ["location_id"], ARRIVAL_ORDER
    )
    locations = assign_ids(
        entries.select("location_id", "name", "city"), ["location_id"]
    )
    new_ids = locations.selectExpr("location_id", "id AS new_location_id")
    source_ids = locations.selectExpr("location_id AS id")
    inventory.clear(store)

    def reload_tables() -> None:
        record_renumbering(store, new_ids)
        store.append(LOCATIONS, locations, arranged=True)
        daily_tasks = (
            partial(_reload_daily_table, store, side, feeds[side], new_ids)
            for side in SIDES
        )
        run_concurrently(
            store.spark,
            partial(_reload_members_table, store, members, new_ids),
            *daily_tasks,
        )

    run_concurrently(
        store.spark,
        reload_tables,
        partial(_write_rejects, store, LOCATION_FEED, register, LOCATIONS, None),
        partial(_write_rejects, store, MEMBERS, members, MEMBERS, source_ids),
        *(
            partial(
                _write_rejects, store, side.feed, feeds[side], side.table, source_ids
            )
            for side in SIDES
        ),
    )
    # IDs are contiguous, so the last ID equals the row count.
    return _log_row_counts(
        {table.name: store.last_id(table) for table in STORED_TABLES}
    )


def import_tables(store: Store, source: Source) -> dict[str, int]:
    """Truncate the store and copy the four tables from a directory or database, preserving their IDs.

    Raises ``ValueError`` before any write if a constraint is violated. Returns the loaded row count per table.
    """
    violations = check_integrity(source).filter(col("offending_rows") > 0).collect()
    if violations:
        details = ", ".join(
            f"{row.table_name} {row.rule}: {row.offending_rows}"
            for row in sorted(violations)
        )
        raise ValueError(f"Rows break the tables' constraints ({details}).")
    store = store.for_job()
    inventory.clear(store)
    for table in STORED_TABLES:
        store.append(table, source.read(table))
    return _log_row_counts(
        {table.name: store.read(table).count() for table in STORED_TABLES}
    )


def check_integrity(source: Source) -> DataFrame:
    """Return the number of violating rows for each stored table and constraint type."""
    locations = source.read(LOCATIONS)
    return union_all(
        summarize_integrity(source.read(table), table, locations)
        for table in STORED_TABLES
    )


def _reload_members_table(store: Store, members: DataFrame, new_ids: DataFrame) -> None:
    matched = lookup_join(
        filter_well_formed(members, MEMBERS).withColumnRenamed("id", "old_id"), new_ids
    )
    store.append(
        MEMBERS, assign_ids(_apply_new_location_ids(matched), ["old_id"]), arranged=True
    )


def _reload_daily_table(
    store: Store, side: Side, messages: DataFrame, new_ids: DataFrame
) -> None:
    matched = (
        get_first_messages(messages, side)
        .drop(*ARRIVAL_ORDER)
        .join(new_ids, "location_id")
    )
    store.append(
        side.table,
        number_daily_rows(_apply_new_location_ids(matched), "id"),
        arranged=True,
    )


def _apply_new_location_ids(rows: DataFrame) -> DataFrame:
    return rows.drop("location_id").withColumnRenamed("new_location_id", "location_id")


def _write_rejects(
    store: Store,
    source: Table,
    rows: DataFrame,
    table: Table,
    locations: DataFrame | None,
) -> None:
    store.append(
        rejects_of(source), get_rejected_rows(rows, table, locations).distinct()
    )


def _log_row_counts(counts: dict[str, int]) -> dict[str, int]:
    log.info(
        "Rows loaded: %s.",
        ", ".join(f"{name} {count}" for name, count in counts.items()),
    )
    return counts
