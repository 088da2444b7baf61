"""Registry of all tables in a store, and store-wide maintenance operations."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daytally.jobs import dashboard, outputs, training
from daytally.sources import tables
from daytally.sources.store import Store
from daytally.sources.tables import Table
from daytally.streaming import arrivals, health, overdue, projections, publishers

ALL_TABLES = (
    *tables.STORED_TABLES,
    *outputs.TABLES,
    *map(
        outputs.rejects_of, (*tables.FEEDS, *tables.STORED_TABLES, tables.SHEET_LINES)
    ),
    *map(outputs.conflicts_of, tables.SIDES),
    *dashboard.TABLES,
    *training.TABLES,
    arrivals.ARRIVALS,
    *publishers.LIVE_TABLES,
    overdue.NOTICE_EVENTS,
    projections.NEWEST_PLAN,
    *map(health.health_table, tables.SIDES),
    *map(health.receipts_table, tables.SIDES),
)

# Streaming jobs append only changes to these tables. Merging the rows for a key gives its current state.
MERGE_FUNCTIONS = {
    publishers.LIVE_KPIS.name: publishers.merge_kpis,
    projections.NEWEST_PLAN.name: projections.merge_projections,
    **{health.health_table(side).name: health.merge_hours for side in tables.SIDES},
}


def list_tables(store: Store) -> list[Table]:
    """List the four core tables and any other table that a job has written to."""
    written_names = store.written()
    return [
        table
        for table in ALL_TABLES
        if table in tables.STORED_TABLES or table.name in written_names
    ]


def clear(store: Store) -> None:
    """Truncate every table, with the locations table last."""
    for table in reversed(list_tables(store)):
        store.clear(table)


def register_tables(store: Store) -> None:
    """Register the current snapshot of each table as a temp view with the same name."""
    for table in list_tables(store):
        _get_merge_function(table)(store.read(table)).createOrReplaceTempView(
            table.name
        )


def compact(store: Store) -> list[str]:
    """Compact each table's loads into one and return the superseded folders. Not safe with concurrent writers."""
    existing_tables = list_tables(store)
    for table in existing_tables:
        store.compact(table, _get_merge_function(table))
    return [folder for table in existing_tables for folder in store.superseded(table)]


def _get_merge_function(table: Table) -> Callable[[DataFrame], DataFrame]:
    return MERGE_FUNCTIONS.get(table.name, lambda df: df)
