"""Map source location IDs to the IDs used in the store.

The two are identical until a full refresh renumbers the locations. Feeds, spreadsheets and rates continue to use the
register's IDs, so every load maps them through ``new_location_ids``. Quarantined rows keep their source IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daytally.jobs.outputs import NEW_LOCATION_IDS
from daytally.operators.keys import get_new_rows
from daytally.operators.numbering import number_rows
from daytally.operators.skew import lookup_join
from daytally.sources.store import Store
from daytally.sources.tables import LOCATIONS

_RENUMBERED = {"renumbered": 1}


def record_renumbering(store: Store, new_ids: DataFrame) -> None:
    """Save the ``location_id`` to ``new_location_id`` mapping for all later loads to apply."""
    store.append(NEW_LOCATION_IDS, new_ids, arranged=True, progress=_RENUMBERED)


def senders(store: Store) -> DataFrame:
    """Return the source ``id`` of each stored location."""
    if not _is_renumbered(store):
        return store.read(LOCATIONS)
    return store.read(NEW_LOCATION_IDS).selectExpr("location_id AS id")


def with_stored_ids(store: Store, rows: DataFrame) -> DataFrame:
    """Map ``location_id`` from source IDs to stored IDs. Unknown source IDs still match no location after mapping."""
    if not _is_renumbered(store):
        return rows
    joined = lookup_join(rows, store.read(NEW_LOCATION_IDS), "left")
    return joined.withColumn("location_id", col("new_location_id")).select(rows.columns)


def assign_location_ids(store: Store, entries: DataFrame) -> DataFrame:
    """Apply :func:`with_stored_ids` to register entries. In a renumbered store, new locations get the next free IDs."""
    if _is_renumbered(store):
        id_mapping = store.read(NEW_LOCATION_IDS)
        unmapped = get_new_rows(
            entries.select("location_id").distinct(), id_mapping, ["location_id"]
        )
        store.append(
            NEW_LOCATION_IDS,
            number_rows(
                unmapped, ["location_id"], "new_location_id", id_mapping.count() + 1
            ),
        )
    return with_stored_ids(store, entries)


def _is_renumbered(store: Store) -> bool:
    return store.progress(NEW_LOCATION_IDS) == _RENUMBERED
