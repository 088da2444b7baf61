"""A single stream that validates and deduplicates both daily feeds for downstream publishers.

The first valid message per side, location and date is accepted, however late it arrives. Each batch appends
one row to the ``arrivals`` ledger for every location and date with a newly accepted message. The row holds
that key's current state: its ``plan``, its ``actuals`` or both, each with an ``is_new`` flag. Exactly one row
therefore contains the complete pair, and publishers don't need to join the two sides again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from daytally.functions.exact import MONEY
from daytally.jobs.footprint import Footprint
from daytally.jobs.source_ids import with_stored_ids
from daytally.operators.constraints import filter_well_formed
from daytally.operators.keys import filter_known_locations, union_all
from daytally.operators.reconcile import with_variances
from daytally.session import run_concurrently
from daytally.sources.store import Store
from daytally.sources.tables import (
    ACTUALS,
    ARRIVAL_ORDER,
    DATE_ORDER,
    LOCATIONS,
    PLAN,
    SIDES,
    Table,
    declare_table,
)
from daytally.streaming.inbox import Inbox
from daytally.streaming.ledger import Ledger

# Field order sets deduplication precedence: an already recorded message first, then the earliest arrival.
_MESSAGE_SCHEMA = f"struct<is_new: boolean, received_at: timestamp, feed_id: bigint, revenue: {MONEY}, attendance: int>"
_MEASURES_TABLE = declare_table("figures", revenue=MONEY, attendance="int")
_SIDE_COLUMNS = {"plan": PLAN, "actuals": ACTUALS}

ARRIVALS = declare_table(
    "arrivals",
    date="date",
    location_id="bigint",
    plan=_MESSAGE_SCHEMA,
    actuals=_MESSAGE_SCHEMA,
    entry="int",
)


@dataclass(frozen=True)
class MicroBatch:
    """The input to a publisher: a micro-batch's raw ``messages`` and the ledger updated from them."""

    store: Store
    messages: DataFrame

    @property
    def arrivals(self) -> Ledger:
        """The ledger of accepted messages."""
        return Ledger(self.store, ARRIVALS)

    def pairs_unseen_by(self, target_table: Table) -> DataFrame:
        """Return the plan/actuals pairs completed since ``target_table`` was last published, with their variances."""
        pairs_df = self.arrivals.unseen_by(target_table).dropna(
            subset=list(_SIDE_COLUMNS)
        )
        measure_cols = [
            col(column)[field].alias(name)
            for column, side in _SIDE_COLUMNS.items()
            for field, name in (
                ("revenue", side.revenue),
                ("attendance", side.attendance),
            )
        ]
        return with_variances(pairs_df.select(*DATE_ORDER, *measure_cols))


Publisher = Callable[[MicroBatch], None]


def record_arrivals(store: Store, messages_df: DataFrame) -> MicroBatch:
    """Append newly accepted messages to ``arrivals``. Idempotent: reprocessing the same messages adds no rows.

    A single aggregation removes duplicates, gives precedence to recorded messages and pairs the two sides.
    """
    message = struct(
        lit(True).alias("is_new"), *ARRIVAL_ORDER, *_MEASURES_TABLE.columns
    )
    new_cols = {
        column: when(col("table_name") == side.table.name, message)
        for column, side in _SIDE_COLUMNS.items()
    }
    existing_cols = {
        column: col(column).withField("is_new", lit(False)) for column in _SIDE_COLUMNS
    }
    store = store.for_job()
    footprint = Footprint.of(with_stored_ids(store, messages_df))
    candidate_dfs = (
        filter_well_formed(footprint.rows, _MEASURES_TABLE).withColumns(new_cols),
        footprint.stored_rows(store, ARRIVALS).withColumns(existing_cols),
    )
    changed_df = (
        union_all(df.select(*DATE_ORDER, *_SIDE_COLUMNS) for df in candidate_dfs)
        .groupBy(DATE_ORDER)
        .agg(*(F.min(column).alias(column) for column in _SIDE_COLUMNS))
        .filter("plan.is_new OR actuals.is_new")
    )
    batch = MicroBatch(store, messages_df)
    batch.arrivals.record(
        filter_known_locations(changed_df, store.read(LOCATIONS)),
        store.leaves_few_files(footprint.dates),
    )
    return batch


def follow_feeds(store: Store, inbox: Inbox, publishers: Sequence[Publisher]) -> None:
    """Stream both feeds into ``arrivals`` and run the publishers after each micro-batch.

    A publisher added later is backfilled from the full ledger on the next batch.
    """

    def process_batch(messages_df: DataFrame) -> None:
        batch = record_arrivals(store, messages_df)
        run_concurrently(
            store.spark, *(partial(publish, batch) for publish in publishers)
        )

    stream_df = union_all(side.stackable(inbox.stream(side.feed)) for side in SIDES)
    inbox.consume(stream_df, store.checkpoint_folder(ARRIVALS.name), process_batch)
