"""The latest projection per location, updated from the plan feed for the next roll-forward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date

from daytally.functions.exact import MONEY
from daytally.jobs.source_ids import with_stored_ids
from daytally.operators.constraints import filter_well_formed
from daytally.operators.keys import latest_per_key
from daytally.operators.planning import get_latest_projection_or_default
from daytally.sources.store import Store
from daytally.sources.tables import ARRIVAL_ORDER, LOCATIONS, PLAN, declare_table
from daytally.streaming.inbox import Inbox
from daytally.streaming.ledger import Ledger

NEWEST_PLAN = declare_table(
    "newest_plan",
    location_id="bigint",
    base_date="date",
    projected_revenue=MONEY,
    projected_attendance="int",
    entry="int",
)


def follow_projections(store: Store, inbox: Inbox) -> None:
    """For each location in a batch, append the first well-formed message for its latest date to ``newest_plan``.

    This streaming aggregation keeps one state row per location. It uses partial aggregation before the
    shuffle, and its result is independent of processing order.
    """
    date_desc_key = (-unix_date("date")).alias("age")
    candidate = struct(
        date_desc_key,
        *ARRIVAL_ORDER,
        col("date").alias("base_date"),
        PLAN.revenue,
        PLAN.attendance
    )
    latest_df = (
        filter_well_formed(inbox.stream(PLAN.feed), PLAN.table)
        .groupBy("location_id")
        .agg(F.min(candidate).alias("newest"))
        .select("location_id", "newest.*")
    )

    def process_batch(changed_df: DataFrame) -> None:
        job_store = store.for_job()
        Ledger(job_store, NEWEST_PLAN).record(
            with_stored_ids(job_store, changed_df).dropna(subset="location_id"),
            arranged=True,
        )

    inbox.consume(
        latest_df,
        store.checkpoint_folder(NEWEST_PLAN.name),
        process_batch,
        mode="update",
    )


def merge_projections(rows: DataFrame) -> DataFrame:
    """Return the latest ``newest_plan`` row for each location."""
    return latest_per_key(rows, ["location_id"], ["entry"])


def get_latest_projections(store: Store) -> DataFrame:
    """Return each known location's latest ``newest_plan`` row, or default values if it has sent no plan."""
    latest_df = merge_projections(store.read(NEWEST_PLAN)).withColumnRenamed(
        "base_date", "date"
    )
    return get_latest_projection_or_default(store.read(LOCATIONS), latest_df)
