"""Per-location daily statements and the change history of location names and cities."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from daytally.functions.dates import utc_hour
from daytally.functions.variance import revenue_variance_pct
from daytally.operators.keys import first_per_key, latest_per_key
from daytally.operators.reconcile import filter_by_location_id, with_location
from daytally.operators.validation import fill_missing_dates


def statement(
    plan: DataFrame, actuals: DataFrame, locations: DataFrame, location_id: int | None
) -> DataFrame:
    """Return a location's plan and actuals for every date from its first row to its last; empty for an unknown id.

    ``status`` shows whether a date has a plan, actuals, both or neither. Duplicates resolve to the lowest id. The location
    filter is pushed down to all three scans, so only this location's rows are read, and the calendar bounds their number.
    """
    location_plan, location_actuals = (
        first_per_key(
            filter_by_location_id(df, location_id).drop("location_id"), ["date"], ["id"]
        ).withColumnRenamed("id", id_alias)
        for df, id_alias in ((plan, "plan_id"), (actuals, "actual_id"))
    )
    daily_rows = fill_missing_dates(
        location_plan.join(location_actuals, "date", "full")
    )
    has_plan = isnotnull("plan_id")
    has_actual = isnotnull("actual_id")
    status = (
        when(has_plan & has_actual, "matched")
        .when(has_plan, "no_actual")
        .when(has_actual, "no_projection")
    )
    latest_plan_date = F.max(when(has_plan, col("date"))).over(Window.partitionBy())
    return with_location(
        daily_rows.withColumn("location_id", lit(location_id).cast("bigint")), locations
    ).select(
        "date",
        "location_id",
        "location_name",
        status.otherwise("no_rows").alias("status"),
        "projected_revenue",
        "actual_revenue",
        "projected_attendance",
        "actual_attendance",
        revenue_variance_pct(col("projected_revenue"), col("actual_revenue")).alias(
            "revenue_variance_pct"
        ),
        col("date").eqNullSafe(latest_plan_date).alias("is_newest_plan"),
    )


def versions(initial_locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each location's SCD Type 2 history from its initial record and its valid register updates.

    An update starts a new version if it changes the name or city. Ties on ``received_at`` resolve to the highest
    ``feed_id``. Consecutive duplicates are dropped per hour first, to avoid sorting a hot location in a single task.
    """
    deduplicated = latest_per_key(updates, ["location_id", "received_at"], ["feed_id"])
    deduplicated = deduplicated.select(
        "location_id", "name", "city", col("received_at").alias("valid_from")
    )
    hourly_window = Window.partitionBy("location_id", utc_hour("valid_from")).orderBy(
        "valid_from"
    )
    location_window = Window.partitionBy("location_id").orderBy("valid_from")
    changes = _drop_consecutive_duplicates(
        _drop_consecutive_duplicates(deduplicated, hourly_window).unionByName(
            initial_locations, allowMissingColumns=True
        ),
        location_window,
    )
    versioned = changes.withColumn("version", row_number().over(location_window))
    return versioned.withColumn("valid_to", lead("valid_from").over(location_window))


def _drop_consecutive_duplicates(df: DataFrame, window: WindowSpec) -> DataFrame:
    attributes = struct("name", "city")
    is_duplicate = attributes.eqNullSafe(lag(attributes).over(window))
    return df.withColumn("repeats", is_duplicate).filter("NOT repeats").drop("repeats")
