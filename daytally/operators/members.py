"""Sign-up message parsing and membership metrics that give context to the daily results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    isnull,
    length,
    lit,
    lower,
    schema_of_variant,
    trim,
    try_divide,
    when,
)

from daytally.functions.dates import month_start
from daytally.functions.exact import total
from daytally.functions.parsing import (
    is_json_object,
    parse_date,
    shrink_to_parser_limits,
)
from daytally.operators.keys import with_is_known
from daytally.sources.tables import MEMBER_DEFAULTS, MEMBERS

# The statuses that reports count separately. The column itself is free text.
STATUSES = ("active", "cancelled", "frozen")

LOADED = "loaded"


def parse_sign_ups(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Parse and validate sign-ups, returning one row per message with ``join_date``, ``status`` and ``outcome``.

    The outcome is ``loaded`` or the first failed check: ``bad_location``, ``bad_payload``, ``bad_date`` or
    ``bad_status``. A missing status gets the default, but an explicit null is invalid.
    """
    # Unlike a string column, a variant distinguishes a missing key from a JSON null, and 5 from "5".
    parsed_payload = from_json(
        "readable",
        "join_date string, status variant, unread string",
        {"columnNameOfCorruptRecord": "unread"},
    )
    raw_status = col("fields.status")
    status = when(
        raw_status.isNull() & isnull("fields.unread"), MEMBER_DEFAULTS["status"]
    ).when(schema_of_variant(raw_status) == "STRING", raw_status.cast("string"))
    outcome = (
        when(~col("is_known"), "bad_location")
        .when(~is_json_object(col("readable")), "bad_payload")
        .when(isnull("join_date"), "bad_date")
        .when(
            isnull("status") | (length("status") > MEMBERS.max_length("status")),
            "bad_status",
        )
        .otherwise(LOADED)
    )
    # Deduplicating after the join also redistributes a hot location's messages before they are parsed.
    return (
        with_is_known(messages, locations)
        .distinct()
        .withColumn(
            "readable", shrink_to_parser_limits(col("payload"), ["join_date", "status"])
        )
        .withColumn("fields", parsed_payload)
        .withColumns(
            {"join_date": parse_date(col("fields.join_date")), "status": status}
        )
        .select(*messages.columns, "join_date", "status", outcome.alias("outcome"))
    )


def build_member_cohorts(members: DataFrame) -> DataFrame:
    """Count each location's members by join month and current status, with a running total."""
    status = _normalized_status()
    cohorts = members.groupBy(
        "location_id", month_start("join_date").alias("month_start")
    ).agg(
        count("*").alias("joined"),
        *(count_if(status == name).alias(name) for name in STATUSES),
        count_if(~status.isin(*STATUSES)).alias("other"),
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("month_start")
    return cohorts.withColumn("joined_to_date", F.sum("joined").over(cumulative_window))


def revenue_per_member(actuals: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each location's monthly revenue and visits per active member who had joined by month end.

    Both tables are aggregated by month and then unioned, which avoids joining members to daily rows.
    """
    monthly_actuals = actuals.groupBy(
        "location_id", month_start("date").alias("month_start")
    ).agg(
        total("actual_revenue").alias("actual_total"),
        F.sum("actual_attendance").alias("actual_visits"),
    )
    monthly_sign_ups = (
        members.filter(_normalized_status() == "active")
        .groupBy("location_id", month_start("join_date").alias("month_start"))
        .agg(count("*").alias("joined"))
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("month_start")
    return (
        monthly_actuals.unionByName(monthly_sign_ups, allowMissingColumns=True)
        .withColumn(
            "active_members", coalesce(F.sum("joined").over(cumulative_window), lit(0))
        )
        .filter(isnull("joined"))
        .drop("joined")
        .withColumn(
            "revenue_per_member",
            try_divide(col("actual_total").cast("double"), "active_members"),
        )
        .withColumn("visits_per_member", try_divide("actual_visits", "active_members"))
    )


def _normalized_status() -> Column:
    return lower(trim("status"))
