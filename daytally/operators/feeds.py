"""Validation, deduplication and data quality checks for the raw plan and actuals feeds.

A message is *valid* if it has no nulls, fits the target table's schema and references a known location. Where possible,
a feed is reduced to one row per location and date before it is joined, so that hot keys don't cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from daytally.functions.dates import days_late, report_deadline
from daytally.functions.exact import DERIVED
from daytally.operators.constraints import filter_well_formed
from daytally.operators.keys import (
    filter_known_locations,
    first_per_key,
    latest_per_key,
    get_location_ids,
    get_new_rows,
)
from daytally.operators.reconcile import flag_anomalies, with_variances
from daytally.operators.skew import lookup_join, reduce_per_key, estimate_num_partitions
from daytally.sources.tables import (
    ACTUALS,
    ARRIVAL_ORDER,
    DATE_ORDER,
    DAY_KEY,
    PLAN,
    Side,
)

# Actuals are on time if they arrive no more than this many calendar days after their date.
ON_TIME_DAYS = 1


def get_first_messages(messages: DataFrame, side: Side) -> DataFrame:
    """Return the first well-formed message per location and date, ignoring any earlier malformed ones."""
    return first_per_key(
        filter_well_formed(messages, side.table), DATE_ORDER, ARRIVAL_ORDER
    )


def get_latest_messages(messages: DataFrame, side: Side) -> DataFrame:
    """Return the latest well-formed message per location and date."""
    return latest_per_key(
        filter_well_formed(messages, side.table), DATE_ORDER, ARRIVAL_ORDER
    )


def get_valid_messages(
    messages: DataFrame, side: Side, locations: DataFrame
) -> DataFrame:
    """Return all valid messages, including duplicates."""
    return lookup_join(
        filter_well_formed(messages, side.table), get_location_ids(locations)
    )


def get_valid_keys(messages: DataFrame, side: Side, locations: DataFrame) -> DataFrame:
    """Return the distinct (location, date) keys that have a valid message."""
    return filter_known_locations(
        filter_well_formed(messages, side.table).select(DAY_KEY).distinct(), locations
    )


def get_new_messages(
    messages: DataFrame, side: Side, existing: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the rows a first-write-wins load inserts: the first valid message for each key not yet stored."""
    return filter_known_locations(
        get_new_rows(get_first_messages(messages, side), existing, DATE_ORDER),
        locations,
    )


def find_duplicate_keys(
    messages: DataFrame, side: Side, existing: DataFrame
) -> DataFrame:
    """Return the keys a plain append would duplicate, because they repeat in the feed or are already stored."""
    keyed = side.stackable(messages).dropna(subset=DAY_KEY)
    num_partitions = estimate_num_partitions(messages, existing)
    existing_keys = (
        existing.select(DAY_KEY)
        .repartition(num_partitions, *DAY_KEY)
        .withColumn("is_stored", lit(True))
    )
    return (
        reduce_per_key(keyed, DAY_KEY, _count_deliveries, num_partitions)
        # Force a sort-merge join: stored keys compress so well that Spark would otherwise broadcast millions of them.
        .join(existing_keys.hint("merge"), DAY_KEY, "left")
        .fillna(False, ["is_stored"])
        .filter((col("feed_rows") > 1) | col("is_stored"))
        .withColumn("table_name", lit(side.feed.name))
        .select(
            "table_name",
            "date",
            "location_id",
            "feed_rows",
            "messages",
            "versions",
            "is_stored",
        )
    )


def find_ignored_corrections(
    messages: DataFrame, existing: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the actuals whose latest reported values differ from those a first-write-wins load retains."""
    message_struct = struct(*ARRIVAL_ORDER, "actual_revenue", "actual_attendance")
    first_and_last = (
        filter_well_formed(messages, ACTUALS.table)
        .distinct()
        .groupBy(DAY_KEY)
        .agg(
            F.min(message_struct).alias("first"),
            F.max(message_struct).alias("last"),
            count("*").alias("messages"),
        )
    )
    kept_revenue = coalesce("actual_revenue", "first.actual_revenue")
    comparison = first_and_last.join(existing, DAY_KEY, "left").select(
        "date",
        "location_id",
        kept_revenue.alias("kept_revenue"),
        coalesce("actual_attendance", "first.actual_attendance").alias(
            "kept_attendance"
        ),
        col("last.actual_revenue").alias("latest_revenue"),
        col("last.actual_attendance").alias("latest_attendance"),
        (col("last.actual_revenue") - kept_revenue)
        .cast(DERIVED)
        .alias("revenue_difference"),
        "messages",
    )
    corrections = comparison.filter(
        "latest_revenue != kept_revenue OR latest_attendance != kept_attendance"
    )
    return filter_known_locations(corrections, locations).select(comparison.columns)


def find_late_anomalies(
    plan_messages: DataFrame, actual_messages: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the anomalies the daily report missed because the plan or actual row arrived after it ran."""
    plan = (
        get_first_messages(plan_messages, PLAN)
        .withColumnRenamed("received_at", "planned_at")
        .drop("feed_id")
    )
    late_pairs = (
        plan.join(get_first_messages(actual_messages, ACTUALS), DATE_ORDER)
        .withColumn("completed_at", greatest("planned_at", "received_at"))
        .filter(col("completed_at") > report_deadline("date"))
    )
    return filter_known_locations(
        flag_anomalies(with_variances(late_pairs)), locations
    ).select(
        "date", "location_id", "completed_at", "revenue_variance_pct", "anomaly_type"
    )


def compute_arrival_delays(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each location's delay in reporting actuals, in days, based on the first valid message per date."""
    arrivals = (
        filter_well_formed(messages, ACTUALS.table)
        .groupBy(DAY_KEY)
        .agg(F.min("received_at").alias("first_at"))
    )
    delay = days_late("date", "first_at")
    delay_stats = (
        arrivals.withColumn("delay", delay)
        .groupBy("location_id")
        .agg(
            count("*").alias("reported_days"),
            count_if(col("delay") > ON_TIME_DAYS).alias("late_days"),
            expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)")
            .cast("bigint")
            .alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return filter_known_locations(delay_stats, locations)


def find_heavy_hitters(messages: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the location ids that account for at least ``min_percent`` of a feed's rows, valid or not.

    The first pass finds candidates with a fixed number of counters and has no false negatives. The second pass
    computes exact counts for those candidates only. Neither shuffles more than a few rows per task.
    """
    location_ids = messages.select("location_id").filter(isnotnull("location_id"))
    candidates = location_ids.freqItems(["location_id"], min_percent / 200).scalar()
    candidate_id = when(
        array_contains(col("candidates"), col("location_id")), col("location_id")
    )
    counts = (
        location_ids.withColumn("candidates", candidates)
        .groupBy(candidate_id.alias("location_id"))
        .count()
    )
    counts_array = collect_list(
        struct("location_id", col("count").alias("row_estimate"))
    )
    return (
        counts.agg(counts_array.alias("tally"), F.sum("count").alias("total_rows"))
        .select(inline("tally"), "total_rows")
        .filter(
            isnotnull("location_id")
            & (col("row_estimate") * 100 >= col("total_rows") * min_percent)
        )
    )


def _count_deliveries(keyed: DataFrame) -> DataFrame:
    # Redeliveries of a message are identical, so each message maps to exactly one (revenue, attendance) version.
    deliveries = keyed.groupBy(*DAY_KEY, "revenue", "attendance", "feed_id").count()
    versions = deliveries.groupBy(*DAY_KEY, "revenue", "attendance").agg(
        F.sum("count").alias("feed_rows"), count("*").alias("messages")
    )
    return versions.groupBy(DAY_KEY).agg(
        F.sum("feed_rows").alias("feed_rows"),
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
    )
