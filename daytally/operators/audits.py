"""Data quality audits: coverage, reporting gaps, stale values, orphan references and sampling for manual review."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from daytally.functions.dates import date_literal, month_start
from daytally.functions.exact import divide_truncated, total
from daytally.functions.variance import is_anomaly
from daytally.operators.constraints import check_references
from daytally.operators.keys import filter_known_locations, get_location_ids, union_all
from daytally.operators.numbering import number_in_buckets
from daytally.operators.series import aggregate_consecutive_days
from daytally.sources.scratch import materialize
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, DAY_KEY, Table

# Number of leading hash bits used to assign rows to bins when sampling.
_BIN_BITS = 12


def summarize_table(df: DataFrame, table: Table) -> DataFrame:
    """Return a single row with a table's row count, distinct location count and date range."""
    location_col = "location_id" if "location_id" in table.columns else "id"
    date_cols = [
        col(column) for column, sql_type in table.columns.items() if sql_type == "date"
    ]
    date_col = date_cols[0] if date_cols else lit(None).cast("date")
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(location_col).alias("location_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def summarize_locations(
    locations: DataFrame, members: DataFrame, plan: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return every location with its row count in each child table and its projected and actual revenue totals."""
    child_aggregations = (
        (members, {"member_rows": count("*")}),
        (
            plan,
            {"flash_rows": count("*"), "projected_total": total("projected_revenue")},
        ),
        (actuals, {"actual_rows": count("*"), "actual_total": total("actual_revenue")}),
    )
    summary = locations
    for df, metrics in child_aggregations:
        by_location = df.groupBy(col("location_id").alias("id"))
        summary = summary.join(
            by_location.agg(*(expr.alias(name) for name, expr in metrics.items())),
            "id",
            "left",
        )
    return summary.fillna(0).select(
        *locations.columns,
        "member_rows",
        "flash_rows",
        "actual_rows",
        "projected_total",
        "actual_total"
    )


def find_orphan_references(
    child_tables: Mapping[str, DataFrame], locations: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the orphaned location ids in each child table, and whether they exist in the register."""
    references = union_all(
        df.select(lit(name).alias("table_name"), "location_id")
        for name, df in child_tables.items()
    )
    counts = references.groupBy("table_name", "location_id").agg(
        count("*").alias("row_count")
    )
    registered_ids = (
        register.select("location_id").distinct().withColumn("in_register", lit(True))
    )
    return (
        check_references(counts, locations)
        .join(registered_ids, "location_id", "left")
        .select(
            "table_name",
            "location_id",
            "row_count",
            isnotnull("in_register").alias("in_register"),
        )
    )


def find_reporting_gaps(
    plan: DataFrame, actuals: DataFrame, locations: DataFrame, last_closed: date
) -> DataFrame:
    """Find each location's missing date ranges in each daily table.

    A location is expected to report from its first row in either table through ``last_closed``. Gaps are
    derived from the dates of adjacent rows, so the cost scales with row count rather than gap length.
    """
    tables = {DAILY_FLASH.name: plan, DAILY_ACTUALS.name: actuals}
    # Add a sentinel row just after the reporting period so that trailing gaps need no special handling.
    sentinels = get_location_ids(locations).withColumn(
        "date", date_literal(last_closed + timedelta(days=1))
    )
    reported_dates = union_all(
        df.select(DAY_KEY)
        .filter(col("date") <= date_literal(last_closed))
        .unionByName(sentinels)
        .withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_previous_date(table_name: str) -> Column:
        is_from_table = col("table_name") == table_name
        return when(
            is_from_table,
            F.max(when(is_from_table, col("date"))).over(preceding_window),
        )

    gap_start = coalesce(
        *(date_add(get_previous_date(name), 1) for name in tables),
        F.min("date").over(preceding_window)
    )
    gaps = reported_dates.select(
        "table_name",
        "location_id",
        gap_start.alias("first_date"),
        date_sub("date", 1).alias("last_date"),
    ).withColumn("days", (datediff("last_date", "first_date") + 1).cast("bigint"))
    return filter_known_locations(gaps.filter(col("days") > 0), locations).select(
        gaps.columns
    )


def find_stale_actuals(actuals: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of identical actuals, which suggest values were copied forward. All-zero (closed) days are excluded."""
    measure_cols = ["actual_revenue", "actual_attendance"]
    open_days = actuals.filter("actual_revenue != 0 OR actual_attendance != 0")
    streaks = aggregate_consecutive_days(open_days, measure_cols, min_days)
    return streaks.select(
        "location_id", "first_date", "last_date", "days", *measure_cols
    )


def draw_audit_sample(
    pairs: DataFrame, seed: int = 42, flagged_one_in: int = 10, normal_one_in: int = 100
) -> DataFrame:
    """Draw a reproducible, exact-size random sample of pairs, stratified by month and anomaly status.

    Each pair's key is hashed with the seed, and the lowest hashes are selected. Row counts per hash bin show
    which bins are fully included, and those only need a filter. Only the boundary bin is ranked.
    """
    population = materialize(
        pairs.select(*DAY_KEY, "revenue_variance_pct"), "audit-pairs"
    )
    hashed_pairs = population.select(
        "*",
        month_start("date").alias("month"),
        when(is_anomaly(col("revenue_variance_pct")), "flagged")
        .otherwise("normal")
        .alias("stratum"),
        xxhash64(lit(seed), *DAY_KEY).alias("ticket"),
    ).withColumn("bin", shiftright("ticket", 64 - _BIN_BITS))

    bin_key = ["month", "stratum", "bin"]
    stratum_window = Window.partitionBy("month", "stratum")
    stratum_size = F.sum("count").over(stratum_window)
    one_in = when(col("stratum") == "flagged", flagged_one_in).otherwise(normal_one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bin")) - col("count")
    remaining_quota = (
        divide_truncated(stratum_size + one_in - 1, one_in) - preceding_count
    )
    bins = (
        hashed_pairs.groupBy(bin_key)
        .count()
        .select("*", stratum_size.alias("stratum_size"), remaining_quota.alias("seats"))
    )

    # The bins are safe to broadcast: their number per month is bounded regardless of the location count.
    pair = struct(
        "date", "location_id", "stratum", "stratum_size", "revenue_variance_pct"
    ).alias("pair")
    selected_bins = broadcast(bins.filter("seats > 0"))
    candidates = hashed_pairs.join(selected_bins, bin_key).select(
        *bin_key, "ticket", "seats", "count", pair
    )
    sub_bin = shiftright("ticket", 64 - 2 * _BIN_BITS)
    boundary_rows = number_in_buckets(
        candidates.filter("seats < count"),
        bin_key,
        [sub_bin],
        ["ticket", "pair"],
        "place",
    )
    return (
        candidates.filter("seats >= count")
        .select("pair.*")
        .union(boundary_rows.filter("place <= seats").select("pair.*"))
    )
