"""Daily data quality checks: a date passes if every location has plan and actuals rows and no revenue is invalid."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    format_string,
    lead,
    lit,
    sequence,
    when,
)

from daytally.functions.dates import date_literal
from daytally.operators.keys import union_all

PASSED = "passed"
COUNT_MISMATCH = "count_mismatch"
INVALID_VALUES = "invalid_values"

# The daily job's message template for each status, and the count columns passed as format arguments after the date.
MESSAGE_TEMPLATES = {
    COUNT_MISMATCH: (
        "Row count mismatch for %s: expected %d locations, got %d flash rows and %d actuals rows.",
        ["expected", "flash_rows", "actual_rows"],
    ),
    INVALID_VALUES: (
        "Found %2$d invalid (null/negative) actual_revenue rows for %1$s.",
        ["invalid_rows"],
    ),
    PASSED: (
        "Validation passed for %s: %d flash rows, %d actuals rows, all valid.",
        ["flash_rows", "actual_rows"],
    ),
}

_COUNT_COLUMNS = ["flash_rows", "actual_rows", "invalid_rows"]


def is_invalid(revenue: Column) -> Column:
    """Return whether revenue is null or negative. Zero is valid and means the location was closed."""
    return revenue.isNull() | (revenue < 0)


def location_count(locations: DataFrame) -> Column:
    """Return the number of locations as a scalar subquery that any other DataFrame can select."""
    return locations.select(count("*")).scalar()


def validation_status(expected: Column, invalid_rows: Column) -> Column:
    """Return the status of a row with ``flash_rows`` and ``actual_rows``. Completeness is checked before validity."""
    is_complete = (col("flash_rows") == expected) & (col("actual_rows") == expected)
    return (
        when(~is_complete, COUNT_MISMATCH)
        .when(invalid_rows > 0, INVALID_VALUES)
        .otherwise(PASSED)
    )


def build_calendar_from_tables(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Build a date spine from the earliest to the latest ``date`` in either table, including dates with no rows."""
    dates = plan.select("date").unionByName(actuals.select("date"))
    date_range = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    offsets = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    return offsets.select(date_add("first", "offset").alias("date"))


def build_calendar_from_dates(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build a calendar with one row per given ``date``."""
    date_array = array(*map(date_literal, dates)).cast("array<date>")
    return spark.range(1, numPartitions=1).select(explode(date_array).alias("date"))


def fill_missing_dates(df: DataFrame) -> DataFrame:
    """Fill date gaps with a row of nulls for each missing date. Expects one input row per ``date``."""
    value_columns = [column for column in df.columns if column != "date"]
    gap = coalesce(datediff(lead("date").over(Window.orderBy("date")), "date"), lit(1))
    filled_df = df.withColumn("_gap", gap).withColumn(
        "_offset", explode(sequence(lit(0), col("_gap") - 1))
    )
    value_exprs = (
        when(col("_offset") == 0, col(column)).alias(column) for column in value_columns
    )
    return filled_df.select(date_add("date", "_offset").alias("date"), *value_exprs)


def compute_daily_counts(
    plan: DataFrame, actuals: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Count plan rows, actuals rows and invalid actuals rows for each calendar date.

    Without a calendar, covers every date from the earliest to the latest in either table.
    """

    def tag_source(
        df: DataFrame, source: str, invalid_flag: Column | bool = False
    ) -> DataFrame:
        return df.select(
            "date", lit(source).alias("origin"), lit(invalid_flag).alias("is_faulty")
        )

    tagged_dfs = [
        tag_source(plan, "plan"),
        tag_source(actuals, "actuals", is_invalid(col("actual_revenue"))),
    ]
    counts = (
        union_all(
            tagged_dfs
            if calendar is None
            else [tag_source(calendar, "calendar"), *tagged_dfs]
        )
        .groupBy("date")
        .agg(
            bool_or(col("origin") == "calendar").alias("is_listed"),
            count_if(col("origin") == "plan").alias("flash_rows"),
            count_if(col("origin") == "actuals").alias("actual_rows"),
            count_if("is_faulty").alias("invalid_rows"),
        )
    )
    return (
        fill_missing_dates(counts).fillna(0)
        if calendar is None
        else counts.filter("is_listed")
    ).drop("is_listed")


def validate_dates(
    plan: DataFrame,
    actuals: DataFrame,
    locations: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Validate :func:`compute_daily_counts` against the current location count, adding a status and message."""
    validated_df = (
        compute_daily_counts(plan, actuals, calendar)
        .select("date", location_count(locations).alias("expected"), *_COUNT_COLUMNS)
        .withColumn("status", validation_status(col("expected"), col("invalid_rows")))
    )
    date_str = col("date").cast("string")
    messages = [
        when(col("status") == status, format_string(template, date_str, *count_columns))
        for status, (template, count_columns) in MESSAGE_TEMPLATES.items()
    ]
    return validated_df.withColumn("message", coalesce(*messages))
