"""Daily time series per location. A series has at most one row per date, so its size is bounded by the date range."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lead, lit, when

from daytally.functions.exact import to_hundredths


def build_variance_series(pairs: DataFrame) -> DataFrame:
    """Select pairs with a defined variance percentage, adding it as ``miss`` in integer basis points for exact sums."""
    return pairs.filter(col("projected_revenue") != 0).select(
        "location_id",
        "date",
        "revenue_variance_pct",
        to_hundredths(col("revenue_variance_pct")).alias("miss"),
    )


def aggregate_consecutive_days(
    df: DataFrame, group_columns: Sequence[str], min_days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of a location's consecutive dates with equal ``group_columns`` (gaps and islands)."""
    date_window = Window.partitionBy("location_id").orderBy("date")

    def is_same_run(offset: int) -> Column:
        is_adjacent = datediff(lead("date", offset).over(date_window), "date") == offset
        column_matches = (
            lead(column, offset).over(date_window) == col(column)
            for column in group_columns
        )
        return coalesce(reduce(operator.and_, column_matches, is_adjacent), lit(False))

    marked_df = df.withColumns(
        {"continues": is_same_run(-1), "is_continued": is_same_run(1)}
    )
    # Most runs are a single day, so filter those out before the aggregation creates a group for each.
    runs_df = (
        marked_df if min_days < 2 else marked_df.filter("continues OR is_continued")
    )
    first_date = F.max(when(~col("continues"), col("date"))).over(date_window)
    return (
        runs_df.withColumn("first_date", first_date)
        .groupBy("location_id", "first_date", *group_columns)
        .agg(F.max("date").alias("last_date"), count("*").alias("days"), *aggregates)
        .filter(col("days") >= min_days)
    )
