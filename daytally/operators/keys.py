"""Key-based deduplication and filtering.

Deduplication uses aggregation rather than a window function. Partial aggregation reduces each key to one
row per task before the shuffle, so a heavily duplicated key costs no more to shuffle than any other.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, min_by, struct

from daytally.functions.dates import calendar_date_or_null
from daytally.operators.skew import lookup_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Rows that tie must be identical."""
    return _deduplicate_by_key(df, keys, order_by, F.min, min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Rows that tie must be identical."""
    return _deduplicate_by_key(df, keys, order_by, F.max, max_by)


def get_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def get_location_ids(locations: DataFrame) -> DataFrame:
    """Return all location ids, aliased to the ``location_id`` join key that other tables use."""
    return locations.select(col("id").alias("location_id"))


def filter_known_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows whose ``location_id`` is in ``locations``. Expects input already reduced to a few rows per location.

    The locations table can be arbitrarily large, so the broadcast decision is left to Spark's size threshold.
    """
    return df.join(get_location_ids(locations), "location_id", "left_semi")


def with_is_known(messages: DataFrame, locations: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag for whether ``location_id`` is in ``locations``. Safe for skewed input."""
    joined = lookup_join(
        messages, get_location_ids(locations).withColumn("is_known", lit(True)), "left"
    )
    return joined.withColumn("is_known", isnotnull("is_known"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date | None]:
    """Collect a column's distinct dates in ascending order, for pruning other scans.

    Dates outside the supported calendar collapse into a single trailing None, which bounds the size of the list.
    """
    dates = (
        day for (day,) in df.select(calendar_date_or_null(column)).distinct().collect()
    )
    return sorted(dates, key=lambda day: day or date.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[str, str], Column],
) -> DataFrame:
    value_columns = [
        *order_by,
        *(column for column in df.columns if column not in {*keys, *order_by}),
    ]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Plain columns allow hash aggregation, whereas a struct forces sort-based aggregation.
        deduplicated = grouped.agg(
            *(agg_by_fn(column, order_by[0]).alias(column) for column in value_columns)
        )
    else:
        deduplicated = grouped.agg(
            agg_fn(struct(*value_columns)).alias("winner")
        ).select(*keys, "winner.*")
    return deduplicated.select(df.columns)
