"""Skew-resistant joins that keep partitions balanced when a hot key accounts for a large fraction of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod

from daytally.operators import skew
from daytally.operators.skew import spread
from daytally.session import get_shuffle_partitions


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only groups that satisfy ``having``.

    Partial aggregation happens before the shuffle. Rows are salted by the ``salt_by`` column, and a group's
    aggregates are replicated only for the salt values present in that group.
    """
    salted_df = _add_salt(df, salt_by)
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(*aggregates, collect_set("salt").alias("salt"))
        .filter(having)
    )
    replicated_df = spread(
        aggregated_df.withColumn("salt", explode("salt")), key, "salt"
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    max_keys: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup table with one row per key, broadcasting it if small or else salting by ``salt_by``.

    Unless ``max_keys`` gives an upper bound on its size, ``lookup_df`` is counted and should be materialized first.
    """
    if (lookup_df.count() if max_keys is None else max_keys) <= skew.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    salt_col = unique_column_name(df, "salt")
    salted_df = _add_salt(df, salt_by, salt_col)
    replicated_df = spread(
        salted_df.select(key, salt_col).distinct().join(lookup_df, key), key, salt_col
    )
    return salted_df.join(replicated_df, [key, salt_col], "left").drop(salt_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def _add_salt(df: DataFrame, salt_by: str, salt_col: str = "salt") -> DataFrame:
    return df.withColumn(
        salt_col,
        pmod(F.hash(salt_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
