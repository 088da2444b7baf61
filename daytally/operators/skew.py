"""Skew mitigation for work that Spark would otherwise run in a single task.

Spark sizes and splits partitions by bytes. It can't tell that a small rates table is about to be exploded
over every date it covers, or that a billion duplicates of one message have compressed to almost nothing.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from daytally.session import get_shuffle_partitions

# Maximum row count for broadcasting a lookup table. Assumes narrow rows of one or two ids.
MAX_BROADCAST_ROWS = 1_000_000
# In a lookup join, a location with more rows than this is salted.
LOOKUPS_PER_SHARD = 1_000_000
# Shards are hash-partitioned, so several per task are needed to keep all tasks busy.
SHARDS_PER_TASK = 16
# Target rows per aggregation task. Each takes over 100 bytes in a hash table, regardless of its shuffle size.
ROWS_PER_TASK = 250_000
# Number of hash buckets used to detect hot keys without keeping a count for every key.
KEY_BUCKETS = 4_096


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key``. The explicit partition count stops AQE from coalescing small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate the partitions needed for ``ROWS_PER_TASK`` rows of each table. Tables should be cheap to count."""
    return max(
        get_shuffle_partitions(tables[0].sparkSession),
        *(ceil(df.count() / ROWS_PER_TASK) for df in tables),
    )


def reduce_per_key(
    df: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int,
) -> DataFrame:
    """Run ``aggregate(df)`` in ``tasks`` partitions, by a high-cardinality key that all its groupings include.

    Map-side aggregation on such a key would hash a whole input split for little gain, so rows are repartitioned
    first, once for all groupings. Only skewed key buckets are aggregated before the shuffle, once per grouping.
    """
    bucket = pmod(xxhash64(*key), KEY_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / KEY_BUCKETS + ROWS_PER_TASK
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return aggregate(df.repartition(tasks, *key))
    is_skewed = bucket.isin(skewed_buckets)
    unskewed_result = aggregate(df.filter(~is_skewed).repartition(tasks, *key))
    return unskewed_result.unionByName(aggregate(df.filter(is_skewed))).repartition(
        tasks, *key
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few rows; otherwise joins shuffle. It should be narrow and cheap to count."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup_join(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df``, which may be heavily skewed by location, to a lookup table with one row per ``location_id``."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), "location_id", how)
    return salted_join(df, lookup, LOOKUPS_PER_SHARD, how)


def salted_join(
    left: DataFrame, right: DataFrame, rows_per_shard: int, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``location_id``, salting the hot keys of ``left`` to distribute them across tasks.

    A hot key's ``left`` rows are hashed into shards, and its ``right`` rows are replicated once per shard.
    All other keys use a single shard, so their rows are not replicated.
    """
    key_counts = left.groupBy(col("location_id").alias("_crowded")).count()
    total_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    shard_size = max(
        rows_per_shard,
        (total_rows or 0)
        / (SHARDS_PER_TASK * get_shuffle_partitions(left.sparkSession)),
    )
    if (max_key_rows or 0) <= shard_size:
        return left.join(right, "location_id", how)
    # Each hot key fills at least one shard, so the task count bounds this broadcast and no hot key has to be omitted.
    hot_keys = key_counts.select(
        "_crowded", F.ceil(col("count") / shard_size).alias("_shards")
    ).filter("_shards > 1")
    is_hot_key = expr("location_id <=> _crowded")
    tagged_left, tagged_right = (
        side.join(broadcast(hot_keys), is_hot_key, "left") for side in (left, right)
    )
    num_shards = coalesce("_shards", lit(1))
    # Duplicates differ only by input partition, so hash its id too. Unlike a random salt, it is stable on task retry.
    salted_left = tagged_left.select(
        *left.columns,
        pmod(xxhash64(spark_partition_id(), *left.columns), num_shards).alias("_shard"),
    )
    replicated_right = tagged_right.select(
        *right.columns, explode(sequence(lit(0), num_shards - 1)).alias("_shard")
    )
    join_keys = ["location_id", "_shard"]
    return (
        spread(salted_left, *join_keys)
        .join(spread(replicated_right, *join_keys).hint("merge"), join_keys, how)
        .drop("_shard")
    )
