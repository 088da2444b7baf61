"""Distributed row numbers, ranks and surrogate ids that avoid moving a table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    unix_date,
)

from daytally.functions.exact import array_literal
from daytally.operators.skew import spread
from daytally.sources.scratch import materialize

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Rank joins and location numbering operate on blocks of about a million rows.
_BLOCK_BITS = 20


def repartition_for_sort(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebalance the small result of a large join by its unique ``key`` before a global sort.

    A global sort reads its input twice, the first time to sample range boundaries. Adding a shuffle lets it
    reuse the shuffle files instead of recomputing the upstream joins.
    """
    return df.hint("rebalance", *key)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. The ``order_by`` columns must have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the total row count of the
    preceding ones. Spark resamples the range boundaries on every evaluation, so the sorted rows are
    materialized once, and both the partition sizes and the result are read from that copy.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    indexed = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_offset}),
        "numbering",
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = array_literal(list(partition_offsets), "bigint")[col("_range")]
    return indexed.withColumn(name, partition_offset + col("_place")).drop(
        "_range", "_place"
    )


def number_in_buckets(
    df: DataFrame,
    partition_by: Sequence[str],
    buckets: Sequence[Column],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Number the rows of each ``partition_by`` group from 1, sorted by ``buckets`` and then a tie-free ``order_by``.

    ``buckets`` must be integer expressions that bound the bucket size. Each bucket is sorted separately and offset by
    the preceding ones, so unlike :func:`number_rows` this needs no materialization. No column may contain nulls.
    The group's row count is added as ``{name}_count``.
    """
    # With no columns to prune and no nulls to filter, the counts and the rows reuse one exchange, so it runs only once.
    bucket_columns = {
        f"_bucket_{index}": coalesce(bucket, lit(0))
        for index, bucket in enumerate(buckets)
    }
    key = [*partition_by, *bucket_columns]
    bucketed = df.withColumns(bucket_columns).repartition(*key)
    bucket_size = call_function("count", *df.columns)
    group_window = Window.partitionBy(*partition_by)
    preceding_count = (
        F.sum(bucket_size).over(group_window.orderBy(*bucket_columns)) - bucket_size
    )
    group_size = F.sum(bucket_size).over(group_window)
    numbered = bucketed.withColumn(
        "_place", row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    bucket_offsets = (
        bucketed.groupBy(*key)
        .agg(preceding_count.alias("_before"), group_size.alias(f"{name}_count"))
        .repartition(*key)
    )
    return numbered.join(bucket_offsets, key).select(
        *df.columns, expr(f"_before + _place AS {name}"), f"{name}_count"
    )


def number_daily_rows(df: DataFrame, name: str) -> DataFrame:
    """Number rows from 1, ordered by date and location. Expects one row per location and date."""
    numbered = number_in_buckets(
        df, [], [unix_date("date"), location_bucket()], ["location_id"], name
    )
    return numbered.drop(f"{name}_count")


def location_bucket() -> Column:
    """Return an expression that buckets location ids by range, for data with one row per location."""
    return shiftright("location_id", _BLOCK_BITS)


def rank_rows(df: DataFrame, score: str, key: str, name: str) -> DataFrame:
    """Rank rows by ascending ``score``. Ties share a rank, as in SQL ``RANK``, and a null score gets a null rank.

    ``key`` must be a unique column, which lets a large group of tied rows span multiple partitions.
    """
    numbered = number_rows(
        repartition_for_sort(df, [key]), [asc_nulls_last(score), key], "_number"
    )
    blocks = numbered.withColumn("_block", shiftright("_number", _BLOCK_BITS))
    ranks = blocks.groupBy(score, "_block").agg(
        F.min(F.min("_number")).over(Window.partitionBy(score)).alias(name)
    )
    # Repartition the ranks, or the join would reuse the window's partitioning and send all tied rows to one task.
    return blocks.join(
        spread(ranks, score, "_block"), [score, "_block"], "left"
    ).select(*df.columns, name)


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Prepend an ``id`` column of consecutive values beginning at ``start``."""
    return number_rows(df, order_by, "id", start).select("id", *df.columns)


def assign_unique_ids(df: DataFrame, key: Sequence[str], above: int) -> DataFrame:
    """Prepend an ``id`` column of unique values greater than ``above``, allowing gaps to avoid a second pass.

    Each task uses its own id range, and a table has about a billion ranges available. Sorting by the unique
    ``key`` keeps the ids deterministic across task retries.
    """
    new_id = (monotonically_increasing_id() + (above + 1)).alias("id")
    return df.sortWithinPartitions(*key).select(new_id, *df.columns)
