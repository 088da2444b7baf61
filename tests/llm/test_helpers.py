"""Tests for size limits on samples, batch slices and caches, and for skew handling in joins."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from daytally.llm import sampling
from daytally.llm.batches import SLICE_BYTES, bounded_ranges, map_column
from daytally.llm.joins import with_group_aggregates
from daytally.llm.words import WordCache, split_words
from tests.plans import get_largest_task_share


def test_bounded_ranges_respect_limit_without_splitting_items():
    assert list(bounded_ranges(np.array([3, 0, 2, 9, 1, 4, 1]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_sampling_respects_limit_retains_small_classes_and_ignores_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id % 3 > 0 THEN 'hot' END AS kind"
    )
    sample_df = sampling.bounded_sample_per_class(
        df, "id", 50, "kind", sampling.class_sizes(df, "kind")
    )
    assert Counter(row.kind for row in sample_df.collect()) == {"hot": 50, "rare": 7}
    first, second = (
        sampling.bounded_sample(input_df, "id", 100, 20_000).collect()
        for input_df in (df, df.repartition(5))
    )
    assert first == second and len(first) == 100
    with pytest.raises(ValueError, match="more than"):
        sampling.class_sizes(df, "id")


def test_group_aggregates_distribute_hot_key_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    skewed_df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    result_df = with_group_aggregates(skewed_df, "key", "id", count("*").alias("size"))
    assert Counter(row.size for row in result_df.collect()) == {3_000: 3_000, 1: 6_000}
    assert get_largest_task_share(result_df) < 0.15


def test_map_column_slices_large_batches_and_preserves_other_columns(spark):
    df = spark.range(12, numPartitions=1).selectExpr(
        f"repeat('x', {SLICE_BYTES // 8}) AS text", "struct(id) AS doc"
    )
    mapped_df = map_column(
        df, "text", lambda texts: pa.array([len(texts)] * len(texts)), "int"
    )
    assert [(row.text, row.doc.id) for row in mapped_df.collect()] == [
        (4, n) for n in range(12)
    ]


def test_word_cache_evicts_least_recently_used_and_never_stores_long_words():
    cache_misses = []

    def to_uppercase(words):
        cache_misses.append(b" ".join(words).decode())
        return map(bytes.upper, words)

    cache = WordCache(to_uppercase, capacity=3)
    for text in ("a b c a", "", "d a long", "long c b a"):
        translated = cache.translate(split_words(pa.array([text, ""])), longest=3)
        assert translated.to_pylist() == [text.upper().replace(" ", "").encode(), b""]
    assert cache_misses == ["a b c", "", "d long", "long c"]
