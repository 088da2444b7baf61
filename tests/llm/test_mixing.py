"""Tests for source mixing against a global sort of the sampling keys and hand-computed targets."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from daytally.llm import mixing, queries
from daytally.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def lookup_by_source(values):
    return coalesce(
        *(when(col("source").eqNullSafe(name), float(n)) for name, n in values.items()),
        lit(0.0),
    )


def plan_and_apply_mix(weighted_df, targets, seed=0):
    stats_df = mixing.compute_source_stats(weighted_df).withColumn(
        "target", lookup_by_source(targets)
    )
    return mixing.apply_mix(weighted_df, mixing.plan_mix(weighted_df, stats_df, seed))


def test_budget_above_epoch_cap_is_redistributed_to_other_sources(spark):
    sizes_df = spark.sql(
        "VALUES ('a', 10), ('b', 700), ('c', 290), (NULL, 0) AS sizes(source, size)"
    )
    stats_df = mixing.compute_source_stats(sizes_df)
    weights = {"a": 3, "b": 1, "c": 2, None: 3}

    def compute_targets(weights, budget):
        return dict(
            mixing.allocate_budget(stats_df, lookup_by_source(weights), budget, 2)
            .select("source", "target")
            .collect()
        )

    assert compute_targets(weights, 1.5) == {"a": 20, "b": 900, "c": 580, None: 0}
    assert compute_targets(weights, 0.12) == {
        "a": 20,
        "b": 100 / 3,
        "c": 200 / 3,
        None: 0,
    }
    assert compute_targets(weights, 3) == {"a": 20, "b": 1_400, "c": 580, None: 0}
    assert compute_targets({"a": 1, "b": -1}, 1.5) == {"a": 20, "b": 0, "c": 0, None: 0}


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    weighted_df = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 > 0 THEN concat('host', int(sqrt(id * 40))) END AS source",
        "1 + id % 37 AS size",
        "1D AS weight",
    )
    weighted_df = with_conflicting_columns(weighted_df, "salt", "OF")
    broadcast_result = by_id(
        mixing.apply_mix(weighted_df, queries.plan_standard_mix(weighted_df))
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    assert (
        by_id(mixing.apply_mix(weighted_df, queries.plan_standard_mix(weighted_df)))
        == broadcast_result
    )

    by_source = {row.source: row for row in broadcast_result.values()}
    sorted_rows = [
        by_source[source] for source in [*sorted(by_source.keys() - {None}), None]
    ]
    target_per_weight = max(
        row.target / (3, 1, 2)[index % 3] for index, row in enumerate(sorted_rows)
    )
    expected = [
        min(2 * row.source_size, target_per_weight * (3, 1, 2)[index % 3])
        for index, row in enumerate(sorted_rows)
    ]
    assert [row.target for row in sorted_rows] == pytest.approx(expected)
    assert sum(expected) == pytest.approx(
        1.5 * sum(row.size for row in broadcast_result.values())
    )


def test_fills_target_with_full_epochs_then_smallest_keys_regardless_of_partitioning(
    spark,
):
    weighted_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "array('a', 'a', 'b', 'c', NULL)[id % 5] AS source",
        "1 + id % 37 AS size",
        "1D / (1 + id % 7) AS weight",
    )
    sizes = dict(
        mixing.compute_source_stats(weighted_df)
        .orderBy("place")
        .select("source", "source_size")
        .collect()
    )
    epochs = {
        "a": Fraction(13, 10),
        "b": Fraction(2),
        "c": Fraction(1, 10**6),
        None: Fraction(1, 3),
    }
    targets = {source: epochs[source] * size for source, size in sizes.items()}
    rows = sorted(
        plan_and_apply_mix(weighted_df, targets)
        .withColumn("key", mixing._sampling_key(lit(0)))
        .collect(),
        key=lambda row: row.key,
    )

    assert list(sizes) == ["a", "b", "c", None]
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        full_epochs, remainder = divmod(targets[source], size)
        cumulative_sizes = accumulate(row.size for row in source_rows)
        assert [row.copies for row in source_rows] == [
            full_epochs + (total - row.size / 2 <= remainder)
            for row, total in zip(source_rows, cumulative_sizes)
        ]
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 37 / 2

    copies = {row.doc_id: row.copies for row in rows}
    assert (
        dict(
            plan_and_apply_mix(weighted_df.repartition(7), targets)
            .select("doc_id", "copies")
            .collect()
        )
        == copies
    )
    assert (
        dict(
            plan_and_apply_mix(weighted_df, targets, seed=1)
            .select("doc_id", "copies")
            .collect()
        )
        != copies
    )


def test_small_sample_selects_documents_in_proportion_to_weight(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id",
        "'a' AS source",
        "1L AS size",
        "if(id % 2 = 0, 1D, 0.25D) AS weight",
    )
    counts_by_weight = Counter(
        weight
        for (weight,) in plan_and_apply_mix(weighted_df, {"a": 2_000})
        .filter("copies = 1")
        .select("weight")
        .collect()
    )
    assert counts_by_weight.total() == 2_000
    assert counts_by_weight[1] / counts_by_weight[0.25] == pytest.approx(4, rel=0.15)


def test_size_is_word_count_and_low_quality_text_is_downweighted(spark):
    texts = [
        prose(1, 50),
        prose(1, 50).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
        prose(2, 400_000),
    ]
    actual = by_id(
        mixing.with_size_and_weight(documents(spark, list(enumerate(texts)))).drop(
            "text"
        )
    )
    assert [actual[n].size for n in range(len(texts))] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert actual[0].weight == 1 and actual[1].weight < 0.3


def test_mix_and_repeat_handle_edge_case_rows_and_preserve_columns(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, "c", None, "x"),
        (2, None, None, "x"),
        (3, "", None, None),
    ]
    weighted_df = mixing.with_size_and_weight(
        with_conflicting_columns(
            documents(spark, rows), "size", "target", "cutoff", "key", "of", "copies"
        )
    )
    repeated_rows = mixing.repeat_rows(
        plan_and_apply_mix(weighted_df, {"x": 10, None: 0})
    ).collect()
    assert Counter((row.doc_id, row.epoch) for row in repeated_rows) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }
    assert {(row.cutoff, row.key, row.target) for row in repeated_rows} == {
        ("clash", "clash", 10)
    }
    assert plan_and_apply_mix(
        mixing.with_size_and_weight(documents(spark, [])), {}
    ).isEmpty()


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken <= 2 * row.size and target <= 2 * row.source_size
            for row in source_rows
        )
