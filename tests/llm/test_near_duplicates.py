"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import min_by, xxhash64

from daytally.llm import chosen_path, near_duplicates, queries
from daytally.llm.chosen_path import JoinSettings
from daytally.llm.components import connected_components
from daytally.operators import skew
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Tiny buckets and blocks force deep trees and many tiles with only a few hundred documents.
SMALL_JOIN_SETTINGS = JoinSettings(bucket_rows=4, block_rows=9, block_shingles=2_000)


def brute_force_similar_pairs(texts):
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in sorted(texts.items())
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
        if words
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pair_sizes
        if 5 * overlap >= 4 * union_size
    ]


def compute_expected_clusters(texts):
    edges = brute_force_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        (a, b) for a, b, _ in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    return sorted((doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[prose(1, 60)] * 40,
        prose(1, 60).replace(" ", "\n"),
    ]
    corpus += [
        make_numbered_words("near", 0, 90).replace(f"near{n} ", f"edit{n} ")
        for n in range(40)
    ]
    corpus += [f"{prose(2, 60)} {prose(100 + n, 3 + n)}" for n in range(80)]
    corpus += [make_numbered_words("chain", 8 * n, 8 * n + 100) for n in range(20)]
    corpus += [make_numbered_words("edge", 0, stop) for stop in (104, 84, 83)] + [
        prose(3, 50_000),
        prose(3, 45_000),
    ]
    return dict(zip(Random(0).sample(range(-(2**40), 2**40), len(corpus)), corpus))


@pytest.mark.parametrize("cramped", [False, True])
def test_clusters_and_degrees_match_brute_force(
    spark, texts, cramped, monkeypatch, settings
):
    if cramped:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    docs_df = with_conflicting_columns(
        documents(spark, list(texts.items())), "size", "path", "copies", "class_id"
    )
    clusters_df = near_duplicates.find_duplicate_classes(
        docs_df, SMALL_JOIN_SETTINGS if cramped else JoinSettings()
    )
    assert sorted(
        row[:3] for row in clusters_df.collect()
    ) == compute_expected_clusters(texts)


def test_reports_each_pair_once_when_deep_trees_require_extra_runs(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(chosen_path, "EXPECTED_DEPTH", 1)
    distinct_texts = dict(
        {
            tuple((text or "").split()): (doc_id, text)
            for doc_id, text in texts.items()
        }.values()
    )
    pairs_df = near_duplicates.find_similar_pairs(
        documents(spark, list(distinct_texts.items())), JoinSettings(bucket_rows=30)
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_similar_pairs(
        distinct_texts
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (5, f"{text} more"),
        (7, text),
        (5, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
        (10, prose(2, 9)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "class_id").select(
        "text", "class_id", "doc_id"
    )
    deduplicated_df = near_duplicates.deduplicate_by_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows[2:])


def test_empty_input_has_no_clusters(spark):
    assert near_duplicates.find_duplicate_classes(documents(spark, [])).isEmpty()


def test_recall_estimate_follows_branching_process():
    settings = JoinSettings()
    assert settings.recall_of([]) == 0
    assert settings.recall_of([1]) == pytest.approx(0.75 * 0.8 + 0.25 * 0.96, abs=0.001)
    assert (
        settings.recall_of([10] * 5)
        < settings.recall_of([4] * 5)
        < settings.recall_of([4] * 20)
        < 1
    )
    assert JoinSettings(threshold=1).recall_of([22]) == 1
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_connected_components_on_long_chain_and_star_centered_on_max_node(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, n) for n in range(100, 300)
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, root bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(tuple, queries.similar_documents(spark, small_dir).collect())
    ) == compute_expected_clusters(texts)


def test_duplicate_ids_keep_the_compared_text_regardless_of_row_order(spark):
    docs_df = documents(spark, [(n % 4, prose(n, 30)) for n in range(24)])
    expected_df = docs_df.groupBy("doc_id").agg(min_by("text", xxhash64("text")))
    deduplicated_df = near_duplicates.deduplicate_by_class(docs_df).select(
        "doc_id", "text"
    )
    assert sorted(deduplicated_df.collect()) == sorted(expected_df.collect())
