"""Test forest-based approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from daytally.llm import neighbours, queries
from daytally.llm.forest import build_forest
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_of(results, vectors):
    """Return recall@5, asserting that every score matches the exact cosine similarity."""
    similarities = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(similarities, -np.inf)
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-14
        for row in results
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 50)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_search_visits_each_leaf_once_and_prioritizes_query_leaves():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(1_000, 8)))
    forest = build_forest(vectors, trees=4, leaf_size=20)
    visit_order = list(forest.search(vectors[0]))
    assert sorted(visit_order) == list(range(len(forest.leaf_shares)))
    assert set(forest.leaves_of(vectors[:1])[0]) <= set(
        visit_order[: len(visit_order) // 8]
    )
    assert np.bincount(forest.leaves_of(vectors).ravel()) == pytest.approx(
        1_000 * forest.leaf_shares
    )


def test_sampled_index_has_high_recall_with_few_probes_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 24))[
        rng.integers(100, size=4_000)
    ] + 0.3 * rng.normal(size=(4_000, 24))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = neighbours.build_index(
        embeddings_df, leaf_rows=64, cell_rows=25, sample_rows=1_000, min_leaf=16
    )
    probes = neighbours.probes_for_recall(
        index, embeddings_df.filter("vec_id % 50 = 1"), k=5, recall=0.98
    )
    assert probes < len(index.forest.value.leaf_shares) / 20
    assert (
        recall_of(
            neighbours.search(
                index, embeddings_df.filter("vec_id % 50 = 0"), 5, probes
            ).collect(),
            vectors,
        )
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_cells_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(1_500, 16))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = neighbours.build_index(embeddings_df, cell_rows=50)
    assert np.diff(index.first_cells).max() >= 10
    results = (
        neighbours.search(index, embeddings_df.filter("vec_id = 6"), k=5, probes=16)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 3, 9, 12, 15]


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        *[(3, [2.0, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + list(enumerate(invalid_vectors, start=10))),
        "cell",
        "score",
        "rank",
    )
    result_df = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 1, pytest.approx(0.5**0.5)),
        (0, 3, 2, -1.0),
    ]


def test_empty_or_single_row_input_has_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        assert neighbours.nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), k=5
        ).isEmpty()


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    result_df = queries.nearest_vectors(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall_of(result_df.collect(), np.array([row.embedding for row in rows])) >= 0.9
    )
