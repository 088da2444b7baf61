"""Approximate nearest neighbours by cosine: a random-projection forest proposes leaves, whose rows are ranked exactly.

Only the forest's planes are broadcast. Every row is shuffled to its leaf of each tree, every query to the leaves that
its priority queue yields first, and they meet there. A crowded leaf is dealt into several cells of bounded size.

All tables are ``(vec_id, embedding)``. A row takes no part if its id is null, or its vector is null, zero, has a null
or non-finite component, or differs in length from most of the indexed ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from daytally.llm.batches import (
    iter_key_runs,
    coalesce_batches,
    lengths_to_offsets,
    struct_array,
)
from daytally.llm.forest import build_forest
from daytally.llm.sampling import bounded_sample
from daytally.llm.shipping import ship_library
from daytally.operators.skew import spread

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
# The most numbers in a block of scores or vectors, and the most results that a task holds before it merges them.
_BLOCK_SIZE = 2**20
# Rounding can't move a cosine by this much.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Index:
    """The usable rows, the broadcast forest, and where each leaf's cells start."""

    vectors: DataFrame
    dimensions: int
    forest: Broadcast
    first_cells: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index all ``vectors``, find out how many leaves this ``recall`` takes, and :func:`search` that many."""
    index = build_index(vectors, min_leaf=4 * (k + 1))
    return search(index, queries, k, probes_for_recall(index, queries, k, recall))


def build_index(
    vectors: DataFrame,
    trees: int = 8,
    leaf_rows: int = 256,
    cell_rows: int = 512,
    sample_rows: int = 20_000,
    min_leaf: int = 24,
) -> Index:
    """Fit the planes on at most ``sample_rows`` rows. All rows are indexed by them.

    Leaves aim at ``leaf_rows`` rows of the whole table, but a node with only ``min_leaf`` of the sample isn't split,
    so a finer index of a large table takes a larger sample. Leaves are dealt into cells of about ``cell_rows``.
    """
    ship_library()
    lengths = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    dimensions, total = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = _filter_valid_vectors(vectors, dimensions)
    sample = _to_unit_vectors(
        bounded_sample(vectors, "vec_id", sample_rows, total).toArrow()["embedding"],
        dimensions,
    )
    forest = build_forest(
        sample, trees, max(min_leaf, leaf_rows * len(sample) // max(total, 1))
    )
    cells = np.ceil(forest.leaf_shares * total / cell_rows).clip(1).astype(np.int64)
    return Index(
        vectors,
        dimensions,
        vectors.sparkSession.sparkContext.broadcast(forest),
        lengths_to_offsets(cells),
    )


def probes_for_recall(
    index: Index, queries: DataFrame, k: int, recall: float, sample_queries: int = 200
) -> int:
    """The fewest leaves per query that reach ``recall``, measured by brute force for at most ``sample_queries``."""
    queries = _filter_valid_vectors(queries, index.dimensions)
    forest = index.forest.value
    dimensions = index.dimensions
    sample = (
        bounded_sample(queries, "vec_id", sample_queries, queries.count())
        .toArrow()
        .combine_chunks()
    )
    if not len(sample):
        return len(forest.roots)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k_batches(
            (
                best
                for rows in batches
                for best in _rank_exactly(sample, rows, dimensions, k)
            ),
            k,
        )

    truth = _global_top_k(
        index.vectors.mapInArrow(compare_all, _SCORED_SCHEMA), k
    ).select("query_id", "vec_id")
    truth = (
        index.vectors.join(broadcast(truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    homes = forest.leaves_of(_to_unit_vectors(truth["embedding"], dimensions))
    needed = []
    for query_id, vector in zip(
        sample["vec_id"].to_pylist(), _to_unit_vectors(sample["embedding"], dimensions)
    ):
        missing = [
            set(leaves)
            for leaves in homes[truth["query_id"].to_numpy() == query_id].tolist()
        ]
        for probes, leaf in enumerate(forest.search(vector), 1):
            needed += [probes for leaves in missing if leaf in leaves]
            if not (missing := [leaves for leaves in missing if leaf not in leaves]):
                break
    return max([len(forest.roots), *sorted(needed)[: math.ceil(recall * len(needed))]])


def search(index: Index, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the ``k`` nearest rows in each query's first ``probes`` leaves.

    ``score`` is the cosine of the original vectors in double precision, and ties go to the smaller id. A row with the
    query's own id is never returned. Rows with the same id count once, with their best score.
    """
    forest = index.forest
    first_cells = index.first_cells
    dimensions = index.dimensions

    def home_cells(
        vectors: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        leaves = forest.value.leaves_of(vectors)
        cells = first_cells[leaves] + salts[:, None] % np.diff(first_cells)[leaves]
        return cells, cells

    def probed_cells(
        vectors: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        leaves = np.array(
            [list(islice(forest.value.search(vector), probes)) for vector in vectors]
        )
        return first_cells[leaves], first_cells[leaves + 1] - 1

    def rank_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A cell's rows come first and are held. Its queries, however many, stream past them."""
        for _, runs in groupby(
            iter_key_runs(batches, "cell", "asks"), key=lambda run: run[0][0]
        ):
            held = []
            for (_, asks), rows in runs:
                if not asks:
                    held.append(rows)
                elif held:
                    yield from _rank_exactly(
                        rows, pa.Table.from_batches(held), dimensions, k
                    )

    rows = _assign_cells(index.vectors, home_cells, dimensions).withColumn(
        "asks", lit(0)
    )
    asked = _assign_cells(
        _filter_valid_vectors(queries, dimensions), probed_cells, dimensions
    ).withColumn("asks", lit(1))
    cells = spread(rows.union(asked), "cell").sortWithinPartitions("cell", "asks")
    return _global_top_k(
        cells.mapInArrow(
            lambda batches: _merge_top_k_batches(rank_cells(batches), k), _SCORED_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    # NaN sorts above all numbers, so it shows in the greatest component.
    largest = "greatest(array_max(embedding), -array_min(embedding))"
    usable = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        f"vec_id IS NOT NULL AND {largest} > 0 AND {largest} < double('inf') AND NOT exists(embedding, x -> x IS NULL)"
    )
    return usable.filter(size("embedding") == dimensions) if dimensions else usable


def _assign_cells(
    vectors: DataFrame, ranges_of: Callable, dimensions: int
) -> DataFrame:
    """Each row once per ``cell``. From unit vectors and salts, ``ranges_of`` gives first and last cells, row by row."""

    @arrow_udf("array<struct<first bigint, last bigint>>")
    def ranges(embeddings: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = ranges_of(
            _to_unit_vectors(embeddings, dimensions), salts.to_numpy()
        )
        offsets = first.shape[1] * np.arange(len(first) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, struct_array(first=first.ravel(), last=last.ravel())
        )

    in_leaves = vectors.select("*", inline(ranges("embedding", xxhash64("vec_id"))))
    return in_leaves.select(
        *vectors.columns, explode(sequence("first", "last")).alias("cell")
    )


def _matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and their lengths. Scaling by a power of two changes no cosine, and keeps the squares in range."""
    vectors = (
        np.asarray(pc.list_flatten(embeddings))
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors, lengths = _matrix(embeddings, dimensions)
    return vectors / lengths[:, None]


def _rank_exactly(queries, rows, dimensions: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of some rows for each of some queries.

    A matrix product makes the shortlist. Its rounding depends on a row's place, so the shortlist is scored again pair
    by pair, which gives equal vectors equal scores wherever they lie.
    """
    (asked, asked_lengths), (held, held_lengths) = (
        _matrix(side["embedding"], dimensions) for side in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    step = max(_BLOCK_SIZE // len(rows), 1)
    last = min(k + len(rows) - len(np.unique(row_ids)), len(rows))
    for start in range(0, len(queries), step):
        block = slice(start, start + step)
        rough = asked[block] @ held.T / (asked_lengths[block, None] * held_lengths)
        is_other = query_ids[block, None] != row_ids
        bar = np.partition(np.where(is_other, rough, -np.inf), -last, axis=1)[
            :, -last, None
        ]
        pairs = np.argwhere(is_other & (rough >= bar - _ROUNDING_TOLERANCE)) + (
            start,
            0,
        )
        for query, row in map(
            np.transpose,
            np.array_split(pairs, len(pairs) * dimensions // _BLOCK_SIZE + 1),
        ):
            score = (asked[query] * held[row]).sum(axis=1) / (
                asked_lengths[query] * held_lengths[row]
            )
            yield pa.record_batch(
                {"query_id": query_ids[query], "vec_id": row_ids[row], "score": score}
            )


def _merge_top_k_batches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Cut a task's results down to the best per query before they are shuffled."""
    return (
        _batch_top_k(scored, k) for scored in coalesce_batches(batches, _BLOCK_SIZE)
    )


def _batch_top_k(scored: pa.RecordBatch, k: int) -> pa.RecordBatch:
    scored = (
        pa.table(scored)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
    )
    scored = scored.sort_by(
        [
            ("query_id", "ascending"),
            ("score_max", "descending"),
            ("vec_id", "ascending"),
        ]
    )
    query_ids = scored["query_id"].to_numpy()
    is_best = np.arange(len(scored)) - np.searchsorted(query_ids, query_ids) < k
    return (
        scored.filter(is_best)
        .rename_columns({"score_max": "score"})
        .combine_chunks()
        .to_batches()[0]
    )


def _global_top_k(scored: DataFrame, k: int) -> DataFrame:
    once = (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return once.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
