"""Brute-force comparison within chosen-path join leaves, using bounded-size tiles instead of a row per pair.

Each leaf is split into blocks, and a tile is a pair of those blocks. Two sets may share many leaves, but only the
first leaf in a fixed order owns the pair, so each link is found exactly once. Sketches first reduce a tile to
clusters of candidate matches, and only those candidates' texts are fetched and compared exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from daytally.llm.batches import (
    to_bytes_and_offsets,
    iter_key_groups,
    coalesce_batches,
    iter_slices,
)
from daytally.llm.chosen_path import JoinSettings
from daytally.llm.shingles import (
    NUM_MINHASHES,
    pairwise_intersection_sizes,
    shingle_sets,
)
from daytally.operators.skew import spread

TILE_KEY = ("path", "tile")
CLUSTER_KEY = (*TILE_KEY, "cluster")


def find_candidate_clusters(
    leaves_df: DataFrame, sets_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the sets with a candidate match in a tile. Connected candidates share a ``CLUSTER_KEY``."""
    num_blocks_sql = f"int(ceil(greatest(members / {settings.block_rows}, shingles / {settings.block_shingles})))"
    # Sort large leaves first so that a group's pairs are assigned to one leaf and its texts are shuffled only once.
    sorted_leaves = expr(
        f"sort_array(collect_list(struct(-members AS rank, path, {num_blocks_sql} AS blocks))) AS leaves"
    )
    members_df = leaves_df.groupBy("doc_id").agg(sorted_leaves).join(sets_df, "doc_id")
    passthrough_cols = ["doc_id", "size", "copies", "sketch"]
    exploded_df = members_df.select(
        *passthrough_cols, "leaves", posexplode("leaves").alias("place", "leaf")
    ).selectExpr(
        *passthrough_cols,
        "slice(leaves.path, 1, place) AS earlier",
        "leaf.path",
        "leaf.blocks",
        "pmod(xxhash64(doc_id), leaf.blocks) AS block",
        "explode(sequence(0, leaf.blocks - 1)) AS other",
    )
    tiles_df = exploded_df.selectExpr(
        "path",
        "least(block, other) * blocks + greatest(block, other) AS tile",
        "int(sign(block - other)) AS side",
        "earlier",
        *passthrough_cols,
    )
    output_schema = f"{tiles_df.drop('sketch').schema.toDDL()}, cluster bigint"
    partitioned_df = spread(tiles_df, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "doc_id"
    )
    return partitioned_df.mapInArrow(
        lambda batches: coalesce_batches(_screen_candidates(batches, settings)),
        output_schema,
    )


def link_totals(clusters_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked member's ``linked`` document count and smallest reachable id (``root``), per cluster."""
    return _compare_within_clusters(
        clusters_df,
        settings,
        _build_totals_batch,
        "doc_id bigint, linked bigint, root bigint",
    )


def link_pairs(clusters_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the linked pairs within each cluster, with their Jaccard similarity."""
    return _compare_within_clusters(
        clusters_df,
        settings,
        _build_pairs_batch,
        "left_id bigint, right_id bigint, jaccard double",
    )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    min_shared = settings.min_shared_tokens
    for tile in iter_key_groups(batches, *TILE_KEY):
        is_candidate = (
            _count_matching_bytes(
                to_bytes_and_offsets(tile["sketch"])[0].reshape(-1, NUM_MINHASHES)
            )
            >= min_shared
        )
        if np.count_nonzero(is_candidate) == len(tile):
            continue
        sizes = tile["size"].to_numpy()
        size_mask = sizes[:, None] / sizes >= settings.threshold
        roots = _find_component_roots(
            is_candidate & size_mask & size_mask.T & _owned_pair_mask(tile)
        )
        if (candidate_indices := np.flatnonzero(roots >= 0)).size:
            yield tile.drop_columns("sketch").take(candidate_indices).append_column(
                "cluster", pa.array(roots[candidate_indices])
            )


def _compare_within_clusters(
    clusters_df: DataFrame, settings: JoinSettings, build_batch, output_schema: str
) -> DataFrame:
    compute_jaccard = partial(_compute_jaccard_matrix, settings=settings)
    partitioned_df = spread(clusters_df, *CLUSTER_KEY).sortWithinPartitions(
        *CLUSTER_KEY, "doc_id"
    )
    return partitioned_df.mapInArrow(
        lambda batches: coalesce_batches(
            build_batch(rows, compute_jaccard(rows))
            for rows in iter_key_groups(batches, *CLUSTER_KEY)
        ),
        output_schema,
    )


def _compute_jaccard_matrix(
    cluster: pa.RecordBatch, settings: JoinSettings
) -> np.ndarray:
    """Compute exact Jaccard similarities, with 0 for pairs below the threshold or not owned by the cluster."""
    sets = [
        shingles
        for chunk in iter_slices(cluster["text"])
        for shingles in shingle_sets(chunk, settings.width)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = pairwise_intersection_sizes(np.concatenate(sets), sizes)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    jaccard[(jaccard < settings.threshold) | ~_owned_pair_mask(cluster)] = 0
    return jaccard


def _build_totals_batch(cluster: pa.RecordBatch, jaccard: np.ndarray) -> pa.RecordBatch:
    doc_ids = cluster["doc_id"].to_numpy()
    adjacency = jaccard > 0
    roots = _find_component_roots(adjacency)
    totals = pa.record_batch(
        {
            "doc_id": doc_ids,
            "linked": adjacency @ cluster["copies"].to_numpy(),
            "root": doc_ids[roots],
        }
    )
    return totals.filter(roots >= 0)


def _build_pairs_batch(cluster: pa.RecordBatch, jaccard: np.ndarray) -> pa.RecordBatch:
    doc_ids, (left, right) = cluster["doc_id"].to_numpy(), np.nonzero(np.triu(jaccard))
    return pa.record_batch(
        {
            "left_id": doc_ids[left],
            "right_id": doc_ids[right],
            "jaccard": jaccard[left, right],
        }
    )


def _count_matching_bytes(sketches: np.ndarray) -> np.ndarray:
    if len(sketches) <= 64:
        return (sketches[:, None] == sketches).sum(axis=2)
    match_counts = np.zeros((len(sketches), len(sketches)), np.uint8)
    for column in np.ascontiguousarray(sketches.T):
        match_counts += (column[:, None] == column).view(np.uint8)
    return match_counts


def _owned_pair_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs that are assigned to this tile and share no earlier leaf."""
    side = batch["side"].to_numpy()
    earlier_leaves = batch["earlier"]
    is_owned = (side[:, None] == -side) & (
        pairwise_intersection_sizes(
            earlier_leaves.flatten().to_numpy(), np.diff(earlier_leaves.offsets)
        )
        == 0
    )
    np.fill_diagonal(is_owned, False)
    return is_owned


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the lowest index in its connected component, or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
