"""Recursive bucketing for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples about ``1 / threshold`` MinHash positions and, for each
position, assigns its members to child buckets by their token at that position. A pair at the threshold therefore
shares one child on average, while less similar pairs are quickly separated. A bucket becomes a leaf, to be compared
by brute force, once it is small or its members are too similar for splitting to help.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit

from daytally.llm import binomial
from daytally.llm.joins import with_group_aggregates
from daytally.llm.shingles import NUM_MINHASHES
from daytally.sources.scratch import materialize

# Tree depth assumed when choosing the initial number of runs. Deeper trees require additional runs.
EXPECTED_DEPTH = 10
# Every bucket at this depth becomes a leaf, regardless of size.
MAX_DEPTH = 22
# Levels that oversized buckets descend per shuffle after the first level, where most sets drop out as singletons.
LEVELS_PER_PASS = 3
# A bucket becomes a leaf if its mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.8

# Sketch bits match either by chance or through a shared token, so their bias estimates the mean pairwise similarity.
_MEAN_SIMILARITY_SQL = f"({' + '.join(f'pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)' for bit in range(32))}) / 32"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    ``recall`` is the minimum probability of finding a worst-case pair: one that is exactly at the threshold and reaches
    the deepest bucket in every run. Buckets with more than ``bucket_rows`` sets are split if that helps. A task holds
    two blocks of a leaf at a time, each limited to about ``block_rows`` sets or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.995
    bucket_rows: int = 512
    block_rows: int = 768
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1 and self.width >= 1):
            raise ValueError(
                "Choose a threshold from 0.3 to 1, a recall between 0 and 1 and a width of 1 or more."
            )

    @property
    def min_shared_tokens(self) -> int:
        """The minimum number of shared tokens for a pair to be compared. Uses 0.1% of the false-negative budget."""
        cdf = np.cumsum(
            binomial.probabilities(NUM_MINHASHES, self.threshold, NUM_MINHASHES)
        )
        return int(np.searchsorted(cdf, (1 - self.recall) / 1000))

    def recall_of(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold shares a leaf in any run, given each run's depth."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_probs = [np.ones(NUM_MINHASHES + 1)]
        for _ in range(max(depths, default=0)):
            miss_prob = 1 - match_rate * survival_probs[-1]
            survival_probs.append(
                1
                - miss_prob**branches
                * (1 - extra_branch_prob + extra_branch_prob * miss_prob)
            )
        hit_prob = 1 - np.prod([1 - survival_probs[depth] for depth in depths], axis=0)
        return float(
            (
                binomial.probabilities(NUM_MINHASHES, self.threshold, NUM_MINHASHES)
                * hit_prob
            )[self.min_shared_tokens :].sum()
        )


def leaf_buckets(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one ``(doc_id, path, members, shingles)`` row for each set in each leaf bucket with multiple members.

    Runs are processed in parallel, and more are added until the observed depths achieve the target recall.
    """
    depths, leaf_dfs = [], []
    while settings.recall_of(depths) < settings.recall:
        num_runs = 1
        while (
            settings.recall_of(
                depths + [max(depths, default=EXPECTED_DEPTH)] * num_runs
            )
            < settings.recall
        ):
            num_runs += 1
        new_leaf_dfs, depth = _grow_trees(
            sets_df, range(len(depths), len(depths) + num_runs), settings
        )
        depths += [depth] * num_runs
        leaf_dfs += new_leaf_dfs
    return reduce(DataFrame.union, leaf_dfs).select(
        "doc_id", "path", "members", "shingles"
    )


def _grow_trees(
    sets_df: DataFrame, run_ids: range, settings: JoinSettings
) -> tuple[list[DataFrame], int]:
    roots_sql = f"sequence({run_ids[0]}L, {run_ids[-1]}L) AS paths"
    active_df = sets_df.selectExpr("doc_id", "size", "bits", "tokens", roots_sql)
    leaf_dfs = []
    depth = 0
    while True:
        levels = LEVELS_PER_PASS if depth else 1
        depth += levels
        bucketed_df = materialize(
            _place(_descend(active_df, levels, settings.threshold), depth, settings),
            "buckets",
        )
        leaf_dfs.append(bucketed_df.filter("is_leaf"))
        oversized_df = bucketed_df.filter("NOT is_leaf")
        if oversized_df.isEmpty():
            return leaf_dfs, depth
        paths_df = oversized_df.groupBy("doc_id").agg(
            collect_list("path").alias("paths")
        )
        active_df = materialize(
            active_df.drop("paths").join(paths_df, "doc_id"), "crowded"
        )


def _descend(active_df: DataFrame, levels: int, threshold: float) -> DataFrame:
    """Explode each set into its buckets ``levels`` deeper. Sampled positions depend only on the bucket's path hash."""
    branches_sql = f"int({1 / threshold!r}D + pmod(xxhash64(path), 65536) / 65536D)"
    child_sql = f"xxhash64(path, branch, tokens[int(pmod(xxhash64(path, branch), {NUM_MINHASHES}))])"
    paths_sql = "paths"
    for _ in range(levels):
        paths_sql = f"flatten(transform({paths_sql}, path -> transform(sequence(1, {branches_sql}), branch -> {child_sql})))"
    return active_df.withColumn("paths", expr(paths_sql)).select(
        "doc_id", "size", "bits", explode("paths").alias("path")
    )


def _place(members: DataFrame, depth: int, settings: JoinSettings) -> DataFrame:
    # Nearly all first-level buckets are singletons, so estimating their similarity isn't worth the shuffle cost.
    similarity = expr(_MEAN_SIMILARITY_SQL if depth > 1 else "0D").alias("similarity")
    aggregates = (
        count("*").alias("members"),
        F.sum("size").alias("shingles"),
        similarity,
    )
    is_small = col("members") <= settings.bucket_rows
    is_dense = col("similarity") >= DENSE_SHARE * settings.threshold
    return with_group_aggregates(
        members, "path", "doc_id", *aggregates, having="members > 1"
    ).select(
        "doc_id",
        "path",
        "members",
        "shingles",
        (is_small | is_dense | lit(depth >= MAX_DEPTH)).alias("is_leaf"),
    )
