"""Self-join documents on the Jaccard similarity of their word shingles, using the Chosen Path algorithm.

Documents ``(doc_id, text)`` with the same shingle set are exact duplicates, and only the one with the smallest id is
included in the search. Every reported link is verified exactly. All functions here handle edge cases the same way:

- Null texts and texts without words have no links. A text shorter than the shingle width forms a single shingle.
- Rows with the same id count as one document; if their texts differ, the text with the smallest hash is used.
- Rows with a null id are excluded from matching.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from daytally.llm import shingles, tiles
from daytally.llm.batches import map_texts, sanitize_text
from daytally.llm.chosen_path import JoinSettings, leaf_buckets
from daytally.llm.components import connected_components
from daytally.llm.joins import join_lookup, with_group_aggregates
from daytally.operators.skew import broadcast_if_small
from daytally.sources.scratch import materialize


class _SearchResult(NamedTuple):
    documents: DataFrame
    clusters: DataFrame


def find_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each document to a near-duplicate class, returning one row per document.

    - ``class_id``: the smallest id in the document's connected component.
    - ``n_links``: the number of other documents at or above the similarity threshold, including exact duplicates.
    - ``copy_of``: the smallest id with the same shingle set.
    - ``n_rows``: the number of input rows with this id.
    """
    documents, clusters = _find_candidates(docs, settings)
    links = materialize(tiles.link_totals(clusters, settings), "links")
    components = connected_components(
        links.filter("root < doc_id").withColumnRenamed("doc_id", "node")
    )
    link_counts = links.groupBy(col("doc_id").alias("node")).agg(
        F.sum("linked").alias("linked")
    )
    classes = materialize(
        link_counts.join(components, "node", "left").withColumnRenamed(
            "node", "copy_of"
        ),
        "classes",
    )
    return join_lookup(documents, classes, "copy_of", "doc_id").selectExpr(
        "doc_id",
        "coalesce(root, copy_of) AS class_id",
        "copies - 1 + coalesce(linked, 0) AS n_links",
        "copy_of",
        "n_rows",
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the distinct similar pairs ``(left_id, right_id, jaccard)``, with the smaller id on the left.

    Exact duplicates aren't expanded: each is paired only with the smallest id in its group, at similarity 1.
    """
    documents, clusters = _find_candidates(docs, settings)
    return tiles.link_pairs(clusters, settings).union(
        documents.filter("copy_of < doc_id").selectExpr("copy_of", "doc_id", "1D")
    )


def deduplicate_by_class(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row for the smallest id in each class, plus all rows with a null id. All columns are preserved."""
    classes = find_duplicate_classes(docs, settings)
    duplicates = materialize(
        classes.filter("class_id < doc_id OR n_rows > 1").select("doc_id", "class_id"),
        "duplicates",
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("class_id = doc_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        canonical_row = min_by(struct("*"), xxhash64(sanitize_text())).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _find_candidates(docs: DataFrame, settings: JoinSettings) -> _SearchResult:
    """Return all documents with their exact-duplicate groups, and the candidate clusters joined to their texts."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    documents = _with_exact_duplicates(_compute_signatures(texts, settings.width))
    unique_docs = documents.filter("doc_id = copy_of AND size > 0")
    clusters = materialize(
        tiles.find_candidate_clusters(
            leaf_buckets(unique_docs, settings), unique_docs, settings
        ),
        "clusters",
    )
    candidate_texts = texts.join(
        broadcast_if_small(clusters.select("doc_id")), "doc_id", "left_semi"
    )
    candidate_texts = candidate_texts.groupBy("doc_id").agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    clusters_with_texts = clusters.join(candidate_texts.hint("merge"), "doc_id")
    return _SearchResult(
        documents.select("doc_id", "n_rows", "copy_of", "copies"), clusters_with_texts
    )


def _compute_signatures(texts: DataFrame, width: int) -> DataFrame:
    signature = map_texts(
        partial(shingles.signatures, width=width), shingles.SIGNATURE_SCHEMA
    )
    rows = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), signature.alias("signature")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        count("*").alias("n_rows"), min_by("signature", "text_hash").alias("first")
    )
    return materialize(deduplicated.select("doc_id", "n_rows", "first.*"), "signatures")


def _with_exact_duplicates(signatures: DataFrame) -> DataFrame:
    fingerprints = signatures.filter("size > 0").select("doc_id", "fingerprint")
    aggs = F.min("doc_id").alias("copy_of"), count("*").alias("copies")
    duplicates = with_group_aggregates(
        fingerprints, "fingerprint", "doc_id", *aggs, having="copies > 1"
    ).drop("fingerprint")
    joined = signatures.join(
        broadcast_if_small(materialize(duplicates, "copies")), "doc_id", "left"
    )
    return joined.withColumns(
        {"copy_of": coalesce("copy_of", "doc_id"), "copies": coalesce("copies", lit(1))}
    )
