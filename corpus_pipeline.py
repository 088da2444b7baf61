"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Its result is
materialized as Parquet on shared storage, so losing an executor only reruns a task of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from daytally.llm import language, mixing, near_duplicates, quality, queries, signals
from daytally.operators.skew import broadcast_if_small
from daytally.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and their language's calibrated thresholds. Drops null and empty text."""
    labels = queries.read_table(spark, sf_dir, "labels")
    labelled_docs = docs.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    thresholds = quality.calibrate(queries.materialize_signals(labelled_docs), labels)
    return (
        quality.apply_quality_rules(signals.measure(docs), thresholds)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages, regardless of their ``lang`` value.

    Documents with no letters are dropped. If no document has a language label, all documents are kept.
    """
    dictionaries = language.fit_dictionaries(docs)
    accepted_docs = (
        language.identify(docs, dictionaries).filter("NOT rejected")
        if dictionaries
        else docs
    )
    return accepted_docs.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return near_duplicates.deduplicate_by_class(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero, one or two times."""
    mix_plan = queries.plan_standard_mix(queries.materialize_weights(docs))
    return mixing.repeat_rows(
        mixing.apply_mix(mixing.with_size_and_weight(docs), mix_plan)
    ).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check that they decode back to the original text."""
    return queries.encode_and_check(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return ``(doc_id, n_tokens, round_trip, ids)`` per mixed row."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
