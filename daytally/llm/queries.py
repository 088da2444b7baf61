"""Full-table queries for the corpus operators. Each takes a SparkSession and a directory of ``NAME.parquet`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from daytally.llm import (
    extraction,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    signals,
    token_files,
    toxicity,
    urls,
)
from daytally.llm.pieces import PieceCodec
from daytally.llm.sampling import assign_fold
from daytally.sources.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
END_ID = 1
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document languages with compression dictionaries. A quarter is ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(4) == 2
    )
    dictionaries = language.fit_dictionaries(docs.filter("NOT held_out"))
    return language.identify(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, with cutoffs calibrated per language on the labels."""
    signals_df = materialize_signals(read_table(spark, data_dir, "documents"))
    flagged = quality.apply_quality_rules(
        signals_df, quality.calibrate(signals_df, read_table(spark, data_dir, "labels"))
    )
    return flagged.select(
        "doc_id", *signals.SIGNALS[:5], "base_failed", "kept", "failed_rules"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return near_duplicates.find_duplicate_classes(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows", "copy_of")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_check(read_table(spark, data_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, falling back to a boosted tree model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, urls.fit_url_model(urls.generate_seed_labels(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``out_dir`` or a scratch directory, then read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    out_dir = out_dir or create_scratch_folder(spark, "token-files")
    token_files.write_token_files(
        docs, out_dir, tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_ID
    )
    return token_files.read_token_files(spark, out_dir, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract(pages, extraction.fit_extractor(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest cosine neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    weighted_docs = materialize_weights(read_table(spark, data_dir, "documents"))
    mixed = mixing.apply_mix(weighted_docs, plan_standard_mix(weighted_docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability after deobfuscation. A fifth is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    )
    return toxicity.score(docs, model).select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def materialize_signals(docs: DataFrame) -> DataFrame:
    """Materialize the quality signals without the text, so that they are computed only once."""
    return materialize(
        signals.measure(docs).select("doc_id", "lang", *signals.SIGNALS), "signals"
    )


def materialize_weights(docs: DataFrame) -> DataFrame:
    """Materialize document sizes and weights without the text, so that they are computed only once."""
    return materialize(
        mixing.with_size_and_weight(docs).select("doc_id", "source", "size", "weight"),
        "weights",
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix plan for weighted documents, assigning ``SOURCE_WEIGHTS`` to the ordered sources round-robin."""
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(
        docs,
        mixing.allocate_budget(
            mixing.compute_source_stats(docs), weight, MIX_BUDGET, MAX_EPOCHS
        ),
    )


def encode_and_check(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every row and return ``(doc_id, n_tokens, round_trip, ids)``."""
    codec = PieceCodec(
        docs.sparkSession, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return codec.encode(docs).select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "round_trip", "ids"
    )
