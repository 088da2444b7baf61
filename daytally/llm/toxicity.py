"""Toxicity scoring for deobfuscated text.

A single insult makes a long text toxic, so the classifier is a noisy-OR model. Each cue (a word or word prefix)
has one probability of triggering the label when present and an additional one when dense. A word with benign uses
therefore only contributes when it is frequent in the text.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    split,
    substring,
    when,
    xxhash64,
)

from daytally.llm.batches import map_texts
from daytally.llm.deobfuscation import fit_character_model, deobfuscate
from daytally.llm.noisy_or import Examples, select_features, fit_strengths
from daytally.llm.sampling import bounded_sample_per_class, class_sizes
from daytally.operators.skew import spread
from daytally.sources.scratch import materialize

# Lengths of the word prefixes considered as cues.
STEM_LENGTHS = range(4, 9)
# A candidate cue must occur in at least two toxic texts and reach this estimated precision.
MIN_PRECISION = 0.3
# A cue is dense in a text if it occurs at least once per this many words.
DENSE_WORDS = 125


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, each cue's (present, dense) probabilities, and the leak probability when no cue matches.

    Every cue starts with a space. Whole-word cues also end with one.
    """

    character_costs: np.ndarray
    cues: dict[str, tuple[float, float]]
    leak: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_documents: int = 3_000,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on those with ``toxic`` 0 or 1 in ``labels_df``.

    The classifier trains on the full deobfuscated text of at most ``sample_documents`` per label, deduplicated, and
    considers at most ``max_cues`` cues. A document with both labels is toxic. Without labels all scores are near 0.
    """
    character_costs = fit_character_model(docs_df)
    valid_labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    valid_labels_df = materialize(
        valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = class_sizes(valid_labels_df, "toxic")
    sampled_labels_df = broadcast(
        bounded_sample_per_class(
            valid_labels_df, "doc_id", sample_documents, "toxic", class_counts
        )
    )
    texts_df = spread(
        docs_df.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("text", "toxic"),
        "text",
    ).distinct()
    sample_df = materialize(
        with_deobfuscated_text(texts_df, character_costs).select("toxic", "restored"),
        "toxicity-sample",
    )

    # Inverse sampling rates. Their ratio is the weight of a sampled clean text relative to a sampled toxic one.
    clean_scale, toxic_scale = (
        max(class_counts.get(label, 0) / sample_documents, 1) for label in (0, 1)
    )
    candidates = _select_candidate_cues(sample_df, clean_scale / toxic_scale, max_cues)
    features = map_texts(
        lambda chunk: _find_cues(chunk, candidates), "array<int>", "restored"
    )
    training_data = sample_df.select("toxic", features.alias("cues")).toArrow()
    return ToxicityModel(
        character_costs,
        *_fit_cues(training_data, candidates, clean_scale / toxic_scale),
    )


def with_deobfuscated_text(
    docs_df: DataFrame, character_costs: np.ndarray
) -> DataFrame:
    """Add ``restored``, the most likely deobfuscation of the full ``text``, or an empty string if it is null."""
    broadcast_costs = docs_df.sparkSession.sparkContext.broadcast(character_costs)
    return docs_df.withColumn(
        "restored",
        map_texts(lambda texts: deobfuscate(texts, broadcast_costs.value), "string"),
    )


def score(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if it is at least 0.5.

    Texts with no cues, including null and empty ones, get the model's ``leak``. Requires no shuffle.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        fitted_model = broadcast_model.value
        features = _find_cues(
            deobfuscate(texts, fitted_model.character_costs), list(fitted_model.cues)
        )
        return pa.array(
            Examples.of(features).chances(
                np.ravel(list(fitted_model.cues.values())), fitted_model.leak
            )
        )

    scored_df = docs_df.withColumn("score", map_texts(predict_proba, "double"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _select_candidate_cues(
    sample_df: DataFrame, clean_weight: float, max_cues: int
) -> list[str]:
    texts_df = sample_df.withColumn("text", xxhash64("restored"))
    words_df = texts_df.withColumn(
        "word", explode(array_distinct(split("restored", " ")))
    )
    stems = [
        when(F.length("word") >= length, substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    cues_df = words_df.filter("word != ''").select(
        "toxic", "text", explode(array(concat("word", lit(" ")), *stems)).alias("cue")
    )
    counts_df = (
        cues_df.filter("cue IS NOT NULL")
        .groupBy("cue")
        .agg(
            F.sum("toxic").alias("toxic"),
            (F.sum(1 - col("toxic")) * clean_weight).alias("clean"),
            expr(
                "min(text) FILTER (WHERE toxic = 1) < max(text) FILTER (WHERE toxic = 1)"
            ).alias("recurs"),
        )
    )
    candidates_df = counts_df.filter(
        f"recurs AND toxic >= {MIN_PRECISION} * (toxic + clean)"
    )
    top_cues = (
        candidates_df.orderBy(expr("-toxic * toxic / (toxic + clean + 1)"), "cue")
        .select("cue")
        .take(max_cues)
    )
    # Feature selection picks the first cue on a tie, so sort longest first to prefer whole words over their prefixes.
    return sorted((f" {cue}" for (cue,) in top_cues), key=len, reverse=True)


def _find_cues(texts: pa.Array, cues: list[str]) -> pa.ListArray:
    """Return feature ids per deobfuscated text: ``2 * n`` if cue ``n`` is present, plus ``2 * n + 1`` if it is dense."""
    automaton = ahocorasick.Automaton()
    for cue_id, cue in enumerate(cues):
        automaton.add_word(cue, cue_id)
    automaton.make_automaton()

    def extract_features(text: str) -> list[int]:
        cue_counts = Counter(cue_id for _, cue_id in automaton.iter(f" {text}"))
        num_words = text.count(" ")
        density_features = [
            2 * cue_id + 1
            for cue_id, count in cue_counts.items()
            if count * DENSE_WORDS >= num_words
        ]
        return [2 * cue_id for cue_id in cue_counts] + density_features

    return pa.array(
        [extract_features(text) if cues else [] for text in texts.to_pylist()],
        pa.list_(pa.int32()),
    )


def _fit_cues(
    training_data: pa.Table, candidates: list[str], clean_weight: float
) -> tuple[dict, float]:
    examples = Examples.of(training_data["cues"].combine_chunks())
    is_toxic = training_data["toxic"].to_numpy() == 1
    weights = np.where(is_toxic, 1.0, clean_weight)
    is_selected = (
        select_features(examples, is_toxic, weights, 2 * len(candidates))
        .reshape(-1, 2)
        .any(axis=1)
    )
    strengths, leak = fit_strengths(examples, is_toxic, weights, is_selected.repeat(2))
    return (
        dict(
            compress(
                zip(candidates, map(tuple, strengths.reshape(-1, 2).tolist())),
                is_selected,
            )
        ),
        leak,
    )
