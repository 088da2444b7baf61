"""Test deobfuscation against exhaustive search, and toxicity classification on held-out data.

The insults and their deliberately obfuscated spellings are synthetic test data.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import deobfuscation, queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "i d i o t": "idiot",
    "I.D.I.O.T!": "idiot",
    "iiiidiooooot": "idiot",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "ssttuuppiidd": "stupid",
    "l 0 s 3 r": "loser",
    "lo\u200bser": "loser",
    "s t u p i d l o s e r": "stupid loser",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{prose(n, 30)} {INSULTS[n % 3] * (n % 5 == 0)} {prose(-n - 1000, 30)}")
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 1),
        (500, None),
        (None, 1),
        (9_999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, start=600)]),
        "toxic",
        "restored",
    )
    return toxicity.fit_toxicity(
        docs_df, make_labels_df(spark, labels), sample_documents=200
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    plain_text = prose(1, 200)
    restored = deobfuscation.deobfuscate(
        pa.array([*OBFUSCATED_INSULTS, plain_text.title(), "12 + 7"]),
        model.character_costs,
    )
    assert [text.strip() for text in restored.to_pylist()] == [
        *OBFUSCATED_INSULTS.values(),
        plain_text,
        "",
    ]


@pytest.mark.parametrize("span", ["1d10t", "sk.a1d", "ulll4", "v*k-o", "h3ii"])
def test_decoder_finds_minimum_cost_path(model, span):
    data = np.frombuffer(f"{span} ".encode(), np.uint8)
    candidates, costs = (
        table[data + 256 * deobfuscation._repetition_levels(data)]
        for table in deobfuscation._build_channel_model()
    )

    def score_path(path):
        words = bytes(candidate for candidate, _ in path if candidate).decode().split()
        ngram_counts = deobfuscation.count_ngrams(pa.array([" ".join(words)]))
        return (
            sum(cost for _, cost in path)
            + ngram_counts @ model.character_costs.ravel(),
            words,
        )

    lattice = [
        [option for option in zip(*position) if np.isfinite(option[1])]
        for position in zip(candidates, costs)
    ]
    expected_words = min(map(score_path, product(*lattice)))[1]
    assert (
        deobfuscation.deobfuscate(pa.array([span]), model.character_costs)[0]
        .as_py()
        .split()
        == expected_words
    )


def test_detects_unseen_obfuscations_including_at_end_of_long_text(spark, model):
    long_text = prose(7, 400_000)
    toxic = [
        f"{prose(900 + n, 40)} {obfuscated} {prose(n, 9)}"
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic.append(f"{long_text} 1diot")
    clean = [
        *(prose(900 + n, 40) for n in range(30)),
        long_text,
        *EDGE_CASE_TEXTS,
        "a1" * 50_000,
        "a " * 50_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(toxic + clean))), "score", "predicted"
    )
    results = by_id(toxicity.score(docs_df, model).drop("text"))
    assert [results[n].predicted for n in range(len(results))] == [1] * len(toxic) + [
        0
    ] * len(clean)
    assert all(0 <= row.score <= 1 for row in results.values())


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a b"), (2, None), (2, None)], [(1, 1)])]
)
def test_handles_empty_corpus_or_single_label(spark, rows, labels):
    docs_df = documents(spark, rows)
    scored_df = toxicity.score(
        docs_df, toxicity.fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    scored_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
