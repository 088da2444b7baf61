"""Test quality signals against a Python reference, and threshold risk bounds with exact sums and simulation."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from daytally.llm import binomial, quality, queries, signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b",
        "c",
        "a a a a",
        "a\n \na\n \na \r\n",
        prose(1, 400_000),
    ]
    texts += ["".join(Random(n).choices("aé#  \n\t", k=n)) for n in range(200)]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "n_words", "N_DIGITS"
    )
    results = by_id(signals.measure(docs_df).select("doc_id", *signals.SIGNALS[:5]))
    assert [results[n][1:] for n in range(len(texts))] == [
        compute_expected_counts(text or "") for text in texts
    ]


@pytest.mark.parametrize(("rejected", "good"), [(0, 59), (3, 200), (40, 1_000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(rejected, good):
    bound = binomial.upper_bound(rejected, good, 0.05)
    tail = sum(
        math.comb(good, k) * bound**k * (1 - bound) ** (good - k)
        for k in range(rejected + 1)
    )
    assert tail == pytest.approx(0.05, rel=1e-5)
    assert (
        binomial.upper_bound(good, good, 0.05) == binomial.upper_bound(0, 0, 0.05) == 1
    )


def test_certified_step_meets_risk_limit_at_stated_confidence():
    # Each step rejects another 1% of good documents, so steps beyond the fifth exceed the 5% risk limit.
    probabilities = [0] + [0.01] * quality.STEPS + [1 - 0.01 * quality.STEPS]
    rng = np.random.default_rng(0)
    steps = [
        quality.certify_setting(
            rng.multinomial(300, probabilities, size=2), 0.05, 0.1
        ).step
        for _ in range(200)
    ]
    assert np.mean(np.array(steps) > 5) <= 0.1
    assert np.median(steps) >= 2


def make_labelled_corpus(spark, doc_specs):
    """Return signal and label DataFrames with one document per ``(lang, is_good, symbols_per_word)`` tuple."""
    rows = [
        (n, prose(n, 100).replace(" ", "# ", int(100 * symbol_ratio)), lang)
        for n, (lang, _, symbol_ratio) in enumerate(doc_specs)
    ]
    labels_df = spark.createDataFrame(
        [(n, spec[1]) for n, spec in enumerate(doc_specs)], "doc_id bigint, quality int"
    )
    return queries.materialize_signals(documents(spark, rows)), labels_df


def test_calibrates_per_stratum_with_pooled_fallback_for_small_strata(spark):
    # Good documents with a null language have the same symbol ratio as bad documents in the "north" stratum.
    doc_specs = (
        [("north", 1, 0)] * 300
        + [("north", 0, 0.3)] * 400
        + [(None, 1, 0.3)] * 150
        + [(None, 0, 0.99)] * 30
    )
    signals_df, labels_df = make_labelled_corpus(
        spark, [*doc_specs, ("rare", 1, 0), ("rare", 0, 0.99), ("rare", None, 0)]
    )
    thresholds = quality.calibrate(
        with_conflicting_columns(signals_df, "good", "stratum", "quality"),
        labels_df.union(labels_df),
    )

    assert thresholds.by_stratum.keys() == {"north", None}
    assert (
        thresholds.cutoffs("north")["symbols_per_word"]
        < 0.3
        <= thresholds.cutoffs(None)["symbols_per_word"]
    )
    north_setting = thresholds.by_stratum["north"]
    assert north_setting.risk_bound == pytest.approx(
        1 - (0.1 / 3) ** (1 / north_setting.good_documents)
    )
    result_df = quality.apply_quality_rules(
        with_conflicting_columns(signals_df, "kept"), thresholds
    ).join(labels_df, "doc_id")
    assert result_df.filter("kept != (coalesce(quality, 1) = 1)").isEmpty()


@pytest.mark.parametrize("kinds", [[], [("north", 1, 0), ("north", 0, 0.9)] * 10])
def test_falls_back_to_base_rules_with_too_few_labels(spark, kinds):
    thresholds = quality.calibrate(*make_labelled_corpus(spark, kinds))
    words = [f"w{n}###" for n in range(50)]
    texts = [
        None,
        *map(
            " ".join,
            (words[:49], words, words[:25] + ["a"] * 25, words[:24] + ["a"] * 26),
        ),
    ]
    results = by_id(
        quality.apply_quality_rules(
            signals.measure(documents(spark, list(enumerate(texts)))), thresholds
        )
    )
    assert [results[n].kept for n in range(5)] == [False, False, True, True, False]


def test_rejects_low_quality_and_keeps_good_documents_in_sample_corpus(
    spark, medium_dir
):
    result_df = queries.document_quality(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in result_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
