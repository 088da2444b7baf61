"""Tests for language identification, covering held-out accuracy and ambiguous text."""

import zlib

import pytest

from daytally.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(n, prose(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)]
    rows += [
        (100, prose(0, 80), None),
        (101, None, "mute"),
        (102, "123", "mute"),
        (None, prose(1, 9), "north"),
    ]
    return language.fit_dictionaries(
        documents(spark, rows + rows[:5]), sample_documents=20, dictionary_bytes=4_000
    )


def test_dictionaries_skip_languages_without_letters_and_respect_size_limit(
    dictionaries,
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert max(map(len, dictionaries.values())) <= 4_001


def test_identifies_unseen_texts_regardless_of_label_case_or_length(
    spark, dictionaries
):
    expected_langs = [*SYLLABLES] * 10
    rows = [
        (n, prose(500 + n, 6 + n**3, lang).upper(), "wrong")
        for n, lang in enumerate(expected_langs)
    ]
    predictions = by_id(
        language.identify(
            with_conflicting_columns(documents(spark, rows), "score", "lang_pred"),
            dictionaries,
        )
    )
    assert [(predictions[n].lang_pred, predictions[n].rejected) for n in range(30)] == [
        (lang, False) for lang in expected_langs
    ]


def test_prediction_reflects_full_text_not_just_prefix(spark, dictionaries):
    text = f"{prose(1, 5_000, 'south')} {prose(2, 50_000, 'north')}"
    assert (
        language.identify(documents(spark, [(1, text)]), dictionaries).first().lang_pred
        == "north"
    )


def test_mixed_and_unknown_languages_are_rejected_but_still_labeled(
    spark, dictionaries
):
    rows = [
        (1, f"{prose(1, 300, 'south')} {prose(2, 300, 'north')}"),
        (2, "漢字かな"),
        (3, prose(3, 300)),
    ]
    predictions = by_id(
        language.identify(documents(spark, rows), dictionaries, min_margin=0.05)
    )
    assert [predictions[n].rejected for n in (1, 2, 3)] == [True, True, False]
    assert {row.lang_pred for row in predictions.values()} <= SYLLABLES.keys()


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    predictions = language.identify(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), dictionaries
    ).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_handles_empty_inputs_and_single_language(spark, dictionaries):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, prose(1, 50))])
    assert language.identify(empty_df, dictionaries).isEmpty()
    assert (
        language.identify(docs_df, language.fit_dictionaries(empty_df))
        .first()
        .lang_pred
        == "und"
    )
    assert (
        not language.identify(docs_df, {"north": dictionaries["north"]})
        .first()
        .rejected
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = by_id(
        queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id].lang for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert sum(row.rejected for row in predictions) < 0.01 * len(labels)
