"""Test that the max-plus scan matches SentencePiece token IDs for any chunk size, and that they round-trip."""

import struct
from collections import Counter
from functools import reduce
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import queries
from daytally.llm.piece_lattice import PieceModel, boundary_states, max_plus
from daytally.llm.pieces import PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "   ",
    "=",
    "====",
    "\n",
    "é",
    "漢",
    "\U0001f3ca",
    "0",
    "▁",
    "\r",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(
    max_size=40
)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(Path(model_file).read_bytes())


def encode_in_chunks(model, text, chunk_chars):
    chunks = model.cut(text, chunk_chars)
    states = boundary_states(
        [np.array(model.transfer_matrix(chunk)) for chunk in chunks]
    )
    return np.concatenate(model.backtrace(chunks, states[:-1], states[1:])).tolist()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=TEXTS, chunk_chars=st.integers(1, 40))
def test_encoding_matches_sentencepiece_for_any_chunk_size(model, text, chunk_chars):
    assert encode_in_chunks(model, text, chunk_chars) == model.processor.encode(text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab"])
def test_state_propagates_across_chunks_with_ambiguous_token_boundaries(model, unit):
    for prefix in ("", "x", "xy"):
        assert encode_in_chunks(
            model, prefix + unit * 301, 23
        ) == model.processor.encode(prefix + unit * 301)


def test_encodes_long_run_of_spaces_with_standard_chunk_size(model):
    assert encode_in_chunks(model, " " * 300_000, 16_384) == model.processor.encode(
        " " * 300_000
    )


def test_unigram_encoding_finds_highest_scoring_path():
    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    # Build a synthetic model with an unknown token, byte tokens, a few scored pieces and byte fallback enabled.
    rng = Random(0)
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "bab", "▁a", "b▁", "abba"]
    entries = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [serialize_piece(piece, -1 - rng.random(), 1) for piece in pieces]
    unigram = PieceModel(b"".join(entries) + b"\x12\x03\x98\x02\x01")
    get_score = unigram.processor.get_score
    for _ in range(50):
        text = "".join(rng.choices("aaabbb é", k=40))
        actual_ids = encode_in_chunks(unigram, text, 7)
        expected_ids = unigram.processor.encode(text)
        assert sum(map(get_score, actual_ids)) == pytest.approx(
            sum(map(get_score, expected_ids))
        )
        assert unigram.processor.decode(actual_ids) == unigram.processor.decode(
            expected_ids
        )


def test_tree_reduction_path_score_matches_sequential_max_plus_product():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 5, 4, 3, 2, 1]
    matrices = [
        rng.integers(-9, 9, shape).astype(float) for shape in zip(sizes, sizes[1:])
    ]
    states = boundary_states(matrices)
    assert (
        sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))
        == reduce(max_plus, matrices).item()
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=6))
def test_decoding_matches_sentencepiece(model, ids):
    assert model.decode(pa.array([ids, None], pa.list_(pa.int32()))) == [
        model.processor.decode(ids) if ids else "",
        "",
    ]


def test_codec_round_trips_all_rows_including_chunked_documents(
    spark, model, model_file
):
    long_text = prose(1, 3_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (50, long_text[::-1]),
        (None, long_text),
        (None, "short"),
    ]
    codec = PieceCodec(spark, model_file)
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, rows), "ids", "chunk", "doc"),
        chunk_chars=500,
    )
    results = encoded_df.select(
        "doc_id", codec.decode("ids").alias("text"), "ids", "round_trip"
    ).collect()
    assert Counter(row[:2] for row in results) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        row.round_trip and row.ids == model.processor.encode(row.text)
        for row in results
    )
    assert codec.encode(documents(spark, [])).isEmpty()


def test_literal_whitespace_marker_is_flagged_as_failed_round_trip(spark, model_file):
    encoded_df = PieceCodec(spark, model_file).encode(
        documents(spark, [(1, "a▁b"), (2, "a▁b" * 9)]), chunk_chars=5
    )
    assert [row.round_trip for row in encoded_df.collect()] == [False, False]


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, small_dir, model):
    result_df = queries.document_pieces(spark, small_dir).join(
        queries.read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert [
        row.round_trip and row.ids == model.processor.encode(row.text)
        for row in result_df.collect()
    ] == [True] * 200
