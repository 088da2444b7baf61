"""Test that token files store exact token IDs in document order, in fewer bytes than fixed-width encoding."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm import queries, varbyte
from daytally.llm.token_files import read_token_files, write_token_files
from daytally.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

FRAGMENTS = [
    *"aZéÄßΣςяİ'st.!,<|> \n\x85\u00a0\u0301_07漢",
    "'re",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoders(word_file):
    return Encoder(Path(word_file).read_text(encoding="utf-8")), Tokenizer.from_file(
        word_file
    )


def test_varbyte_produces_expected_control_and_data_bytes():
    encoded = varbyte.encode(
        np.array([1, 0x0100, 0x010000, 0xFFFFFFFF, 0xFFFF, 7]), np.array([5, 0, 1])
    )
    assert encoded.control.tolist() == [0b11_10_01_00, 0b01, 0b00]
    assert bytes(encoded.data).hex(" ") == "01 00 01 00 00 01 ff ff ff ff ff ff 07"
    assert (encoded.control_offsets.tolist(), encoded.data_offsets.tolist()) == (
        [0, 2, 2, 3],
        [0, 12, 12, 13],
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300))))
def test_varbyte_round_trips_arbitrary_sequences(sequences):
    values = [value for sequence in sequences for value in sequence]
    counts = np.array([*map(len, sequences)], int)
    encoded = varbyte.encode(np.array(values, np.uint32), counts)
    assert varbyte.decode(encoded.control, encoded.data, counts).tolist() == values


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, reference_tokenizer = encoders
    ids = np.frombuffer(
        encoder.encode(pa.array([text]), end_id=1)[0].as_py(), encoder.id_type
    )
    assert ids.tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_store_all_rows_in_doc_id_order(
    spark, tokenizer_dir, tmp_path, name
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [(2**56 * (n + 1) + 1, prose(n, 40 * n)) for n in range(40)]
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]), "ids", "shard")
    manifest = write_token_files(
        docs_df, output_dir, f"{tokenizer_dir}/{name}", end_id=1, shard_tokens=10_000
    ).collect()

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert [
        tuple(row)
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected

    assert len(manifest) == len(list(Path(output_dir).glob("*.tok"))) > 3
    assert sum(shard.n_bytes for shard in manifest) < 1.5 * offset
    ids_by_rank = np.fromfile(f"{output_dir}/ids_by_rank.u32", "<u4")
    counts = np.bincount(
        [token for row in expected for token in row[-1]], minlength=len(ids_by_rank)
    )
    assert (np.diff(counts[ids_by_rank]) <= 0).all()


def test_empty_corpus_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, word_file, tmp_path
):
    assert write_token_files(
        documents(spark, []), str(tmp_path), word_file, end_id=1
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), word_file, end_id=1)


def test_sample_corpus_round_trips_with_matching_checksums(spark, small_dir, encoders):
    result_df = queries.stored_tokens(spark, small_dir).join(
        queries.read_table(spark, small_dir, "documents"), "doc_id"
    )
    offset = 0
    for row in result_df.orderBy("doc_id").collect():
        ids = np.array(
            [*encoders[1].encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)
    assert offset > 100_000
