"""Compression-based language identification: a text compresses best with its own language's Zstandard dictionary."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from daytally.llm.batches import (
    map_texts,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from daytally.llm.sampling import bounded_sample_per_class, class_sizes
from daytally.llm.words import WHITESPACE

UNDETERMINED = "und"

_TO_SPACES = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_NOT_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and code not in WHITESPACE
)
# Compress in independent frames; otherwise a long text would match against itself instead of the dictionary.
_FRAME_BYTES = 1024
# Zstandard skips matching in the last bytes of its input and stores short inputs uncompressed. Padding avoids both.
_PADDING = b" " + bytes(24)


def fit_dictionaries(
    examples: DataFrame,
    sample_documents: int = 500,
    passage_chars: int = 3_000,
    dictionary_bytes: int = 2**16,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per non-null ``lang`` in ``examples (doc_id, text, lang)``, most frequent first.

    Training uses a bounded sample: up to ``passage_chars`` from the middle of at most ``sample_documents`` texts per
    language. Each dictionary holds the words with the highest document frequency. Languages whose sample contains no
    letters are skipped.
    """
    text = sanitize_text()
    passage_start = greatest(lit(1), ((length(text) - passage_chars) / 2).cast("int"))
    passages = examples.select(
        "doc_id", "lang", substring(text, passage_start, passage_chars).alias("text")
    )
    lang_counts = class_sizes(examples, "lang")
    sample = bounded_sample_per_class(
        passages, "doc_id", sample_documents, "lang", lang_counts
    )
    sample = sample.filter(col("text").rlike(r"\p{L}")).toArrow()
    doc_freqs: dict[str, Counter] = defaultdict(Counter)
    for lang, passage in set(
        zip(sample["lang"].to_pylist(), _normalize_texts(sample["text"]))
    ):
        doc_freqs[lang].update(set(passage.split()))
    # Put the most frequent words last, where back-references to them are cheapest to encode.
    return {
        lang: b" ".join(
            sorted(freqs, key=lambda word: (freqs[word], -len(word), word))
        )[-dictionary_bytes:]
        + b" "
        for lang, freqs in sorted(
            doc_freqs.items(), key=lambda item: (-lang_counts[item[0]], item[0])
        )
    }


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, using only each row's full ``text``. Requires no shuffle.

    ``lang_pred`` is the language that compresses the text best; ties go to the first in ``dictionaries``. ``score`` is
    its margin: the fraction of bytes saved over the runner-up, or over using no dictionary if that compresses better.
    A text is ``rejected`` if its margin is below ``min_margin``, as with mixed or unknown languages and ties. Null
    texts, texts without letters, and all texts if ``dictionaries`` is empty get ``und`` with score 0 and are rejected.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(texts: pa.Array) -> pa.Array:
        languages = list(dictionaries_bc.value)
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                _compressed_sizes(normalized, dictionaries_bc.value.get(lang))
                for lang in [*languages, None]
            ]
        )
        best_idx = sizes[: max(len(languages), 1)].argmin(axis=0)
        is_best = np.arange(len(sizes))[:, None] == best_idx
        margin = 1 - sizes[best_idx, np.arange(len(texts))] / np.where(
            is_best, np.inf, sizes
        ).min(axis=0)
        is_identifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            languages
        )
        score = np.where(is_identifiable, margin.clip(0), 0.0)
        return struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(
                np.where(is_identifiable, best_idx, len(languages))
            ),
            score=score,
            rejected=~is_identifiable | (score < min_margin),
        )

    return with_struct_fields(
        docs, map_texts(classify, "lang_pred string, score double, rejected boolean")
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip ASCII digits and punctuation, which carry little language signal."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary())
    return [text.translate(_TO_SPACES, _NOT_LETTERS) for text in lowered.to_pylist()]


def _compressed_sizes(
    texts: list[bytes], dictionary_content: bytes | None
) -> list[int]:
    # A four-byte minimum match captures syllables and short words, which the standard compression levels miss.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=3,
        window_log=18,
        hash_log=16,
        chain_log=16,
    )
    dictionary = None
    if dictionary_content:
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[start : start + _FRAME_BYTES]))
            for start in range(0, len(text), _FRAME_BYTES)
        )
        for text in (b" " + text + _PADDING for text in texts)
    ]
