"""SentencePiece encoding and decoding, using a max-plus scan to distribute long documents across tasks."""

import operator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from daytally.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    map_column,
    struct_array,
    sanitize_text,
)
from daytally.llm.piece_lattice import Chunk, boundary_states, load_model
from daytally.llm.shipping import ship_library
from daytally.operators.skew import spread

_CHUNK_TYPE = pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})


class PieceCodec:
    """A codec that reads a model file once and broadcasts it. Token ids match those of the SentencePiece library."""

    def __init__(self, spark: SparkSession, model_file: str):
        ship_library()
        self._model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(self, docs: DataFrame, chunk_chars: int = 16_384) -> DataFrame:
        """Return ``(doc_id, ids, round_trip)`` for every row of ``docs``, including duplicates and null document ids.

        A null or empty text has no token ids. ``round_trip`` is true if the ids decode to the original text.

        Documents of at most ``chunk_chars`` are a single chunk with known boundary states and need no shuffle.
        Longer ones are split into chunks whose transfer matrices are computed in parallel. Only these small matrices
        are grouped by document to resolve the boundary states, and each chunk is then backtraced independently.
        """
        broadcast_model = self._model

        def encode_batch(texts: pa.Array) -> pa.Array:
            model = load_model(broadcast_model.value)
            originals = texts.to_pylist()
            ids = model.solve([model.processor.normalize(text) for text in originals])
            return struct_array(
                ids=ids, round_trip=list(map(operator.eq, model.decode(ids), originals))
            )

        texts = docs.select("doc_id", sanitize_text().alias("text"))
        is_long = length("text") > chunk_chars
        short_df = map_column(
            texts.filter(~is_long),
            "text",
            encode_batch,
            "struct<ids array<int>, round_trip boolean>",
        )
        long_df = self._scan(self._chunks(texts.filter(is_long), chunk_chars))
        round_trip = xxhash64(self.decode("ids")) == col("text_hash")
        return short_df.select("doc_id", "text.*").union(
            long_df.select("doc_id", "ids", round_trip)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids. Null or empty arrays give an empty string, and the U+2581 marker becomes a space."""
        broadcast_model = self._model

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            ranges = bounded_ranges(
                4 * id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            )
            decoded = (
                load_model(broadcast_model.value).decode(id_lists[start:stop])
                for start, stop in ranges
            )
            return pa.concat_arrays([pa.array(texts, pa.string()) for texts in decoded])

        return decode(ids)

    def _chunks(self, texts: DataFrame, chunk_chars: int) -> DataFrame:
        broadcast_model = self._model

        def split(batch: pa.Array) -> pa.Array:
            model = load_model(broadcast_model.value)
            return pa.array(
                [model.cut(text, chunk_chars) for text in batch.to_pylist()],
                pa.list_(_CHUNK_TYPE),
            )

        doc = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")
        chunked = map_column(
            texts.select(doc, "text"),
            "text",
            split,
            "array<struct<text string, start int, stop int>>",
        )
        chunks = chunked.select("doc", posexplode("text").alias("place", "chunk"))
        # Deduplicate so that repeated rows are encoded only once.
        return (
            spread(chunks, "doc", "place")
            .groupBy("doc", "place", "chunk")
            .agg(count("*").alias("n_rows"))
        )

    def _scan(self, chunks: DataFrame) -> DataFrame:
        broadcast_model = self._model

        @arrow_udf("array<array<double>>")
        def compute_transfer_matrices(rows: pa.Array) -> pa.Array:
            return pa.array(
                [
                    load_model(broadcast_model.value).transfer_matrix(
                        Chunk(**row.as_py())
                    )
                    for row in rows
                ]
            )

        @arrow_udf("array<int>")
        def resolve_boundary_states(documents: pa.Array) -> pa.Array:
            states = [
                boundary_states([np.array(matrix) for matrix in matrices.as_py()])
                for matrices in documents
            ]
            return pa.array(states, pa.list_(pa.int32()))

        def backtrace_chunks(legs: pa.Array) -> pa.Array:
            rows, entries, exits = (field.to_pylist() for field in legs.flatten())
            paths = load_model(broadcast_model.value).backtrace(
                [Chunk(**row) for row in rows], entries, exits
            )
            return pa.array(paths, pa.list_(pa.int32()))

        matrices = chunks.select(
            "doc", "place", compute_transfer_matrices("chunk").alias("matrix")
        )
        states = matrices.groupBy("doc").agg(
            resolve_boundary_states(_collect_in_chunk_order("matrix")).alias("states")
        )
        boundaries = states.selectExpr(
            "doc", "states", "explode(sequence(0, size(states) - 2)) AS place"
        ).selectExpr(
            "doc", "place", "states[place] AS entry", "states[place + 1] AS exit"
        )
        chunks_with_states = chunks.join(
            boundaries.hint("merge"), ["doc", "place"]
        ).selectExpr("doc", "n_rows", "place", "struct(chunk, entry, exit) AS ids")
        chunk_tokens = map_column(
            chunks_with_states, "ids", backtrace_chunks, "array<int>", _chunk_byte_sizes
        )
        doc_tokens = chunk_tokens.groupBy("doc", "n_rows").agg(
            flatten(_collect_in_chunk_order("ids")).alias("ids")
        )
        return doc_tokens.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
            "doc.*", "ids"
        )


def _chunk_byte_sizes(legs: pa.Array) -> pa.Array:
    return pc.binary_length(pc.struct_field(legs, ["chunk", "text"]))


def _collect_in_chunk_order(col_name: str) -> Column:
    """Collect a document's values in chunk order. The size is bounded by the document, which fit in one input row."""
    return sort_array(collect_list(struct("place", col_name)))[col_name]
