"""Store a corpus as binary files of token ids, ranked by frequency so that most ids take one byte.

Folder layout (all numbers are little-endian):

- ``ids_by_rank.u32``: the token id for each rank, most frequent first.
- ``shard-NNNNNN.tok``: documents in ascending id order, as a sequence of blocks. Each block contains a ``_HEADER``,
  then columns of document ids (int64), token counts (uint32) and null-id flags (one byte), then the control bytes
  and data bytes of the token ranks in Stream VByte encoding.
- ``manifest``: a Parquet table of the shards and their sizes. It is written last and serves as the completion marker.

Executors read and write the shards through ``pyarrow.fs``, so the folder must be accessible from every executor.
"""

import math
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, percentile_approx

from daytally.llm import varbyte
from daytally.llm.batches import (
    binary_array,
    bounded_ranges,
    to_bytes_and_offsets,
    iter_key_runs,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    struct_array,
)
from daytally.llm.shipping import ship_library
from daytally.llm.tokenizing import load_encoder
from daytally.session import get_shuffle_partitions
from daytally.sources import files
from daytally.sources.scratch import create_scratch_folder

# Block header: magic bytes, document count, control byte count and data byte count.
_HEADER, _MAGIC = struct.Struct("<4sIQQ"), b"SVB1"
_BLOCK_TOKENS = 2**19
_RANKS_FILE = "ids_by_rank.u32"
_MANIFEST_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**25,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the files to a new folder and return the manifest.

    A null or empty text encodes to just ``end_id``. Every row is written, with null ids first and duplicate ids
    ordered by their encoded bytes. Tokens are ranked by corpus-wide frequency, with ties going to the smaller id.
    Shards are range-partitioned by document id and hold up to roughly ``shard_tokens`` tokens. Shard writes are
    atomic and deterministic across retries.
    """
    spark = docs_df.sparkSession
    uri = files.resolve_uri(spark, folder)
    file_system, path = _locate(uri)
    if file_system.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = load_encoder(definition)
    if not 0 <= end_id < encoder.id_count:
        raise ValueError(f"The tokenizer has no id {end_id}.")

    tokenized_df = _materialize_token_ids(docs_df, definition, end_id)
    counts = _count_ids(tokenized_df, encoder.id_type, encoder.id_count)
    ids_by_rank = np.argsort(-counts, kind="stable").astype("<u4")
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{_RANKS_FILE}") as stream:
        stream.write(ids_by_rank.tobytes())

    num_shards = max(
        math.ceil(counts.sum() / shard_tokens), get_shuffle_partitions(spark)
    )
    encoded_df = _encode_by_rank(
        tokenized_df,
        encoder.id_type,
        np.argsort(ids_by_rank).astype("<u4"),
        _compute_shard_boundaries(tokenized_df, num_shards),
    )
    sorted_df = encoded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "doc_id", "data", "control"
    )
    sorted_df.mapInArrow(
        lambda batches: _write_shards(batches, uri), _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids_crc32`` is the checksum of its ids as 32-bit integers.
    """
    ship_library()
    uri = files.resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for block in _read_shard(uri, row["shard"], row["start"]):
                    yield block if with_ids else block.drop_columns("ids")

    # The manifest has only one small row per shard, so an unpartitioned window is safe.
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    output_schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    shards_df = manifest_df.select("shard", start_offset.alias("start"))
    return shards_df.repartitionById(get_shuffle_partitions(spark), "shard").mapInArrow(
        read_partition, output_schema
    )


def _materialize_token_ids(
    docs_df: DataFrame, definition: str, end_id: int
) -> DataFrame:
    """Materialize raw token ids in shared scratch storage, since both counting and encoding read them."""
    spark = docs_df.sparkSession
    broadcast_definition = spark.sparkContext.broadcast(definition)
    path = f"{create_scratch_folder(spark, 'token-ids')}/rows"
    token_ids = map_texts(
        lambda texts: load_encoder(broadcast_definition.value).encode(texts, end_id),
        "binary",
    )
    tokenized_df = docs_df.select(col("doc_id").cast("bigint"), token_ids.alias("ids"))
    tokenized_df.write.parquet(path, compression="zstd")
    return spark.read.schema(tokenized_df.schema).parquet(path)


def _count_ids(tokenized_df: DataFrame, id_type: np.dtype, id_count: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["ids"])
        ):
            counts += np.bincount(
                to_bytes_and_offsets(chunk)[0].view(id_type), minlength=id_count
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_shard_boundaries(tokenized_df: DataFrame, num_shards: int) -> np.ndarray:
    """Estimate the inclusive upper ``doc_id`` of each shard but the last. Quantile error only affects shard balance."""
    quantiles = expr(
        f"array({', '.join(f'{(shard + 1) / num_shards!r}D' for shard in range(num_shards))})"
    )
    upper_bounds = tokenized_df.agg(
        percentile_approx("doc_id", quantiles, max(10_000, 4 * num_shards))
    ).first()[0]
    return np.array(upper_bounds or [], np.int64)[:-1]


def _encode_by_rank(
    tokenized_df: DataFrame,
    id_type: np.dtype,
    ranks_by_id: np.ndarray,
    shard_boundaries: np.ndarray,
) -> DataFrame:
    @arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_boundaries, doc_ids.fill_null(-(2**63)).to_numpy()),
            pa.int32(),
        )

    def encode_chunk(documents: pa.Array) -> pa.Array:
        id_bytes, offsets = to_bytes_and_offsets(documents)
        token_counts = np.diff(offsets) // id_type.itemsize
        encoded = varbyte.encode(ranks_by_id.take(id_bytes.view(id_type)), token_counts)
        return struct_array(
            n_tokens=token_counts,
            control=binary_array(encoded.control, encoded.control_offsets).cast(
                pa.binary()
            ),
            data=binary_array(encoded.data, encoded.data_offsets).cast(pa.binary()),
        )

    @arrow_udf("n_tokens bigint, control binary, data binary")
    def encode_documents(documents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in iter_slices(documents)]
        )

    encoded_df = tokenized_df.select(
        "doc_id",
        assign_shard("doc_id").alias("shard"),
        encode_documents("ids").alias("coded"),
    )
    return encoded_df.select("shard", "doc_id", "coded.*")


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _locate(uri)
    for (shard,), runs in groupby(
        iter_key_runs(batches, "shard"), key=lambda run: run[0]
    ):
        temp_path = f"{path}/_draft-{uuid4().hex}"
        num_docs = 0
        num_tokens = 0
        with file_system.open_output_stream(temp_path) as stream:
            for _, batch in runs:
                token_counts = batch["n_tokens"].to_numpy()
                num_docs, num_tokens = num_docs + len(batch), num_tokens + int(
                    token_counts.sum()
                )
                for start, stop in bounded_ranges(token_counts, _BLOCK_TOKENS):
                    stream.write(_block(batch[start:stop]))
            num_bytes = stream.tell()
        file_system.move(temp_path, _shard_path(path, shard))
        shard_stats = {
            "n_documents": [num_docs],
            "n_tokens": [num_tokens],
            "n_bytes": [num_bytes],
        }
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), **shard_stats})


def _block(batch: pa.RecordBatch) -> bytes:
    control = to_bytes_and_offsets(batch["control"])[0]
    data = to_bytes_and_offsets(batch["data"])[0]
    doc_ids = batch["doc_id"]
    index = (
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(batch["n_tokens"]).astype("<u4"),
        np.asarray(doc_ids.is_null()),
    )
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(batch), len(control), len(data)),
            *index,
            control,
            data,
        ]
    )


def _read_shard(uri: str, shard: int, start_offset: int) -> Iterator[pa.RecordBatch]:
    file_system, path = _locate(uri)
    with file_system.open_input_stream(f"{path}/{_RANKS_FILE}") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    with file_system.open_input_stream(_shard_path(path, shard)) as stream:
        while header := stream.read(_HEADER.size):
            magic, num_docs, control_size, data_size = _HEADER.unpack(header)
            if magic != _MAGIC:
                raise ValueError(f"Shard {shard} of {uri} is damaged.")
            layout = (
                ("<i8", num_docs),
                ("<u4", num_docs),
                ("?", num_docs),
                ("u1", control_size),
                ("u1", data_size),
            )
            doc_ids, token_counts, is_null, control, data = (
                np.frombuffer(
                    stream.read(np.dtype(dtype).itemsize * length), dtype, length
                )
                for dtype, length in layout
            )
            offsets = lengths_to_offsets(token_counts)
            token_ids = ids_by_rank.take(
                varbyte.decode(control, data, np.diff(offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=is_null),
                    "start": start_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:stop])
                        for start, stop in pairwise(offsets.tolist())
                    ],
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), token_ids.view(np.int32)
                    ),
                }
            )
            start_offset += int(offsets[-1])


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:06d}.tok"


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
