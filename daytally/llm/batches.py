"""Helpers for running NumPy code on Arrow batches, in slices small enough to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type

from daytally.llm.shipping import ship_library

SLICE_BYTES = 2**21


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``max_size``. Oversized items get their own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` from a non-null string or binary array, without splitting any value."""
    for start, stop in bounded_ranges(pc.binary_length(values).to_numpy(), SLICE_BYTES):
        yield values[start:stop]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. The inverse of :func:`to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes an array of whole texts and returns one ``return_type`` value each."""
    ship_library()

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts)]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    return apply(sanitize_text(text_col))


def map_column(
    df: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_fn: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> DataFrame:
    """Map a non-null column to ``return_type`` values of similar size, using ``size_fn`` to slice each batch.

    A UDF must return a whole batch at once, whereas this streams out each slice's result before computing the next.
    """
    ship_library()
    schema = df.withColumn(name, lit(None).cast(return_type)).schema
    col_index = df.columns.index(name)
    arrow_type = to_arrow_type(schema[name].dataType)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in bounded_ranges(
                size_fn(batch[name]).to_numpy(), SLICE_BYTES // 2
            ):
                yield batch[start:stop].set_column(
                    col_index, name, func(batch[name][start:stop]).cast(arrow_type)
                )
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into columns. It is staged under its first field's name to avoid overwriting other columns."""
    names = df.select(struct).schema[0].dataType.names
    return df.withColumn(names[0], struct).withColumns(
        {name: col(names[0])[name] for name in names}
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of equal integer keys within each batch of a sorted partition."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        boundaries = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
            len(batch),
        ]
        for start, stop in pairwise(boundaries):
            yield tuple(keys[start].tolist()), batch.slice(start, stop - start)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key, containing all of its rows. The caller must bound the group size."""
    for _, runs in groupby(iter_key_runs(batches, *key_cols), key=lambda run: run[0]):
        parts = [rows for _, rows in runs]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Combine small batches into larger ones, which Spark consumes much faster."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)
