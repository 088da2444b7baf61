"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum number of classes (e.g. languages) in a stratified sample.
MAX_CLASSES = 1_000


def uniform(*key: Column | str, seed: int = 0) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by the key and the seed."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key), 12) + 0.5) / 2**52


def assign_fold(n_folds: int, key: str = "doc_id") -> Column:
    """Assign each row a fold: the CRC-32 of its key as a string, modulo the number of folds."""
    return crc32(col(key).cast("string").cast("binary")) % n_folds


def bounded_sample(df: DataFrame, key: str, size: int, n_rows: int) -> DataFrame:
    """Sample at most ``size`` distinct rows out of ``n_rows`` for model fitting, filtering before the shuffle."""
    rand = uniform(key)
    return (
        df.filter(rand < _oversample_size(size) / max(n_rows, 1))
        .distinct()
        .orderBy(rand, *df.columns)
        .limit(size)
    )


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Count the rows for each non-null label. Raise ``ValueError`` if there are more than ``MAX_CLASSES`` labels."""
    counts = dict(
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values.")
    return counts


def bounded_sample_per_class(
    df: DataFrame, key: str, size: int, label_col: str, counts: dict
) -> DataFrame:
    """Take a stratified sample of at most ``size`` rows per label, using ``counts`` from :func:`class_sizes`."""
    if not counts:
        return df.limit(0)
    fractions = create_map(
        *(
            lit(item)
            for name, n in counts.items()
            for item in (name, _oversample_size(size) / n)
        )
    )
    rand = uniform(key)
    row_num = row_number().over(
        Window.partitionBy(label_col).orderBy(rand, xxhash64(*df.columns))
    )
    ranked = df.filter(rand < fractions[col(label_col)]).select(
        struct("*").alias("row"), row_num.alias("place")
    )
    return ranked.filter(col("place") <= size).select("row.*")


def _oversample_size(size: int) -> float:
    return size + 6 * size**0.5 + 10
