"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder, each document gets
an exponential sampling key divided by its quality weight, and documents are selected in key order until their word
count reaches the target. The plan is a table with one cutoff key per source. Any number of sources is supported, such
as one per host; as long as the plan is small enough to broadcast, applying it does not shuffle the text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    sequence,
    struct,
    when,
)

from daytally.llm.batches import (
    to_bytes_and_offsets,
    map_texts,
    struct_array,
    with_struct_fields,
)
from daytally.llm.joins import join_lookup, unique_column_name
from daytally.llm.sampling import uniform
from daytally.llm.words import WHITESPACE, build_byte_mask
from daytally.operators.numbering import number_rows
from daytally.sources.scratch import materialize

MIN_WEIGHT = 0.01

_IS_SPACE = build_byte_mask(WHITESPACE)
_IS_NOISE = build_byte_mask((string.punctuation + string.digits).encode())


def with_size_and_weight(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count of ``text``, 0 if null) and a quality ``weight`` that penalizes digits and symbols."""
    return with_struct_fields(
        docs, map_texts(_sizes_and_weights, "size bigint, weight double")
    )


def compute_source_stats(weighted_docs: DataFrame) -> DataFrame:
    """Return a materialized table ``(source, documents, source_size, place)``.

    ``place`` is the zero-based position of the source in code point order, nulls last.
    """
    totals = weighted_docs.groupBy("source").agg(
        count("*").alias("documents"),
        coalesce(F.sum("size"), lit(0)).alias("source_size"),
    )
    return number_rows(totals, [asc_nulls_last("source")], "place", start=0)


def allocate_budget(
    source_stats: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``budget`` times the total words, capped at ``max_epochs``.

    Sources without a positive weight get zero. Any excess over a cap is redistributed, or left unallocated once all
    sources are capped. Each iteration runs one aggregation over the sources and caps all those that the previous
    iteration pushed over their limit.
    """
    share = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    cap = when(share > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    target, num_capped = lit(0.0), -1
    while True:
        at_cap = target >= cap
        prev_num_capped = num_capped
        total_words, num_capped, capped_words, uncapped_shares = source_stats.agg(
            F.sum("source_size"),
            count_if(at_cap),
            F.sum(when(at_cap, cap)),
            F.sum(when(~at_cap, share)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_shares:
            return source_stats.withColumn("target", target)
        target = least(
            cap, (budget * total_words - (capped_words or 0)) * share / uncapped_shares
        )


def plan_mix(weighted_docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize a plan ``(source, source_size, target, epochs, cutoff, seed)`` from source stats with a ``target``.

    The cutoff is the sampling key at which the cumulative word count is closest to the target's remainder after the
    full ``epochs``. It is null if there is no remainder. To avoid sorting a whole source in one task, keys are grouped
    into bins of about sqrt(documents) rows, the bin totals are accumulated in order, and only the bin that contains
    the target is scanned key by key.
    """
    quotas = _split_targets_into_epochs(targets)
    num_sources = targets.count()
    keyed = weighted_docs.select(
        _null_safe_source_key().alias("of"),
        "size",
        _sampling_key(lit(seed)).alias("key"),
    ).filter("size > 0")
    remainders = quotas.filter("rest > 0").select("of", "rest", "documents")
    # Regardless of the weights, the logarithm of an exponential key has a density of at most 1/e.
    binned = (
        join_lookup(keyed, remainders, "of", "key", num_sources)
        .filter("rest > 0")
        .selectExpr(
            "of", "rest", "size", "key", "floor(ln(key) * sqrt(documents)) AS bin"
        )
    )
    bin_totals = _running_totals(binned, "bin").filter(
        "before < rest AND rest <= before + size"
    )
    cutoff_bins = bin_totals.selectExpr(
        "of", "bin AS last_bin", "rest - before AS rest"
    )
    cutoff_bin_rows = join_lookup(
        binned.drop("rest"), cutoff_bins, "of", "key", num_sources
    ).filter("bin = last_bin")
    key_totals = _running_totals(cutoff_bin_rows, "key")
    # Select a key if at least half of its words fit. If none qualifies, set the cutoff just below the bin's first key.
    cutoff = expr(
        "coalesce(max(key) FILTER (WHERE before + size / 2 <= rest), min(key) * (1 - 1e-15)) AS cutoff"
    )
    plan = quotas.join(key_totals.groupBy("of").agg(cutoff), "of", "left").withColumn(
        "seed", lit(seed)
    )
    return materialize(
        plan.select("source", "source_size", "target", "epochs", "cutoff", "seed"),
        "mix-plan",
    )


def apply_mix(weighted_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, each row's number of ``copies`` in the mix, and their word count ``taken``.

    Documents are never split, so a source misses its target by at most half a document. A null source is treated like
    any other. Texts without words are never selected. Rows with the same id, size and weight get the same key and are
    selected or dropped together. Missing weights and weights below ``MIN_WEIGHT`` are treated as ``MIN_WEIGHT``. The
    result is independent of row order and partitioning.
    """
    join_key = unique_column_name(weighted_docs, "of")
    quotas = plan.select(
        _null_safe_source_key().alias(join_key),
        struct(*plan.drop("source").columns).alias("target"),
    )
    joined = join_lookup(
        weighted_docs.drop("target").withColumn(join_key, _null_safe_source_key()),
        quotas,
        join_key,
        "doc_id",
    ).drop(join_key)
    is_sampled = coalesce(
        _sampling_key(col("target.seed")) <= col("target.cutoff"), lit(False)
    )
    copies = coalesce(
        when(col("size") > 0, col("target.epochs") + is_sampled.cast("int")), lit(0)
    )
    return joined.withColumns(
        {
            "source_size": col("target.source_size"),
            "target": col("target.target"),
            "copies": copies,
            "taken": copies * coalesce("size", lit(0)),
        }
    )


def repeat_rows(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the repeats from 1 in ``epoch``."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def _sampling_key(seed: Column) -> Column:
    weight = greatest(nanvl("weight", lit(0.0)), lit(MIN_WEIGHT))
    return -ln(uniform(seed, "doc_id", "size")) / weight


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source")


def _split_targets_into_epochs(targets: DataFrame) -> DataFrame:
    """Split each target into full ``epochs`` and a remainder, ``rest``."""
    epochs = expr("int(floor(target / greatest(source_size, 1)))")
    return targets.withColumns(
        {
            "of": _null_safe_source_key(),
            "epochs": epochs,
            "rest": col("target") - epochs * col("source_size"),
        }
    )


def _running_totals(df: DataFrame, order_col: str) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, and add the exclusive running total per source as ``before``."""
    totals = df.groupBy("of", "rest", order_col).agg(F.sum("size").alias("size"))
    return totals.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("of").orderBy(order_col)) - col("size"),
    )


def _sizes_and_weights(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    is_space = _IS_SPACE[data]
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    word_counts, space_counts, noise_counts = (
        np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        for mask in (after_space[:-1] & ~is_space, is_space, _IS_NOISE[data])
    )
    return struct_array(
        size=word_counts,
        weight=(1 - noise_counts / np.maximum(np.diff(offsets) - space_counts, 1)) ** 4,
    )
