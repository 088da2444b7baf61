"""Recommended Spark settings and a helper for running independent steps concurrently.

Results do not depend on these settings or on the session time zone.
"""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied when the library creates the session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders the query plan for the UI after every stage, even with the UI disabled. Simple mode is cheapest.
    "spark.sql.ui.explainMode": "simple",
    # Jobs plan many similar queries. Cache their generated code, share it with streams and skip call site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this timestamp type has Parquet statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of locations, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# These only affect query planning and can be set on a running session.
PLANNER_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse one shuffle by location for the join on (location, date) and all downstream per-location steps.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # The JVM doesn't JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# AQE replaces a sort-merge join with a shuffled hash join, halving the cost of the reconciliation, if
# every partition and the advisory partition size are within this threshold.
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# A hash table of narrow rows takes up to 32 times their shuffle size, and may use a third of a task's heap.
HEAP_PER_HASHED_BYTE = 96
SMALLEST_TARGET = 16 * 2**20
LARGEST_TARGET = 64 * 2**20


def build_session(
    app_name: str = "daytally", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the recommended planner settings without overriding explicitly configured values."""
    for key, value in {**PLANNER_SETTINGS, **_hash_join_settings(spark)}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Returns the results in input order. An exception is raised only after all steps have finished.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(with_session(step)) for step in steps]
    return [future.result() for future in futures]


def _hash_join_settings(spark: SparkSession) -> dict[str, str]:
    threshold = _heap_per_task(spark) // HEAP_PER_HASHED_BYTE
    if threshold < SMALLEST_TARGET:
        return {}
    return {
        HASH_JOIN_THRESHOLD_KEY: str(threshold),
        ADVISORY_PARTITION_SIZE_KEY: str(min(threshold, LARGEST_TARGET)),
    }


def _heap_per_task(spark: SparkSession) -> int:
    """Estimate the heap bytes per task. If executor cores are not configured, assume one executor runs all tasks."""
    total_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return (
            _parse_memory_bytes(spark.conf.get("spark.driver.memory", "1g"))
            // total_cores
        )
    executor_cores = int(spark.conf.get("spark.executor.cores", None) or total_cores)
    return (
        _parse_memory_bytes(spark.conf.get("spark.executor.memory", "1g"))
        // executor_cores
    )


def _parse_memory_bytes(memory: str) -> int:
    amount, unit = re.match(r"(\d+)(\w?)", memory.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "m")
