"""Shared helpers for the predefined queries: default dates, input loading and reference SQL."""

from collections.abc import Callable
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.reconcile import reconcile_source
from daytally.sources.folder import Folder
from daytally.sources.scratch import create_scratch_folder
from daytally.sources.store import Store

# Queries never read the system clock. By default they are evaluated as of just before this date's daily run.
RUN_DATE = date(2026, 7, 20)
LAST_CLOSED_DATE = date(2026, 7, 19)


def open_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Open the input tables in ``data_dir``."""
    return Folder(spark, data_dir)


def load_pairs(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Load the reconciled plan/actual pairs, optionally filtered to locations with the given ``name``."""
    return reconcile_source(open_folder(spark, data_dir), name)


def open_store(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> Store:
    """Open a store initialized from the input tables, at ``store_root`` or by default in a scratch directory."""
    return Store(
        spark,
        store_root or create_scratch_folder(spark, "store"),
        base=open_folder(spark, data_dir),
    )


def get_expected_sql(query: Callable) -> str | None:
    """Return DuckDB SQL for a query's default output, over views named after the tables; None if it has no SQL file."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (files(__package__) / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
