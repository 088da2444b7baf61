"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daytally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    path = f"{_get_shared_folder(spark).rstrip('/')}/daytally-{purpose}-{uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame by writing it to shared storage and reading it back.

    This truncates the lineage and gives Spark accurate size statistics for planning the next join.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
