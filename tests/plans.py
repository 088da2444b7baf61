"""Helpers for inspecting Spark query plans and partition skew."""

import io
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.building import collect_rows


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_plan(df).split("\n+- == Initial Plan ==")[0]


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()
