"""Holding a query's result to its statement in SQL."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a folder's tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Compare rows in any order: floats closely, all else exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Compare a result's column names, types and rows with those that DuckDB computes."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(run_sql(sql, data_dir))
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Instants as microseconds, since the two engines label them with different zones."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table)))


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
