"""Helpers for building small test tables from tuples. Dates, UTC timestamps and decimals are given as strings."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daytally.operators.reconcile import with_variances
from daytally.sources.tables import INPUT_TABLES, Table, declare_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MATCHED = declare_table(
    "matched",
    location_id="bigint",
    date="date",
    projected_revenue="decimal(10,2)",
    actual_revenue="decimal(10,2)",
    projected_attendance="int",
    actual_attendance="int",
    city="string",
)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday 2026-01-05."""
    return date(2026, 1, 5) + timedelta(days=offset)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    rows = list(rows)
    columns = [
        _make_arrow_column(table.spark_type(name), [row[index] for row in rows])
        for index, name in enumerate(table.columns)
    ]
    return pa.table(columns, names=list(table.columns))


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_input_tables(
    path: Path, rows_by_table: Mapping[Table, Iterable[tuple]]
) -> str:
    """Write every input table to `path` as Parquet. Tables missing from `rows_by_table` are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, ())),
            path / f"{table.name}.parquet",
        )
    return str(path)


def make_pairs_with_pcts(
    spark: SparkSession, pcts_by_location: Mapping[int, Iterable[object]]
) -> DataFrame:
    """Build consecutive daily pairs per location from revenue variance percentages. None means a zero projection."""
    rows = [
        (
            location_id,
            day(offset),
            0 if pct is None else 100,
            100 + Decimal(str(pct or 0)),
            10,
            10,
            "Town",
        )
        for location_id, pcts in pcts_by_location.items()
        for offset, pct in enumerate(pcts)
    ]
    return with_variances(make_df(spark, MATCHED, reversed(rows)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their existing order, converting dates, timestamps and decimals to strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table
            )
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )


def _make_arrow_column(sql_type: str, values: list) -> pa.Array:
    if sql_type.startswith("decimal"):
        arrow_type, parse = pa.decimal128(*map(int, sql_type[8:-1].split(","))), Decimal
    else:
        arrow_type = _ARROW_TYPES[sql_type]
        parse = {"date": _to_epoch_days, "timestamp": datetime.fromisoformat}.get(
            sql_type
        )
    return pa.array(
        [
            parse(str(value)) if parse and value is not None else value
            for value in values
        ],
        arrow_type,
    )


def _to_epoch_days(text: str) -> int:
    """Convert an ISO date to epoch days using NumPy, which unlike `datetime` supports years after 9999."""
    return int(np.datetime64(text, "D").astype(int))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return str(value.astimezone(UTC).replace(tzinfo=None))
    return str(value) if isinstance(value, date | Decimal) else value
