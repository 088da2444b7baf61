"""Validation of table constraints, which Parquet does not enforce.

The rules are ``not_null``, ``range`` (a number must fit its declared type), ``length`` (a string must fit
its declared length), ``reference`` (a ``location_id`` must exist) and ``unique``.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    grouping,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from daytally.operators.keys import get_location_ids, with_is_known
from daytally.sources.tables import DAY_KEY, Table


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    return df.withColumns(
        {name: lit(value) for name, value in defaults.items() if name not in df.columns}
    )


def require_locations(locations: DataFrame) -> DataFrame:
    """Return ``locations`` unchanged, or raise ``ValueError`` if it is empty."""
    if locations.isEmpty():
        raise ValueError("There are no locations. Load them before any daily figures.")
    return locations


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.filter(_any([isnull(column) for column in columns]))


def check_bounds(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with a value that exceeds its column's numeric range or maximum length."""
    return df.filter(_any([_is_out_of_bounds(column, table) for column in df.columns]))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``count``."""
    return df.groupBy(*keys).count().filter(col("count") > 1)


def check_references(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``location_id`` has no match in ``locations``."""
    return df.filter(isnotnull("location_id")).join(
        get_location_ids(locations), "location_id", "left_anti"
    )


def is_well_formed(columns: Sequence[str], table: Table) -> Column:
    """Return a predicate that is true when all the columns are non-null and within the table's bounds."""
    return ~_any(
        [isnull(column) | _is_out_of_bounds(column, table) for column in columns]
    )


def filter_well_formed(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with null or out-of-bounds values and cast the declared columns to their schema types."""
    declared_cols = [column for column in df.columns if column in table.columns]
    casts = {
        column: col(column).try_cast(table.spark_type(column))
        for column in declared_cols
    }
    return df.filter(is_well_formed(df.columns, table)).withColumns(casts)


def get_rejected_rows(
    df: DataFrame, table: Table, locations: DataFrame | None = None
) -> DataFrame:
    """Return the rows that fail validation, with every violated rule listed in ``reason``.

    An example reason is ``location_id: reference; actual_revenue: range``. The foreign key check is
    skipped if ``locations`` is not provided.
    """
    invalid_rows, rules = _find_invalid_rows(df, table, locations)
    reasons = [concat(lit(f"{column}: "), rule) for column, rule in rules.items()]
    return invalid_rows.select(*df.columns, concat_ws("; ", *reasons).alias("reason"))


def find_violations(
    df: DataFrame, table: Table, locations: DataFrame | None = None
) -> DataFrame:
    """Like :func:`get_rejected_rows`, but return one row per invalid value, with its ``column_name`` and ``rule``."""
    invalid_rows, rules = _find_invalid_rows(df, table, locations)
    check_results = [
        struct(lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules.items()
    ]
    return invalid_rows.select(*df.columns, inline(array(*check_results))).filter(
        isnotnull("rule")
    )


def summarize_integrity(df: DataFrame, table: Table, locations: DataFrame) -> DataFrame:
    """Count the rows that violate each type of constraint on a stored table, in a single scan.

    Grouping sets count rows by id and by natural key at once, and the counts are then summed per location.
    """
    natural_key = [column for column in DAY_KEY if column in table.columns]
    location_key = natural_key[:1]
    groups = df.groupingSets([["id"], natural_key], "id", *natural_key).agg(
        (grouping("id") == 0).alias("by_id"),
        count("*").alias("size"),
        count_if(_any([isnull(column) for column in df.columns])).alias("incomplete"),
        count_if(
            _any([_is_out_of_bounds(column, table) for column in df.columns])
        ).alias("oversized"),
    )
    violation_exprs = {
        "not_null": "if(by_id, incomplete, 0)",
        "bounds": "if(by_id, oversized, 0)",
    }
    violation_exprs["unique_id"] = "if(by_id AND size > 1, size, 0)"
    if location_key:
        violation_exprs["reference"] = "if(by_id OR location_id IS NULL, 0, size)"
    if "date" in table.columns:
        violation_exprs["unique_day"] = "if(NOT by_id AND size > 1, size, 0)"
    counts = groups.groupBy(location_key).agg(
        *(F.expr(f"sum({expr}) AS {rule}") for rule, expr in violation_exprs.items())
    )
    if location_key:
        counts = counts.join(locations, F.expr("location_id = id"), "left")
        counts = counts.withColumn("reference", when(isnull("id"), col("reference")))
    totals = counts.agg(
        *(coalesce(F.sum(rule), lit(0)).alias(rule) for rule in violation_exprs)
    )
    return totals.withColumn("table_name", lit(table.name)).unpivot(
        "table_name", None, "rule", "offending_rows"
    )


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _is_out_of_bounds(column: str, table: Table) -> Column:
    value = col(column)
    if max_length := table.max_length(column):
        return length(value) > max_length
    if table.columns.get(column, "").startswith(("decimal", "int")):
        return value.isNotNull() & value.try_cast(table.columns[column]).isNull()
    return lit(False)


def _find_invalid_rows(
    df: DataFrame, table: Table, locations: DataFrame | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the invalid rows and, for each column, an expression that names the violated rule, if any."""
    rules = {
        column: when(isnull(column), "not_null").when(
            _is_out_of_bounds(column, table),
            "length" if table.max_length(column) else "range",
        )
        for column in df.columns
    }
    if locations is not None:
        df = with_is_known(df, locations)
        rules["location_id"] = rules["location_id"].when(~col("is_known"), "reference")
    return df.filter(coalesce(*rules.values()).isNotNull()), rules
