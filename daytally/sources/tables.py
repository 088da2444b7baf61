"""Schemas for the stored tables, their source feeds and the planning inputs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daytally.functions.exact import MONEY


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered columns with SQL types, and defaults for optional input columns."""

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)

    def max_length(self, column: str) -> int | None:
        """Return the maximum length of a ``varchar`` column, or None for any other column."""
        varchar_match = re.fullmatch(r"varchar\((\d+)\)", self.columns.get(column, ""))
        return int(varchar_match[1]) if varchar_match else None

    def spark_type(self, column: str) -> str:
        """Return the column's Spark type. DataFrames have no length limits, so ``varchar`` maps to ``string``."""
        return "string" if self.max_length(column) else self.columns[column]

    @property
    def unique_keys(self) -> list[list[str]]:
        """The table's unique keys. Applies only to the four stored tables."""
        return [["id"], ["date", "location_id"]] if "date" in self.columns else [["id"]]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{column}` {self.spark_type(column)}" for column in self.columns
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {self.spark_type(name)}) AS `{name}`"
                for name in self.columns
            )
        )


def declare_table(name: str, /, **columns: str) -> Table:
    """Declare a table, with one keyword argument per column."""
    return Table(name, columns)


class Source(Protocol):
    """A readable source of tables, such as a directory, a store or a database."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table with its declared schema."""


# All columns of the four stored tables are required, and ``id`` is unique.
LOCATIONS = declare_table(
    "locations", id="bigint", name="varchar(100)", city="varchar(100)"
)
MEMBER_DEFAULTS = {"status": "active"}
MEMBERS = replace(
    declare_table(
        "members",
        id="bigint",
        location_id="bigint",
        join_date="date",
        status="varchar(20)",
    ),
    defaults=MEMBER_DEFAULTS,
)
DAILY_FLASH = declare_table(
    "daily_flash",
    id="bigint",
    date="date",
    location_id="bigint",
    projected_revenue=MONEY,
    projected_attendance="int",
)
DAILY_ACTUALS = declare_table(
    "daily_actuals",
    id="bigint",
    date="date",
    location_id="bigint",
    actual_revenue=MONEY,
    actual_attendance="int",
)
STORED_TABLES = (LOCATIONS, MEMBERS, DAILY_FLASH, DAILY_ACTUALS)

# Unique key of both daily tables, so a location's row count is bounded by the number of calendar days.
DAY_KEY = ["location_id", "date"]
# The same key columns, in the sort order used to number and store rows.
DATE_ORDER = ["date", "location_id"]

# The receiver sets these on every message. All other feed columns are nullable.
_ENVELOPE_COLUMNS = {"feed_id": "bigint", "received_at": "timestamp"}
ARRIVAL_ORDER = ["received_at", "feed_id"]

FLASH_FEED = declare_table(
    "flash_feed",
    **_ENVELOPE_COLUMNS,
    date="date",
    location_id="bigint",
    projected_revenue="decimal(14,2)",
    projected_attendance="int",
)
ACTUALS_FEED = declare_table(
    "actuals_feed",
    **_ENVELOPE_COLUMNS,
    date="date",
    location_id="bigint",
    actual_revenue="decimal(14,2)",
    actual_attendance="int",
)
LOCATION_FEED = declare_table(
    "location_feed",
    **_ENVELOPE_COLUMNS,
    location_id="bigint",
    name="string",
    city="string",
)
MEMBER_FEED = declare_table(
    "member_feed", **_ENVELOPE_COLUMNS, location_id="bigint", payload="string"
)

SHEET_LINES = declare_table(
    "sheet_lines",
    line_id="bigint",
    location_id="bigint",
    file_name="string",
    line_text="string",
)
PLAN_BASELINES = declare_table(
    "plan_baselines",
    baseline_id="bigint",
    location_id="bigint",
    base_revenue=MONEY,
    base_attendance="int",
    drift="decimal(5,4)",
)
GROWTH_RATES = declare_table(
    "growth_rates",
    rate_id="bigint",
    run_date="date",
    location_id="bigint",
    revenue_growth="decimal(5,4)",
    attendance_growth="decimal(5,4)",
)
SCENARIO_RATES = declare_table(
    "scenario_rates",
    rate_id="bigint",
    scenario="string",
    location_id="bigint",
    first_date="date",
    last_date="date",
    revenue_deviation="decimal(5,4)",
    attendance_deviation="decimal(5,4)",
)

FEEDS = (FLASH_FEED, ACTUALS_FEED, LOCATION_FEED, MEMBER_FEED)
PLANNING_INPUTS = (SHEET_LINES, PLAN_BASELINES, GROWTH_RATES, SCENARIO_RATES)
INPUT_TABLES = (*STORED_TABLES, *FEEDS, *PLANNING_INPUTS)


@dataclass(frozen=True)
class Side:
    """One side of the reconciliation: its stored table, its feed and the names of its two measure columns."""

    table: Table
    feed: Table
    revenue: str
    attendance: str

    def stackable(self, df: DataFrame) -> DataFrame:
        """Prepend ``table_name`` and rename the measures to ``revenue`` and ``attendance`` so sides can be unioned."""
        renamed_df = df.withColumnsRenamed(
            {self.revenue: "revenue", self.attendance: "attendance"}
        )
        return renamed_df.select(lit(self.table.name).alias("table_name"), "*")


PLAN = Side(DAILY_FLASH, FLASH_FEED, "projected_revenue", "projected_attendance")
ACTUALS = Side(DAILY_ACTUALS, ACTUALS_FEED, "actual_revenue", "actual_attendance")
SIDES = (PLAN, ACTUALS)
