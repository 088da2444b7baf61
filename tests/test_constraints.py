"""Test each stored table constraint with valid and invalid rows."""

import pytest

from daytally.operators import constraints
from daytally.sources.tables import (
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAY_KEY,
    LOCATIONS,
    MEMBER_DEFAULTS,
    MEMBERS,
)
from tests.building import make_df, collect_rows, collect_sorted_rows


@pytest.fixture
def messages(spark):
    rows = [
        (1, "2026-07-20", 1, "-99999999.99", -1),
        (2, None, 1, "1.00", 1),
        (3, "2026-07-20", 1, "100000000.00", 1),
        (4, "2026-07-20", 99, "1.00", None),
        (5, "2026-07-20", None, "1.00", 1),
    ]
    return make_df(
        spark, ACTUALS_FEED, [(feed_id, "2026-07-21", *rest) for feed_id, *rest in rows]
    )


def test_each_check_returns_violating_rows(messages, golden):
    assert collect_rows(constraints.check_not_null(messages, ["date"]), "feed_id") == [
        (2,)
    ]
    assert collect_rows(
        constraints.check_bounds(messages, DAILY_ACTUALS), "feed_id"
    ) == [(3,)]
    assert collect_rows(
        constraints.check_references(messages, golden.read(LOCATIONS)), "feed_id"
    ) == [(4,)]
    assert collect_rows(constraints.check_unique(messages, DAY_KEY)) == [
        (1, "2026-07-20", 2)
    ]


def test_splits_valid_and_rejected_rows_and_lists_all_reasons(messages, golden):
    assert collect_rows(
        constraints.filter_well_formed(messages, DAILY_ACTUALS), "feed_id"
    ) == [(1,)]
    rejected_df = constraints.get_rejected_rows(
        messages, DAILY_ACTUALS, golden.read(LOCATIONS)
    )
    assert collect_sorted_rows(rejected_df, "feed_id", "reason") == [
        (2, "date: not_null"),
        (3, "actual_revenue: range"),
        (4, "location_id: reference; actual_attendance: not_null"),
        (5, "location_id: not_null"),
    ]


def test_length_check_counts_code_points(spark):
    locations_df = make_df(
        spark, LOCATIONS, [(1, "\U0001f3ca" * 100, ""), (2, "x" * 100 + " ", "Port")]
    )
    assert collect_rows(
        constraints.find_violations(locations_df, LOCATIONS),
        "id",
        "column_name",
        "rule",
    ) == [(2, "name", "length")]


def test_defaults_fill_missing_columns_but_preserve_nulls(spark):
    members_df = make_df(spark, MEMBERS, [(1, 1, "2026-01-01", None)])
    assert collect_rows(
        constraints.apply_defaults(members_df.drop("status"), MEMBER_DEFAULTS), "status"
    ) == [("active",)]
    assert collect_rows(
        constraints.apply_defaults(members_df, MEMBER_DEFAULTS), "status"
    ) == [(None,)]


def test_conform_orders_and_casts_columns(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS extra, '12.345' AS actual_revenue, '7' AS actual_attendance, 3 AS location_id"
    )
    conformed_df = DAILY_ACTUALS.conform(
        raw_df.selectExpr("*", "1 AS id", "'2026-07-20' AS date")
    )
    assert collect_rows(conformed_df) == [(1, "2026-07-20", 3, "12.35", 7)]
    assert dict(conformed_df.dtypes) == DAILY_ACTUALS.columns
