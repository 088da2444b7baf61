"""Check that distributed row numbering matches a global sort when rows span many partitions."""

import random
from collections import Counter

import pytest

from daytally.operators import numbering
from daytally.sources.tables import declare_table
from tests.building import make_df, collect_rows, collect_sorted_rows

SCORES = declare_table("scores", key="bigint", score="int")
# Skewed data: half of the rows tie on one score.
ROWS = [
    (key * 2**33, 5 if key % 2 else random.Random(key).randrange(12))
    for key in range(-150, 150)
]


@pytest.fixture
def scores(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(numbering, "_BLOCK_BITS", 4)
    return make_df(spark, SCORES, random.Random(1).sample(ROWS, len(ROWS)))


def test_ids_are_consecutive_in_sort_order(scores):
    assert collect_sorted_rows(numbering.assign_ids(scores, ["key"], start=41)) == [
        (row_id, *row) for row_id, row in enumerate(ROWS, start=41)
    ]


def test_row_numbers_restart_for_each_date(scores):
    daily_df = scores.selectExpr(
        "key AS location_id", "score", "date_from_unix_date(score) AS date"
    )
    expected = [
        (key, score, sum(s == score and k <= key for k, s in ROWS))
        for key, score in ROWS
    ]
    numbered_df = numbering.number_in_buckets(
        daily_df, ["date"], [numbering.location_bucket()], ["location_id"], "number"
    )
    assert (
        collect_sorted_rows(numbered_df, "location_id", "score", "number") == expected
    )
    assert dict(collect_rows(numbered_df, "score", "number_count")) == Counter(
        score for _, score in ROWS
    )


def test_daily_rows_are_numbered_by_date_and_location(scores):
    daily_df = scores.selectExpr(
        "score", "key AS location_id", "date_from_unix_date(score) AS date"
    )
    expected = [
        (*row, number)
        for number, row in enumerate(
            sorted((score, key) for key, score in ROWS), start=1
        )
    ]
    assert (
        collect_sorted_rows(
            numbering.number_daily_rows(daily_df, "number").drop("date")
        )
        == expected
    )


def test_ties_share_a_rank_and_nulls_are_unranked(spark, scores):
    with_null_df = scores.unionByName(make_df(spark, SCORES, [(2**50, None)]))
    expected = [
        (key, score, 1 + sum(s < score for _, s in ROWS)) for key, score in ROWS
    ]
    assert collect_sorted_rows(
        numbering.rank_rows(with_null_df, "score", "key", "rank")
    ) == [*expected, (2**50, None, None)]


def test_unique_ids_start_above_lower_bound(scores):
    ids = [
        row[0]
        for row in collect_rows(
            numbering.assign_unique_ids(scores.repartition(5), ["key"], above=900)
        )
    ]
    assert len(set(ids)) == len(ROWS)
    assert min(ids) == 901


def test_assign_ids_handles_empty_input(scores):
    assert numbering.assign_ids(scores.filter("false"), ["key"]).isEmpty()
