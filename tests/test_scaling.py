"""Query plan tests under cluster conditions, where tables are too large to broadcast and keys can be skewed."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, spark_partition_id

from daytally.jobs import footprint
from daytally.models.unusual_days import compute_outlier_scores
from daytally.operators import audits, feeds, numbering, reports, skew
from daytally.operators.keys import with_is_known
from daytally.operators.reconcile import flag_anomalies, reconcile_source
from daytally.operators.validation import build_calendar_from_dates
from daytally.plans import (
    anomalies,
    dashboard,
    planning,
    quality,
    reconciliation,
    trends,
)
from daytally.sources.tables import (
    ACTUALS,
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAILY_FLASH,
    SCENARIO_RATES,
)
from tests.building import day, make_df, collect_rows, collect_sorted_rows
from tests.plans import get_executed_plan, get_largest_task_share, get_plan


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def make_skewed_feed(spark, location_id):
    """Build an actuals feed for a 3,000-location id range; a third of the rows repeat one `location_id` message."""
    return spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS feed_id",
        "timestamp_seconds(feed_id) AS received_at",
        "DATE'2026-07-20' AS date",
        f"if(feed_id = 0, {location_id}, id % 3000) AS location_id",
        "CAST(feed_id AS decimal(14,2)) AS actual_revenue",
        "1 AS actual_attendance",
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.revenue_trend,
        trends.location_weekly_trend,
        trends.month_to_date_variance,
        trends.rolling_variance,
        anomalies.anomaly_streaks,
        anomalies.seasonal_anomalies,
        anomalies.zscore_anomalies,
        anomalies.level_shifts,
        anomalies.variance_drift_alarms,
    ],
)
def test_per_location_queries_shuffle_each_table_once_without_python_udfs(
    spark, golden, query
):
    plan = get_plan(query(spark, golden.path))
    assert plan.count("Exchange") == plan.count("FileScan") == 3
    assert "Python" not in plan


def test_unmatched_rows_shuffles_once_for_daily_tables_and_once_for_locations(
    spark, golden
):
    assert (
        get_plan(reconciliation.unmatched_rows(spark, golden.path)).count("Exchange")
        == 2
    )


def test_daily_variance_sort_adds_one_shuffle_before_computing_variance(spark, golden):
    plan = get_plan(reconciliation.daily_variance(spark, golden.path))
    assert plan.count("Exchange") == 4
    assert "variance" not in plan.split("rangepartitioning")[1]


def test_date_filter_pushdown_and_column_pruning_apply_to_both_scans(spark, golden):
    plan = get_plan(reconciliation.anomalies_for_date(spark, golden.path))
    assert plan.count("EqualTo(date,2026-07-19)") == 2
    assert "attendance" not in plan and "city" not in plan


def test_reconciliation_uses_shuffled_hash_join_only_within_threshold(golden, settings):
    for threshold, join_strategy in (
        ("0", "SortMergeJoin"),
        ("64m", "ShuffledHashJoin"),
    ):
        settings({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": threshold})
        assert re.search(
            rf"{join_strategy} \[location_id#\w+, date#",
            get_executed_plan(reconcile_source(golden)),
        )


def test_duplicate_messages_are_partially_aggregated_before_shuffle(spark):
    post_shuffle, pre_shuffle = get_plan(
        feeds.get_first_messages(make_skewed_feed(spark, 0), ACTUALS)
    ).split("Exchange")
    assert "partial_min" in pre_shuffle and "Window" not in post_shuffle


@pytest.mark.parametrize("keys", [2_000, 8_000])
def test_task_size_stays_bounded_as_duplicate_keys_increase(
    spark, settings, monkeypatch, keys
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    feed_df = spark.range(keys).selectExpr(
        "id AS feed_id",
        "date_add(DATE'2026-07-20', int(id % 10)) AS date",
        "id DIV 10 AS location_id",
        "id % 7 AS actual_revenue",
        "id % 3 AS actual_attendance",
    )
    duplicates_df = feeds.find_duplicate_keys(
        feed_df, ACTUALS, feed_df.withColumnRenamed("feed_id", "id")
    )
    assert duplicates_df.count() == keys
    assert get_largest_task_share(duplicates_df) * keys < 600
    assert get_executed_plan(duplicates_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("feed_id", "revenue", "messages", "versions"),
    [("-1", "5", 1, 1), ("id", "5", 5_000, 1), ("id", "id", 5_000, 5_000)],
)
def test_duplicate_counts_are_exact_for_hot_key(
    spark, monkeypatch, feed_id, revenue, messages, versions
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    feed_df = spark.range(6_000, numPartitions=8).selectExpr(
        f"if(id < 1000, id, {feed_id}) AS feed_id",
        "DATE'2026-07-20' AS date",
        "least(id DIV 2, 500) AS location_id",
        f"if(id < 1000, NULL, {revenue}) AS actual_revenue",
        "1 AS actual_attendance",
    )
    stored_df = make_df(
        spark, DAILY_ACTUALS, [(n, "2026-07-20", n, 1, 1) for n in (7, 500, 501)]
    )
    duplicates_df = feeds.find_duplicate_keys(feed_df, ACTUALS, stored_df).drop(
        "table_name", "date"
    )
    unskewed_rows = [(n, 2, 2, 1, n == 7) for n in range(500)]
    assert sorted(collect_rows(duplicates_df)) == [
        *unskewed_rows,
        (500, 5_000, messages, versions, True),
    ]


def test_reduce_per_key_splits_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)

    def count_per_task(df):
        return (
            df.withColumn("task", spark_partition_id())
            .groupBy("location_id", "task")
            .count()
        )

    counts_df = skew.reduce_per_key(
        make_skewed_feed(spark, 0), ["location_id"], count_per_task, tasks=30
    )
    total_count, max_count = counts_df.agg(F.sum("count"), F.max("count")).first()
    assert total_count == 30_000 and max_count < 1_000


@pytest.mark.parametrize("sender", ["0", "-1", "NULL"])
def test_location_lookup_splits_hot_key_across_tasks(spark, monkeypatch, sender):
    feed_df = make_skewed_feed(spark, sender)
    locations_df = spark.range(2_990)
    broadcast_rows = collect_sorted_rows(with_is_known(feed_df, locations_df))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2_000)
    monkeypatch.setattr(skew, "LOOKUPS_PER_SHARD", 100)
    shuffled_df = with_is_known(feed_df, locations_df)
    assert all(
        "_crowded" in line
        for line in get_plan(shuffled_df).splitlines()
        if "BroadcastHashJoin" in line
    )
    assert get_largest_task_share(shuffled_df) < 0.25
    assert collect_sorted_rows(shuffled_df) == broadcast_rows


def test_salted_join_splits_hot_key_and_matches_plain_join(spark):
    flash_df = make_df(
        spark,
        DAILY_FLASH,
        [
            (0, day(n), location_id, 1, 1)
            for location_id in (1, 2, 2**40)
            for n in range(5)
        ],
    )
    location_ids = [2**40] * 900 + [1] * 30 + [2, 3, None]
    rates_df = make_df(
        spark,
        SCENARIO_RATES,
        [
            (n, "storm", location_id, None, None, 0, 0)
            for n, location_id in enumerate(location_ids)
        ],
    )
    joined_df = skew.salted_join(rates_df, flash_df, rows_per_shard=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rates_df.join(flash_df, "location_id")
    )
    assert get_largest_task_share(joined_df) < 0.3


def test_salted_join_splits_every_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "SHARDS_PER_TASK", 10_000)
    rates_df = spark.range(60_000).selectExpr("id % 1200 AS location_id", "id")
    joined_df = skew.salted_join(
        rates_df, spark.range(1_200).toDF("location_id"), rows_per_shard=2
    )
    partition_counts_df = (
        joined_df.select("location_id", spark_partition_id())
        .distinct()
        .groupBy("location_id")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1_200


def test_rank_rows_splits_large_tie_across_tasks(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(numbering, "_BLOCK_BITS", 4)
    tied_df = spark.range(3_000).withColumn("score", least("id", lit(10)))
    ranked_df = numbering.rank_rows(tied_df, "score", "id", "rank")
    assert get_largest_task_share(ranked_df.filter("rank = 11")) < 0.25


def test_aqe_splits_skewed_city_date_partition(spark, settings):
    size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{key}": "10k" for key in size_keys})
    metric_columns = (
        f"{side}_{metric}"
        for side in ("projected", "actual")
        for metric in ("revenue", "attendance")
    )
    reconciled_df = spark.range(20_000).selectExpr(
        "id AS location_id",
        "DATE'2026-07-20' AS date",
        "string(if(id % 10 < 7, 0, id)) AS city",
        *(f"1 + pmod(hash(id, '{name}'), 1000) AS {name}" for name in metric_columns),
    )
    assert "skew=true" in get_executed_plan(
        compute_outlier_scores(skew.spread(reconciled_df, "location_id"))
    )


def test_trend_projection_distributes_small_baseline_file_across_tasks(
    spark, medium_dir
):
    assert get_largest_task_share(planning.project_trend(spark, medium_dir)) < 0.3


def test_late_rows_read_only_matching_stored_keys(spark, store, monkeypatch):
    keys = [("2026-07-22", 1)] * 8 + [
        ("2026-07-21", 2),
        ("2026-07-21", 9),
        ("2026-07-20", 3),
        (None, 1),
    ]
    feed_df = make_df(
        spark,
        ACTUALS_FEED,
        [(n, "2026-07-23", *key, 1, 1) for n, key in enumerate(keys)],
    )
    stored_df = footprint.Footprint.of(feed_df).stored_rows(store, DAILY_ACTUALS)
    assert collect_sorted_rows(stored_df, "id") == [(3,), (5,), (7,)]
    assert "Exchange" not in get_plan(stored_df).split("FileScan")[0]


def test_key_filter_stays_selective_for_late_rows_when_one_date_is_saturated(
    spark, store, monkeypatch
):
    monkeypatch.setattr(footprint, "FILTER_WORDS", 2)
    keys = [("2026-07-22", location_id) for location_id in range(100, 900)] + [
        ("2026-07-21", 2)
    ]
    feed_df = make_df(
        spark,
        ACTUALS_FEED,
        [(n, "2026-07-23", *key, 1, 1) for n, key in enumerate(keys)],
    )
    assert collect_sorted_rows(
        footprint.Footprint.of(feed_df).stored_rows(store, DAILY_ACTUALS), "id"
    ) == [(5,), (7,), (8,)]


def test_location_name_filter_applies_to_both_daily_tables_before_shuffle(
    spark, golden
):
    plan = get_plan(
        dashboard.kpi_summary_for_location(spark, golden.path, "North Club")
    )
    pre_shuffle_plans = plan.split("Exchange hashpartitioning")[1:]
    assert len(pre_shuffle_plans) == 2
    assert all(
        re.search("BroadcastHashJoin.*LeftSemi", subplan.split("FileScan")[0])
        for subplan in pre_shuffle_plans
    )


def test_location_id_filter_is_pushed_down_to_all_three_scans(spark, golden):
    plan = get_plan(reconciliation.location_statement(spark, golden.path, 2))
    assert (plan.count("EqualTo(location_id,2)"), plan.count("EqualTo(id,2)")) == (2, 1)


@pytest.mark.parametrize("query", [quality.store_integrity, quality.daily_validation])
def test_quality_checks_scan_each_daily_table_once(spark, golden, query):
    plan = get_plan(query(spark, golden.path))
    assert plan.count("daily_flash.parquet") == plan.count("daily_actuals.parquet") == 1


def test_anomaly_log_computes_reconciliation_once(spark, golden_pairs):
    log_df = reports.build_anomaly_log(
        flag_anomalies(golden_pairs),
        build_calendar_from_dates(spark, [date(2026, 7, 20), date(2026, 7, 21)]),
    )
    plan = get_executed_plan(log_df)
    assert plan.count("daily_flash.parquet") == plan.count("daily_actuals.parquet") == 1


def test_number_daily_rows_scans_once_without_materializing(golden):
    plan = get_executed_plan(
        numbering.number_daily_rows(golden.read(DAILY_FLASH).drop("id"), "id")
    )
    assert plan.count("FileScan") == plan.count("daily_flash.parquet") == 1


def test_audit_sample_reuses_reconciliation_and_ranks_only_boundary_bin(golden_pairs):
    plan = get_plan(audits.draw_audit_sample(golden_pairs))
    assert "daily_flash.parquet" not in plan
    assert plan.count("row_number()") == 1 and re.search(
        r"< count#", plan.split("row_number()")[1]
    )


def test_load_is_repartitioned_only_to_avoid_small_files(store, settings):
    settings({"spark.sql.shuffle.partitions": "5000"})
    assert store.leaves_few_files([day(0), day(1)])
    assert not store.leaves_few_files([day(0), day(40)])
    assert not replace(store, daily_folders=True).leaves_few_files([day(0), day(1)])


def test_reading_by_date_prunes_other_partitions(spark, store):
    store.replace(
        DAILY_FLASH,
        make_df(
            spark,
            DAILY_FLASH,
            [(offset, day(offset), 1, 1, 1) for offset in (0, 1, 40)],
        ),
    )
    for df in (
        store.read(DAILY_FLASH, [day(0)]),
        store.read_between(DAILY_FLASH, day(-9), day(0)),
    ):
        assert [path.split("/")[-2] for path in df.inputFiles()] == [
            "period=2026-01-01"
        ]
        assert collect_rows(df, "id") == [(0,)]
