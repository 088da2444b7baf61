"""Tests for Spark session tuning and concurrent step execution."""

from types import SimpleNamespace

import pytest

from daytally.plans import reconciliation
from daytally.session import (
    HASH_JOIN_THRESHOLD_KEY,
    ADVISORY_PARTITION_SIZE_KEY,
    PLANNER_SETTINGS,
    run_concurrently,
    tune_session,
)

MIB = 2**20


def get_tuned_settings(master, user_conf):
    """Tune a fake 16-core session and return its settings."""
    conf = dict(user_conf)
    context = SimpleNamespace(master=master, defaultParallelism=16)
    tune_session(
        SimpleNamespace(
            conf=SimpleNamespace(get=conf.get, set=conf.__setitem__),
            sparkContext=context,
        )
    )
    return conf


def test_tuning_preserves_user_settings():
    user_conf = dict.fromkeys(
        [*PLANNER_SETTINGS, HASH_JOIN_THRESHOLD_KEY, ADVISORY_PARTITION_SIZE_KEY],
        "chosen",
    )
    user_conf["spark.executor.memory"] = "64g"
    assert get_tuned_settings("yarn", user_conf) == user_conf
    assert get_tuned_settings("yarn", {}).items() >= PLANNER_SETTINGS.items()


@pytest.mark.parametrize(
    ("master", "sizing", "limit_and_target"),
    [
        ("local[16]", {"spark.driver.memory": "48g"}, [32, 32]),
        ("local[16]", {"spark.executor.memory": "48g"}, []),
        (
            "yarn",
            {"spark.executor.memory": "48GB", "spark.executor.cores": "4"},
            [128, 64],
        ),
        ("spark://host:7077", {"spark.executor.memory": "24576"}, [16, 16]),
    ],
)
def test_hash_join_threshold_is_limited_by_task_memory(
    master, sizing, limit_and_target
):
    conf = get_tuned_settings(master, sizing)
    assert [
        int(conf[key]) / MIB
        for key in (HASH_JOIN_THRESHOLD_KEY, ADVISORY_PARTITION_SIZE_KEY)
        if key in conf
    ] == limit_and_target


def test_query_does_not_modify_session_settings(spark, golden):
    untuned_session = spark.newSession()
    reconciliation.daily_variance(untuned_session, golden.path)
    assert [untuned_session.conf.get(key, None) for key in PLANNER_SETTINGS] == [
        None
    ] * len(PLANNER_SETTINGS)


def test_run_concurrently_finishes_other_steps_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
    assert run_concurrently(spark, lambda: "first", lambda: "second") == [
        "first",
        "second",
    ]
