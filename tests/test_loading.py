"""Test raw input loading: deduplication, rejected rows, and idempotent reruns and retries."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from daytally.jobs import full_refresh, loading, restate, variance_table
from daytally.jobs.daily_close import report_anomalies
from daytally.jobs.outputs import (
    ANOMALY_REPORT,
    NEW_LOCATION_IDS,
    RESTATEMENTS,
    SHEET_ROWS,
    VARIANCE_TABLE,
    rejects_of,
)
from daytally.operators.reconcile import reconcile_source
from daytally.plans import loads, streams
from daytally.plans.common import get_expected_sql
from daytally.sources.folder import Folder
from daytally.sources.tables import (
    ACTUALS,
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAILY_FLASH,
    FLASH_FEED,
    LOCATION_FEED,
    LOCATIONS,
    MEMBER_FEED,
    MEMBERS,
    PLAN,
    SHEET_LINES,
)
from tests.building import make_df, collect_rows, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.faults import crash_before_write

ACTUALS_COLUMNS = "date", "location_id", "actual_revenue", "actual_attendance"

MESSAGES = [
    (1, "2026-07-23 01:00", "2026-07-22", 2, None, 90),
    (1, "2026-07-23 01:00", "2026-07-22", 2, None, 90),
    (3, "2026-07-23 02:00", "2026-07-22", 2, "303.00", 90),
    (2, "2026-07-23 02:00", "2026-07-22", 2, "-202.00", 90),
    (0, "2026-07-23 03:00", "2026-07-22", 2, "404.00", 90),
    (4, "2026-07-23 03:00", "2026-07-20", 1, "1150.00", 111),
    (5, "2026-07-23 03:00", "2026-07-21", 1, "1149.95", 100),
    (6, "2026-07-23 03:00", "2026-07-22", 99, "1.00", 1),
    (7, "2026-07-23 03:00", None, 1, "1.00", 1),
    (8, "2026-12-01 00:00", "2000-01-01", 1, "8.00", 8),
]


@pytest.fixture
def messages(spark):
    return make_df(spark, ACTUALS_FEED, MESSAGES)


def test_load_keeps_first_valid_message_and_is_idempotent(store, golden, messages):
    first_load = loading.load_daily_rows(store, ACTUALS, messages)
    loading.load_daily_rows(store, ACTUALS, messages)

    inserted_df = store.read_load(DAILY_ACTUALS, first_load)
    assert collect_sorted_rows(inserted_df, *ACTUALS_COLUMNS) == [
        ("2000-01-01", 1, "8.00", 8),
        ("2026-07-22", 2, "-202.00", 90),
    ]
    assert collect_sorted_rows(store.read(DAILY_ACTUALS)) == collect_sorted_rows(
        golden.read(DAILY_ACTUALS)
    ) + collect_sorted_rows(inserted_df)
    assert collect_sorted_rows(
        store.read(rejects_of(ACTUALS_FEED)), "feed_id", "reason"
    ) == [
        (1, "actual_revenue: not_null"),
        (6, "location_id: reference"),
        (7, "date: not_null"),
    ]


def test_ingested_rows_get_new_unique_ids(spark, awkward_dir):
    actuals_df = loads.ingest_actuals(spark, awkward_dir)
    expected_sql = f"FROM ({get_expected_sql(streams.stream_ingest)}) WHERE table_name = 'daily_actuals'"
    assert_matches_sql(
        ACTUALS.stackable(actuals_df.select(*ACTUALS_COLUMNS)),
        expected_sql,
        awkward_dir,
    )
    assert_matches_sql(
        actuals_df.filter("NOT inserted").drop("inserted"),
        "FROM daily_actuals",
        awkward_dir,
    )
    ids, inserted_flags = zip(*collect_sorted_rows(actuals_df, "id", "inserted"))
    assert len(set(ids)) == len(ids)
    assert list(inserted_flags) == sorted(inserted_flags)


@pytest.mark.parametrize("failing_write", [1, 2])
def test_restatement_preserves_ids_and_is_recorded_once_after_crash(
    store, messages, failing_write
):
    with crash_before_write(DAILY_ACTUALS, failing_write):
        restate.restate_actuals(store, messages)
    restate.restate_actuals(store, messages)
    assert restate.restate_actuals(store, messages).isEmpty()

    rows = collect_sorted_rows(store.read(DAILY_ACTUALS))
    assert rows[0] == (1, "2026-07-20", 1, "1150.00", 111)
    assert sorted(row[1:] for row in rows[8:]) == [
        ("2000-01-01", 1, "8.00", 8),
        ("2026-07-22", 2, "404.00", 90),
    ]
    assert len({row[0] for row in rows}) == 10
    assert collect_rows(
        store.read(RESTATEMENTS), "id", "previous_attendance", "actual_attendance"
    ) == [(1, 110, 111)]
    assert set(
        collect_rows(store.read_with_load(DAILY_ACTUALS, [date(2026, 7, 21)]), "load")
    ) == {(0,)}


def test_variance_table_matches_full_recompute_after_crash_and_rerun(
    spark, store, messages
):
    variance_table.rebuild(store)
    batch = {
        ACTUALS: messages,
        PLAN: make_df(
            spark, FLASH_FEED, [(1, "2026-08-01", "2026-07-22", 3, "450.00", 9)]
        ),
    }
    with crash_before_write(VARIANCE_TABLE):
        variance_table.apply_load(store, batch, date(2026, 8, 1))
    for month in (8, 9):
        variance_table.apply_load(store, batch, date(2026, month, 1))

    variance_df = store.read_with_load(VARIANCE_TABLE)
    columns = list(VARIANCE_TABLE.columns)[:-1]
    assert collect_sorted_rows(variance_df, *columns) == collect_sorted_rows(
        reconcile_source(store), *columns
    )
    assert collect_sorted_rows(
        variance_df.filter("load > 1"), "location_id", "added_in"
    ) == [(2, "2026-08-01"), (3, "2026-08-01")]


def test_variance_table_reflects_restatement_retried_after_crash(spark, store):
    corrections = [
        (1, "2026-08-01", "2026-07-20", 2, "990.00", 90),
        (2, "2026-08-01", "2026-07-22", 2, "5.00", 1),
    ]
    variance_table.rebuild(store)
    with crash_before_write(DAILY_ACTUALS):
        restate.restate_actuals(store, make_df(spark, ACTUALS_FEED, corrections))
    restate.restate_actuals(store, make_df(spark, ACTUALS_FEED, corrections))
    variance_table.update(store, date(2026, 8, 1))

    columns = list(VARIANCE_TABLE.columns)[:-1]
    assert collect_sorted_rows(
        store.read(VARIANCE_TABLE), *columns
    ) == collect_sorted_rows(reconcile_source(store), *columns)


def test_onboarding_ignores_renames_and_rejects_invalid_rows(spark, store):
    feed_rows = [
        (1, "2026-08-01", 1, "Renamed", "Port"),
        (2, "2026-08-01", 9, "x" * 101, "Port"),
        (3, "2026-08-02", 9, " North Club", "Port"),
        (4, "2026-08-03", 9, "Later", "Port"),
    ]
    for _ in range(2):
        loading.onboard_locations(store, make_df(spark, LOCATION_FEED, feed_rows))
    names = collect_sorted_rows(store.read(LOCATIONS), "id", "name")
    assert names == [
        (1, "North Club"),
        (2, "Harbor Club"),
        (3, "North Club"),
        (9, " North Club"),
    ]
    assert collect_rows(store.read(rejects_of(LOCATION_FEED)), "feed_id", "reason") == [
        (2, "name: length")
    ]


def test_rows_rejected_before_onboarding_are_reloaded_once(spark, store, messages):
    loading.load_daily_rows(store, ACTUALS, messages)
    loading.onboard_locations(
        store,
        make_df(spark, LOCATION_FEED, [(1, "2026-08-01", 99, "New Club", "Port")]),
    )
    first_df, second_df = (
        store.read_load(DAILY_ACTUALS, loading.readmit_rejects(store, ACTUALS))
        for _ in range(2)
    )
    assert collect_rows(first_df, *ACTUALS_COLUMNS) == [("2026-07-22", 99, "1.00", 1)]
    assert second_df.isEmpty()
    assert store.read(rejects_of(ACTUALS_FEED)).count() == 3


# Synthetic sign-up payloads, some deliberately malformed, with the expected outcome and status of each.
SIGN_UPS = [
    ('{"join_date": "2026-08-30"}', "loaded", "active"),
    ('{"join_date": "2026-08-30"}', "loaded", "active"),
    ('{"join_date": "2026-08-30", "status": ""}', "loaded", ""),
    ('{"join_date": "2026-08-30", "status": "5"}', "loaded", "5"),
    ('{"join_date": "2026-08-30", "status": "null"}', "loaded", "null"),
    (
        '{"join_date": "2026-08-30", "status": "' + "\\ud83c\\udfca" * 20 + '"}',
        "loaded",
        "\U0001f3ca" * 20,
    ),
    (
        '{"join_date": "2026-08-30", "Status": 1, "unread": "x", "by": {"status": null}}',
        "loaded",
        "active",
    ),
    (
        '{"join_date": 1, "status": null, "join\\u005fdate": "2026-08-30", "status": "a "}',
        "loaded",
        "a ",
    ),
    (
        '{"status": {"a": 1, "a": 2}, "join_date": "2026-08-30", "status": "b"}',
        "loaded",
        "b",
    ),
    (
        '{"join_date": "2026-08-30", "by": '
        + '[{"a": ' * 1_100
        + '"]"'
        + "}]" * 1_100
        + "}",
        "loaded",
        "active",
    ),
    (
        '{"join_date": "2026-08-30", "status": "c", "n": ' + "9" * 12_000 + "}",
        "loaded",
        "c",
    ),
    (
        '{"join_date": "2026-08-30", "status": ' + "[" * 1_100 + "]" * 1_100 + "}",
        "bad_status",
        None,
    ),
    (
        '{"join_date": "2026-08-30", "by": ' + "[" * 1_100 + "1," + "]" * 1_100 + "}",
        "bad_payload",
        None,
    ),
    (
        '{"join_date": "2026-08-30", "by": ' + "[" * 1_100 + "]" * 1_100 + "}{}",
        "bad_payload",
        None,
    ),
    (
        '{"join_date": "2026-08-30", "by": ' + "[" * 1_100 + "]" * 1_099 + "}",
        "bad_payload",
        None,
    ),
    ('{"join_date": "2026-08-30", "status": "a", "status": null}', "bad_status", None),
    ('{"join_date": "2026-08-30", "status": 5}', "bad_status", None),
    ('{"join_date": "2026-08-30", "status": true}', "bad_status", None),
    ('{"join_date": "2026-08-30", "status": ["active"]}', "bad_status", None),
    ('{"status": {"a": 1, "a": 2}, "join_date": "2026-08-30"}', "bad_status", None),
    ('{"join_date": "2026-08-30", "status": "' + "x" * 21 + '"}', "bad_status", None),
    ('{"join_date": "2026-02-30", "status": null}', "bad_date", None),
    ('{"join_date": "2026-08-30", "join_date": null}', "bad_date", None),
    ('{"join_date": 20260830}', "bad_date", None),
    ('{"by": {"join_date": "2026-08-30"}}', "bad_date", None),
    ('{"join_date": "2026-08-30"} x', "bad_payload", None),
    ('[{"join_date": "2026-08-30"}]', "bad_payload", None),
    ('{"join_date": "2026-08-30", "status": "acti', "bad_payload", None),
    ("", "bad_payload", None),
    (None, "bad_payload", None),
]


def test_sign_ups_are_loaded_as_members_exactly_once(spark, store):
    store.append(MEMBERS, make_df(spark, MEMBERS, [(500, 1, "2025-01-01", "frozen")]))
    rows = [
        (feed_id, "2026-09-01", 1, payload)
        for feed_id, (payload, *_) in enumerate(SIGN_UPS)
    ]
    rows += [(100, "2026-09-01", 99, "{"), (101, "2026-09-01", None, SIGN_UPS[0][0])]
    messages_df = make_df(spark, MEMBER_FEED, rows * 2)
    with crash_before_write(MEMBERS):
        loading.load_members(store, messages_df)
    loading.load_members(store, messages_df)
    result_df = loading.load_members(store, messages_df)

    outcomes = [
        row[1:]
        for row in collect_sorted_rows(result_df, "feed_id", "outcome", "status")
    ]
    assert (
        outcomes == [sign_up[1:] for sign_up in SIGN_UPS] + [("bad_location", None)] * 2
    )
    loaded = collect_sorted_rows(
        result_df.filter("outcome = 'loaded'"),
        "member_id",
        "location_id",
        "join_date",
        "status",
    )
    assert collect_sorted_rows(store.read(MEMBERS)) == [
        (500, 1, "2025-01-01", "frozen"),
        *loaded,
    ]
    assert len({member[0] for member in loaded}) == len(loaded)
    rejected = collect_sorted_rows(
        result_df.filter("outcome != 'loaded'"), "feed_id", "outcome"
    )
    assert (
        collect_sorted_rows(store.read(rejects_of(MEMBER_FEED)), "feed_id", "reason")
        == rejected
    )


def test_empty_member_feed_adds_no_members(spark, store):
    assert loading.load_members(store, make_df(spark, MEMBER_FEED, [])).isEmpty()
    assert store.read(MEMBERS).isEmpty()


def test_sheet_lines_are_parsed_or_rejected_unmodified(spark, store):
    lines = [
        (1, 1, "a.csv", " 2025-12-01 ,10.005,+07,-3,4"),
        (2, None, "a.csv", "2025-12-02,n/a,1,1,1"),
    ]
    for _ in range(2):
        loading.load_sheet_lines(store, make_df(spark, SHEET_LINES, lines))
    assert collect_rows(store.read(SHEET_ROWS)) == [
        (1, 1, "2025-12-01", "10.01", 7, "-3.00", 4)
    ]
    reason = "missing or unreadable: location_id, projected_revenue"
    assert collect_rows(store.read(rejects_of(SHEET_LINES))) == [(*lines[1], reason)]


def test_backfill_inserts_first_line_per_missing_key(spark, store):
    lines = [
        (2, 2, "a.csv", "2026-07-22,8,8,9,9"),
        (1, 2, "a.csv", "2026-07-22,1,1,2,2"),
        (3, 99, "b.csv", "2026-07-22,1,1,1,1"),
        (4, 1, "c.csv", "2025-12-01,3,3,4,4"),
    ]
    loading.load_sheet_lines(store, make_df(spark, SHEET_LINES, lines))
    with crash_before_write(DAILY_ACTUALS):
        loading.backfill_from_sheets(store)
    loading.backfill_from_sheets(store)

    plan, actuals = (
        collect_sorted_rows(store.read(side.table).filter("id > 8").drop("id"))
        for side in (PLAN, ACTUALS)
    )
    assert plan == [("2025-12-01", 1, "3.00", 3)]
    assert actuals == [("2025-12-01", 1, "4.00", 4), ("2026-07-22", 2, "2.00", 2)]


def test_full_refresh_replaces_all_existing_data(store, folder_of):
    raw_source = folder_of(
        {
            LOCATION_FEED: [
                (1, "2026-08-01", 70, "B", "Port"),
                (2, "2026-08-02", 30, "A", "Port"),
            ],
            MEMBERS: [
                (9, 70, "2025-01-01", "active"),
                (8, 30, "2025-01-02", ""),
                (7, 1, "2025-01-03", "x"),
            ],
            FLASH_FEED: [
                (i, "2026-08-01", "2026-09-01", old_id, "1.00", i)
                for i, old_id in enumerate((70, 70, 30, 1))
            ],
        }
    )
    report_anomalies(store, [date(2026, 7, 20)])
    with crash_before_write(DAILY_FLASH):
        full_refresh.full_refresh(store, raw_source)
    row_counts = full_refresh.full_refresh(store, raw_source)

    assert row_counts == {
        "locations": 2,
        "members": 2,
        "daily_flash": 2,
        "daily_actuals": 0,
    }
    assert collect_sorted_rows(store.read(LOCATIONS)) == [
        (1, "A", "Port"),
        (2, "B", "Port"),
    ]
    assert collect_sorted_rows(store.read(NEW_LOCATION_IDS)) == [(30, 1), (70, 2)]
    assert collect_sorted_rows(store.read(MEMBERS)) == [
        (1, 1, "2025-01-02", ""),
        (2, 2, "2025-01-01", "active"),
    ]
    assert collect_sorted_rows(store.read(DAILY_FLASH)) == [
        (1, "2026-09-01", 1, "1.00", 2),
        (2, "2026-09-01", 2, "1.00", 0),
    ]
    assert collect_rows(store.read(rejects_of(MEMBERS)), "id", "reason") == [
        (7, "location_id: reference")
    ]
    assert collect_rows(store.read(rejects_of(FLASH_FEED)), "feed_id") == [(3,)]
    assert store.read(ANOMALY_REPORT).isEmpty()


def test_full_refresh_with_missing_input_does_not_truncate_tables(
    spark, store, tmp_path
):
    for table in (LOCATION_FEED, MEMBERS, FLASH_FEED):
        make_df(spark, table, []).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    with pytest.raises(AnalysisException, match="actuals_feed"):
        full_refresh.full_refresh(store, Folder(spark, str(tmp_path)))
    assert store.read(LOCATIONS).count() == 3


def test_import_with_constraint_violations_writes_nothing(store, folder_of):
    duplicate_key_rows = [
        (1, "2026-07-20", 5, "1.00", 1),
        (2, "2026-07-20", 5, None, 1),
    ]
    invalid_source = folder_of(
        {
            LOCATIONS: [(1, "x" * 101, "Port"), (1, "A", "Port")],
            DAILY_FLASH: duplicate_key_rows,
        }
    )
    with pytest.raises(ValueError, match="constraints") as exc_info:
        full_refresh.import_tables(store, invalid_source)
    assert str(exc_info.value).endswith(
        "(daily_flash not_null: 1, daily_flash reference: 2, daily_flash unique_day: 2, "
        "locations bounds: 1, locations unique_id: 2)."
    )
    assert store.last_load(LOCATIONS) == 0
