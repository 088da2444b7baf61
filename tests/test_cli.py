"""End-to-end tests that run CLI commands in sequence against a single store."""

from pathlib import Path

import pytest

from daytally import inventory
from daytally.cli import main
from daytally.jobs import dashboard
from daytally.jobs.full_refresh import check_integrity
from daytally.jobs.outputs import NEW_LOCATION_IDS
from daytally.operators.reconcile import reconcile_source
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.sources.tables import ACTUALS_FEED, FLASH_FEED, LOCATIONS, STORED_TABLES
from daytally.streaming.inbox import Inbox
from daytally.streaming.publishers import ALERTS
from tests.building import make_df, collect_rows, collect_sorted_rows


def test_import_close_query_and_publish(spark, small_dir, tmp_path, caplog):
    store_args = ["--store", str(tmp_path / "store")]
    input_args = ["--input", small_dir]
    assert main(["import-tables", *store_args, *input_args]) == 0
    assert (
        main(
            [
                "close",
                *store_args,
                *input_args,
                "--date",
                "2026-07-20",
                "--daily-folders",
            ]
        )
        == 0
    )
    assert "Validation passed for 2026-07-20" in caplog.text
    assert main(["close", *store_args, *input_args, "--date", "2031-01-01"]) == 3
    assert "Row count mismatch for 2031-01-01" in caplog.text

    statement = "SELECT count(*) AS pairs FROM daily_variance WHERE date = :day"
    assert (
        main(
            [
                "sql",
                statement,
                *store_args,
                "--set",
                "day=2026-07-20",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [(10,)]

    assert main(["publish", *store_args]) == 0
    assert not Store(spark, store_args[1]).read(dashboard.HEADLINES).isEmpty()


def test_prints_long_report_without_truncation(folder_of, tmp_path, capsys):
    location_ids = range(1, 131)
    source = folder_of(
        {
            LOCATIONS: [
                (location_id, f"Club {location_id}", "Port")
                for location_id in location_ids
            ],
            ACTUALS_FEED: [
                (location_id, "2026-07-21", "2026-07-20", location_id, "5000.00", 1)
                for location_id in location_ids
            ],
        }
    )
    options = ["--store", str(tmp_path / "store"), "--input", source.path]
    main(["import-tables", *options])
    assert main(["run-day", *options, "--date", "2026-07-20"]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == [
        "130 anomaly(ies) flagged for 2026-07-20:",
        *(
            f"  - Club {location_id}: 100.00% (over_projection)"
            for location_id in location_ids
        ),
    ]


def test_onboard_backfill_update_variance_and_compact(
    spark, small_dir, tmp_path, capsys
):
    root = str(tmp_path / "store")
    store_args = ["--store", root]
    input_args = ["--input", small_dir]
    for command in ("import-tables", "onboard", "load-sheets"):
        main([command, *store_args, *input_args])
    main(["update-variance", *store_args, "--date", "2026-07-20"])
    main(["backfill-sheets", *store_args])
    main(["update-variance", *store_args, "--date", "2026-07-21"])
    main(["compact", *store_args])
    assert "variance_table/load=2" in capsys.readouterr().out

    statement = "SELECT min(date), count(*) - (SELECT count(*) FROM daily_variance) AS excess FROM variance_table"
    main(["sql", statement, *store_args, "--output", str(tmp_path / "out")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("2025-12-01", 0)
    ]


def test_all_load_commands_preserve_constraints(spark, awkward_dir, tmp_path):
    root = str(tmp_path / "store")
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    store_args = ["--store", root]
    input_args = ["--input", awkward_dir]
    inbox.deliver(
        ACTUALS_FEED,
        make_df(
            spark, ACTUALS_FEED, [(1, "2026-09-02", "2026-09-01", 1, "1.00", 1)] * 2
        ),
    )
    for command in ("refresh", "catch-up", "restate-actuals", "load-members"):
        assert main([command, *store_args, *input_args]) == 0
    main(["roll-plan", *store_args, *input_args, "--date", "2026-09-01", "--as-of"])
    main(["stream-load", *store_args, "--inbox", inbox.path])
    main(["train", *store_args, "--date", "2026-08-01"])

    assert check_integrity(Store(spark, root)).filter("offending_rows > 0").isEmpty()
    remapped_ids = collect_rows(
        Store(spark, root).read(NEW_LOCATION_IDS).filter("location_id = 1"),
        "new_location_id",
    )
    assert (
        collect_rows(
            reconcile_source(Store(spark, root)).filter("date = '2026-09-01'"),
            "location_id",
        )
        == remapped_ids
        == [(2,)]
    )
    assert {table.name for table in inventory.list_tables(Store(spark, root))} == {
        table_dir.name
        for table_dir in Path(root).iterdir()
        if not table_dir.name.startswith("_")
    }


def test_stream_watch_emits_alerts_for_live_and_replayed_plans(
    spark, golden, folder_of, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    root = str(tmp_path / "store")
    archive = folder_of({FLASH_FEED: [(0, "2026-07-31", "2026-08-01", 1, "100.00", 1)]})
    main(["import-tables", "--store", root, "--input", golden.path])
    main(
        [
            "stream-replay",
            "--store",
            root,
            "--inbox",
            inbox.path,
            "--input",
            archive.path,
        ]
    )
    for feed, location_id, revenue in (
        (FLASH_FEED, 2, "100.00"),
        (ACTUALS_FEED, 2, "130.00"),
        (ACTUALS_FEED, 1, "50.00"),
    ):
        inbox.deliver(
            feed,
            make_df(
                spark,
                feed,
                [(location_id, "2026-08-02", "2026-08-01", location_id, revenue, 1)],
            ),
        )
    main(["stream-watch", "--store", root, "--inbox", inbox.path])
    assert collect_sorted_rows(Store(spark, root).read(ALERTS), "message") == [
        ("Harbor Club: 30.00% (over_projection)",),
        ("North Club: -50.00% (under_projection)",),
    ]


def test_predefined_query_accepts_typed_parameters(golden: Folder, capsys):
    main(
        [
            "query",
            "flagged_anomalies",
            "--input",
            golden.path,
            "--set",
            "threshold=100.5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "-101.00" in stdout and "-20.00" not in stdout
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(
            [
                "query",
                "flagged_anomalies",
                "--input",
                golden.path,
                "--set",
                "colour=red",
            ]
        )
