"""Tests for the table store and scratch storage."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error
from daytally.sources import files
from daytally.sources.scratch import materialize
from daytally.sources.store import ConcurrentWriteError, Store
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, LOCATIONS, STORED_TABLES
from tests.building import make_df, collect_sorted_rows
from tests.plans import get_plan

FIRST_DATE = date(2026, 7, 20)


def make_flash_df(spark, *keys):
    return make_df(
        spark, DAILY_FLASH, [(row_id, day, 1, "5.00", 5) for row_id, day in keys]
    )


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def make_fake_cluster_session():
    """Return a fake cluster session with no shared checkpoint directory configured."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Store(spark, str(tmp_path)).read(DAILY_FLASH)
    assert df.isEmpty()
    assert dict(df.dtypes) == DAILY_FLASH.columns


def test_append_adds_to_base_without_changing_earlier_snapshots(spark, store):
    snapshot_df = store.read(DAILY_FLASH)
    load_number = store.append(DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01")))
    assert ids(store.read(DAILY_FLASH)) == list(range(1, 10))
    assert ids(store.read_load(DAILY_FLASH, load_number)) == [9]
    assert snapshot_df.count() == 8


def test_replace_can_read_from_target_table_and_deletes_no_files(spark, store):
    store.append(
        DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01"), (10, "2026-09-01"))
    )
    paths_before = set(Path(store.root).rglob("*"))
    assert ids(
        store.replace(DAILY_FLASH, store.read(DAILY_FLASH).filter("id IN (1, 10)"))
    ) == [1, 10]
    assert paths_before <= set(Path(store.root).rglob("*"))
    assert [
        path.split("daily_flash/")[1] for path in store.superseded(DAILY_FLASH)
    ] == ["load=1"]


def test_replace_dates_preserves_other_dates_and_later_appends(spark, store):
    store.append(
        DAILY_FLASH, make_flash_df(spark, (9, "2026-07-21"), (10, "2026-07-23"))
    )
    store.replace_dates(
        DAILY_FLASH,
        [FIRST_DATE, date(2026, 7, 21)],
        make_flash_df(spark, (1, "2026-07-20"), (4, "2026-07-21")),
    )
    store.append(DAILY_FLASH, make_flash_df(spark, (11, "2026-07-21")))
    store.replace_dates(
        DAILY_FLASH, [FIRST_DATE], make_flash_df(spark, (2, "2026-07-20"))
    )
    assert ids(store.read(DAILY_FLASH)) == [2, 4, 7, 8, 10, 11]
    assert ids(store.read(DAILY_FLASH, [date(2026, 7, 21)])) == [4, 11]


def test_clear_also_hides_base_rows(store):
    store.clear(DAILY_FLASH)
    assert store.read(DAILY_FLASH).isEmpty()
    assert store.last_id(DAILY_FLASH) == 0


def test_reads_ignore_failed_and_uncommitted_writes(spark, store):
    failing_df = (
        make_flash_df(spark, (9, "2026-08-01"))
        .repartition(2)
        .withColumn("id", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(DAILY_FLASH, failing_df)
    make_flash_df(spark, (9, "2026-08-01")).write.parquet(
        f"{store.root}/daily_flash/load=2/period=2026-08-01"
    )
    assert store.read(DAILY_FLASH).count() == 8
    assert store.append(DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01"))) == 3
    assert store.read(DAILY_FLASH).count() == 9


def test_write_fails_when_concurrent_write_commits_first(spark, store, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, path):
        monkeypatch.undo()
        original_write(writer, path)
        store.append(DAILY_FLASH, make_flash_df(spark, (10, "2026-08-01")))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="Another job"):
        store.append(DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01")))
    assert ids(store.read(DAILY_FLASH, [date(2026, 8, 1)])) == [10]


def test_job_write_fails_when_table_changed_since_read(spark, store):
    job_store = store.for_job()
    df = make_flash_df(spark, (9, "2026-08-01"))
    new_rows_df = df.join(job_store.read(DAILY_FLASH), "id", "left_anti")
    store.append(DAILY_FLASH, df)
    with pytest.raises(ConcurrentWriteError):
        job_store.append(DAILY_FLASH, new_rows_df)
    assert ids(store.read(DAILY_FLASH, [date(2026, 8, 1)])) == [9]


def test_append_accesses_few_extra_paths_after_thousands_of_loads(
    spark, store, monkeypatch
):
    def append_and_record_paths(row_id):
        accessed_paths = []
        original_locate = files._locate
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_locate",
                lambda spark, path: accessed_paths.append(path)
                or original_locate(spark, path),
            )
            store.for_job().append(
                DAILY_FLASH, make_flash_df(spark, (row_id, "2026-08-01"))
            )
        return accessed_paths

    early_paths = append_and_record_paths(9)
    markers_dir = Path(store.root, "daily_flash", "_markers")
    for load_number in range(2, 2_001):
        (markers_dir / str(load_number)).write_text(
            (markers_dir / "1")
            .read_text()
            .replace('"number": 1', f'"number": {load_number}')
        )
    late_paths = append_and_record_paths(10)
    assert len(late_paths) <= len(early_paths) + 24
    assert not {str(markers_dir), str(markers_dir.parent)} & set(late_paths)
    assert ids(store.read(DAILY_FLASH, [date(2026, 8, 1)])) == [9, 10]


def test_empty_replacement_deletes_date_without_join_on_read(spark, store):
    store.append(
        DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01")), progress={"seen": 1}
    )
    store.replace_dates(DAILY_FLASH, [FIRST_DATE], make_flash_df(spark))
    assert ids(store.read(DAILY_FLASH)) == [4, 5, 6, 7, 8, 9]
    assert "Join" not in get_plan(store.read(DAILY_FLASH))
    assert store.progress(DAILY_FLASH) == {"seen": 1}


def test_reading_by_date_supports_monthly_and_daily_partitions(spark, store):
    store.append(
        DAILY_FLASH,
        make_flash_df(spark, (9, "2026-08-01"), (10, "2026-08-02"), (11, None)),
    )
    daily_store = replace(store, daily_folders=True)
    daily_store.append(
        DAILY_FLASH,
        make_flash_df(
            spark, (12, "2026-08-01"), (13, "2026-08-02"), (14, "1582-10-10")
        ),
    )
    assert ids(
        store.read(DAILY_FLASH, [date(2026, 8, 2), date(1582, 10, 10), None])
    ) == [10, 11, 13, 14]
    assert ids(store.read(DAILY_FLASH, [])) == []


def test_last_id_returns_max_id_after_empty_loads_and_replaced_dates(spark, store):
    assert store.last_id(DAILY_FLASH) == 8
    for row_id in (20, 30):
        store.append(DAILY_FLASH, make_flash_df(spark, (row_id, f"2026-08-{row_id}")))
    assert store.last_id(DAILY_FLASH) == 30
    store.append(DAILY_FLASH, make_flash_df(spark))
    store.replace_dates(
        DAILY_FLASH, [FIRST_DATE], make_flash_df(spark, (1, "2026-07-20"))
    )
    assert store.last_id(DAILY_FLASH) == 30


def test_read_between_spans_months_and_partition_granularities(spark, store):
    store.append(
        DAILY_FLASH,
        make_flash_df(spark, (9, "2026-07-21"), (10, "2026-07-31"), (11, "2026-08-03")),
    )
    replace(store, daily_folders=True).append(
        DAILY_FLASH, make_flash_df(spark, (12, "2026-08-02"), (13, None))
    )
    assert ids(
        store.read_between(DAILY_FLASH, date(2026, 7, 22), date(2026, 8, 2))
    ) == [7, 8, 10, 12]


def test_progress_is_committed_atomically_with_rows(spark, store):
    assert store.progress(DAILY_FLASH) == {}
    first_load = store.append(
        DAILY_FLASH, make_flash_df(spark, (9, "2026-08-01")), progress={"seen": 1}
    )
    failing_df = (
        make_flash_df(spark, (10, "2026-08-02"))
        .repartition(2)
        .withColumn("id", raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        store.append(DAILY_FLASH, failing_df, progress={"seen": 2})
    assert store.progress(DAILY_FLASH) == {"seen": 1}
    assert store.read_after(DAILY_FLASH, first_load).isEmpty()


def test_compaction_reduces_file_count_and_preserves_rows_and_progress(spark, store):
    store.replace_dates(
        DAILY_FLASH, [FIRST_DATE], make_flash_df(spark, (1, "2026-07-20"))
    )
    store.append(
        DAILY_FLASH, make_flash_df(spark, (9, "2026-07-23")), progress={"seen": 5}
    )
    rows_before = collect_sorted_rows(store.read(DAILY_FLASH))
    for _ in range(2):
        store.compact(DAILY_FLASH)
    assert collect_sorted_rows(store.read(DAILY_FLASH)) == rows_before
    assert (store.progress(DAILY_FLASH), store.last_id(DAILY_FLASH)) == ({"seen": 5}, 9)
    assert (
        len(store.read(DAILY_FLASH).inputFiles()),
        len(store.superseded(DAILY_FLASH)),
    ) == (1, 2)


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
