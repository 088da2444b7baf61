"""Versioned Parquet storage for the tables that jobs write.

Every write is an ordinary Spark write into a new, numbered directory, called a load::

    ROOT/daily_actuals/load=12/period=2026-07-01/part-....parquet

A load is committed once the table's next commit marker, ``ROOT/daily_actuals/_markers/N``, references it. A failed
job therefore leaves its table unchanged, and a table can be overwritten from a scan of itself. Files are never
modified or deleted. Only the latest marker is read, so neither reads nor writes list the table's history.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, greatest, when

from daytally.functions.dates import (
    Dates,
    calendar_date_or_null,
    date_literal,
    is_in_dates,
    is_between,
    is_in_calendar_range,
    month_start,
)
from daytally.functions.exact import array_literal
from daytally.operators.keys import union_all
from daytally.session import get_shuffle_partitions
from daytally.sources import files
from daytally.sources.tables import STORED_TABLES, Source, Table

# Spark's partition value for rows whose date is null or outside the supported calendar range.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The commit marker already signals that a load is complete, so Spark's _SUCCESS file is redundant.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Number of output files allowed beyond one per task before a shuffle to merge them is worthwhile.
MAX_EXTRA_FILES = 1_000

# A writer's input offsets. They are committed atomically with the rows and retained until overwritten.
Progress = Mapping[str, int | str]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has written to a table since this job read it. This job's write is not committed."""


@dataclass(frozen=True)
class _CommitMarker:
    number: int = 0
    load: int = 0
    has_base: bool = True
    loads_by_period: dict[str, list[int]] = field(default_factory=dict)
    # Maps each date to the load that last overwrote it. That date's rows in earlier loads are superseded.
    rewritten: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None
    progress: Progress = field(default_factory=dict)


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root directory.

    If ``base`` is set, it supplies the initial contents of the four stored tables as load 0, without copying.
    Tables with a ``date`` column are sorted by date and partitioned by month, or by day with ``daily_folders``.
    Daily partitioning is worthwhile once a single day fills whole files.
    """

    spark: SparkSession
    root: str
    base: Source | None = None
    daily_folders: bool = False
    _seen: dict[str, _CommitMarker] | None = field(
        default=None, repr=False, compare=False
    )

    def for_job(self) -> "Store":
        """Return a job-scoped view that snapshots each table on first access and includes the job's own writes.

        A job's writes depend on its reads, so a write raises :class:`ConcurrentWriteError` if another job has
        written to the table since the snapshot.
        """
        return self if self._seen is not None else replace(self, _seen={})

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``dates``. Later writes don't affect the result."""
        return self.read_with_load(table, dates).drop("load")

    def read_with_load(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Like :meth:`read`, but include a ``load`` column identifying the load that wrote each row."""
        if dates is None:
            return self._rows(table, lambda load, period: True)
        periods = {
            _partition_value(start)
            for day in dates
            for start in (day, day and day.replace(day=1))
        }
        return self._rows(
            table, lambda load, period: period in periods or not load
        ).filter(is_in_dates("date", dates))

    def read_between(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read the rows in an inclusive date range. None leaves that end unbounded."""
        lower = (start or date.min).replace(day=1).isoformat()
        upper = (end or date.max).isoformat()
        df = self._rows(
            table,
            lambda load, period: period == _DEFAULT_PARTITION
            or lower <= period <= upper,
        )
        return df.filter(is_between("date", start, end)).drop("load")

    def read_load(self, table: Table, load_number: int) -> DataFrame:
        """Read the rows written by one load, excluding any that have been superseded."""
        return self._rows(table, lambda load, period: load == load_number).drop("load")

    def read_after(self, table: Table, load_number: int) -> DataFrame:
        """Read the rows written after the given load."""
        return self._rows(table, lambda load, period: load > load_number).drop("load")

    def append(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        progress: Progress | None = None,
    ) -> int:
        """Append rows and return the new load number.

        Set ``arranged`` to skip the rebalance shuffle if ``df`` is already suitably partitioned for writing.
        """
        return self._write(table, df, self._marker(table), arranged, progress)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self.read_load(
            table, self._write(table, df, self._emptied(table), arranged, progress)
        )

    def replace_dates(
        self,
        table: Table,
        dates: Dates,
        df: DataFrame,
        arranged: bool = False,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Overwrite ``dates`` with ``df``, which may be empty, and return the rows read back from storage."""
        return self.read_load(
            table,
            self._write(table, df, self._marker(table), arranged, progress, dates),
        )

    def leaves_few_files(self, dates: Dates) -> bool:
        """Return whether these dates produce few enough files to be written as ``arranged``.

        Assumes the worst case, in which every task writes one file per partition directory.
        """
        partitions = {
            day if self.daily_folders else day.replace(day=1) for day in dates if day
        }
        return (len(partitions) - 1) * get_shuffle_partitions(
            self.spark
        ) <= MAX_EXTRA_FILES

    def clear(self, table: Table) -> None:
        """Truncate a table and reset its progress."""
        self._mark(table, replace(self._emptied(table), progress={}))

    def compact(
        self, table: Table, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact a table's loads into one to reduce the directories and files that readers must access."""
        job_store = self.for_job()
        marker = self._marker(table)
        if marker.rewritten or len(_get_active_loads(marker)) > 1:
            job_store.replace(table, merge(job_store.read(table)))

    def superseded(self, table: Table) -> list[str]:
        """List earlier load directories that the table no longer references, for a retention policy to expire."""
        marker = self._marker(table)
        loads = files.list_name_suffixes(
            self.spark, f"{self.root}/{table.name}", "load="
        )
        inactive_loads = sorted(set(map(int, loads)) - _get_active_loads(marker))
        return [
            self._folder(table, load) for load in inactive_loads if load < marker.load
        ]

    def written(self) -> list[str]:
        """List the names of the tables that have been written to."""
        return files.list_name_suffixes(self.spark, self.root)

    def last_load(self, table: Table) -> int:
        """Return the table's latest committed load number, or 0 if it has never been written."""
        return self._marker(table).load

    def progress(self, table: Table) -> Progress:
        """Return the table's last committed ``progress``."""
        return self._marker(table).progress

    def last_id(self, table: Table) -> int:
        """Return the maximum ``id``, or 0 if the table is empty. Assumes ids increase with every append."""
        cached_id = self._marker(table).last_id
        return (
            cached_id
            if cached_id is not None
            else self.read(table).agg(F.max("id")).first()[0] or 0
        )

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, inside the store so that offsets and data are kept or lost together."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _folder(self, table: Table, load: int) -> str:
        return f"{self.root}/{table.name}/load={load}"

    def _claim(self, load_dir: str) -> bool:
        return not files.exists(self.spark, load_dir) and files.create(
            self.spark, f"{load_dir}/_CLAIMED"
        )

    def _marker(self, table: Table) -> _CommitMarker:
        cache = {} if self._seen is None else self._seen
        marker_dir = f"{self.root}/{table.name}/_markers"
        if table.name not in cache:
            version = files.find_last_file_number(self.spark, marker_dir)
            fields = (
                json.loads(files.read_text(self.spark, f"{marker_dir}/{version}"))
                if version
                else {}
            )
            cache.setdefault(table.name, _CommitMarker(**fields))
        return cache[table.name]

    def _emptied(self, table: Table) -> _CommitMarker:
        return replace(
            self._marker(table),
            has_base=False,
            loads_by_period={},
            rewritten={},
            last_id=0,
        )

    def _mark(self, table: Table, marker: _CommitMarker) -> None:
        marker = replace(marker, number=marker.number + 1)
        path = f"{self.root}/{table.name}/_markers/{marker.number}"
        if not files.create_text_atomically(self.spark, path, json.dumps(vars(marker))):
            raise ConcurrentWriteError(
                f"Another job has written to {table.name} meanwhile. Run this one again."
            )
        if self._seen is not None:
            self._seen[table.name] = marker

    def _rows(
        self, table: Table, partition_filter: Callable[[int, str], bool]
    ) -> DataFrame:
        marker = self._marker(table)
        paths = [
            self._folder(table, load) + f"/period={period}" * ("date" in table.columns)
            for period, loads in marker.loads_by_period.items()
            for load in loads
            if partition_filter(load, period)
        ]
        reader = self.spark.read.schema(f"{table.ddl}, load int")
        dfs = []
        if (
            self.base
            and table in STORED_TABLES
            and marker.has_base
            and partition_filter(0, _DEFAULT_PARTITION)
        ):
            dfs.append(self.base.read(table).selectExpr("*", "0 AS load"))
        if paths:
            dfs.append(
                reader.option("basePath", f"{self.root}/{table.name}")
                .parquet(*paths)
                .drop("period")
            )
        df = union_all(dfs or [reader.parquet().filter("false")])
        return (
            df.filter(col("load") >= _first_valid_load(marker.rewritten))
            if marker.rewritten
            else df
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        prev_marker: _CommitMarker,
        arranged: bool,
        progress: Progress | None,
        dates: Dates = (),
    ) -> int:
        load = prev_marker.load + 1
        while not self._claim(self._folder(table, load)):
            load += 1
        load_dir = self._folder(table, load)
        df = table.conform(df)
        if "date" in table.columns:
            # Rebalancing coalesces low-volume dates into one task and splits skewed dates across several.
            df = df if arranged else df.hint("rebalance", "date")
            day = calendar_date_or_null("date")
            df = df.withColumn(
                "period", day if self.daily_folders else month_start(day)
            )
            writer = df.sortWithinPartitions("period", "date").write.partitionBy(
                "period"
            )
            writer.mode("append").options(**_NO_SUCCESS_FILE_OPTIONS).parquet(load_dir)
            periods = files.list_name_suffixes(self.spark, load_dir, "period=")
        else:
            (df if arranged else df.hint("rebalance")).write.mode("append").options(
                **_NO_SUCCESS_FILE_OPTIONS
            ).parquet(load_dir)
            periods = [_DEFAULT_PARTITION]
        last_id = prev_marker.last_id
        if "id" in table.columns and periods and not dates:
            max_id = (
                self.spark.read.schema("id bigint")
                .parquet(load_dir)
                .agg(F.max("id"))
                .first()[0]
            )
            last_id = last_id if max_id is None else max(max_id, last_id or 0)
        updated_periods = {
            period: [*prev_marker.loads_by_period.get(period, ()), load]
            for period in periods
        }
        marker = replace(
            prev_marker,
            load=load,
            loads_by_period=prev_marker.loads_by_period | updated_periods,
            rewritten=prev_marker.rewritten | {str(day or ""): load for day in dates},
            last_id=last_id,
            progress=dict(progress or prev_marker.progress),
        )
        self._mark(table, marker)
        return load


def _first_valid_load(rewritten: Mapping[str, int]) -> Column:
    """Return the load that last overwrote each row's date, or 0. Uses one array lookup for any number of dates."""
    by_date = {date.fromisoformat(day): load for day, load in rewritten.items() if day}
    start = min(by_date, default=date.max)
    end = max(by_date, default=date.max)
    loads = array_literal(
        [
            by_date.get(start + timedelta(days), 0)
            for days in range((end - start).days + 1)
        ],
        "int",
    )
    out_of_range_load = when(
        is_in_dates("date", [None]), rewritten.get("", 0)
    ).otherwise(0)
    return greatest(
        get(loads, datediff("date", date_literal(start))), out_of_range_load
    )


def _get_active_loads(marker: _CommitMarker) -> set[int]:
    return {load for loads in marker.loads_by_period.values() for load in loads}


def _partition_value(day: date | None) -> str:
    return day.isoformat() if is_in_calendar_range(day) else _DEFAULT_PARTITION
