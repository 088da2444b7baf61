"""Streaming file sources over the feeds' landing directory."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from daytally.operators.keys import union_all
from daytally.session import run_concurrently
from daytally.sources import files
from daytally.sources.tables import ARRIVAL_ORDER, Source, Table


@dataclass(frozen=True)
class Inbox:
    """A landing directory with one subdirectory per feed, where a receiver adds Parquet files in arrival order.

    By default, a stream processes the files added since its last run and then stops. With a ``poll_interval``
    such as ``"5 minutes"``, it runs until :meth:`stop` is called or any of the inbox's streams fails.

    Files are processed by modification time, and a backlog is split into batches of about ``batch_bytes`` per feed.
    A stream only tracks files from the last ``memory_days``, so a new file's modification time must not be older.
    """

    spark: SparkSession
    path: str
    poll_interval: str | None = None
    batch_bytes: int = 2**35
    memory_days: int = 90
    _stopping: Event = field(default_factory=Event, init=False, repr=False)

    def stream(self, feed: Table) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        feed_dir = f"{self.path}/{feed.name}"
        files.make_folder(self.spark, feed_dir)
        options = {
            "maxBytesPerTrigger": self.batch_bytes,
            "maxFileAge": f"{self.memory_days}d",
        }
        return (
            self.spark.readStream.schema(feed.ddl).options(**options).parquet(feed_dir)
        )

    def deliver(self, feed: Table, messages_df: DataFrame) -> None:
        """Write messages to a feed as files in arrival order, so that ordering holds across batch boundaries."""
        feed_dir = f"{self.path}/{feed.name}"
        staging_dir = f"{self.path}/_delivery-{uuid4().hex}"
        files.make_folder(self.spark, feed_dir)
        files.make_temporary_folder(self.spark, staging_dir)
        feed.conform(messages_df).repartitionByRange(*ARRIVAL_ORDER).write.mode(
            "append"
        ).parquet(staging_dir)
        for part in sorted(
            files.list_name_suffixes(self.spark, staging_dir, "part-"),
            key=lambda part: int(part.split("-")[0]),
        ):
            # Modification times have millisecond precision and must be unique per file.
            time.sleep(0.001)
            files.move(
                self.spark,
                f"{staging_dir}/part-{part}",
                f"{feed_dir}/part-{part}",
                time.time_ns() // 10**6,
            )

    def consume(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        on_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> None:
        """Call ``on_batch`` for each micro-batch. Delivery is at least once: unfinished batches are reprocessed."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        try:
            query = writer.foreachBatch(
                lambda batch_df, _batch_id: on_batch(batch_df)
            ).start()
            while not query.awaitTermination(1):
                if self._stopping.is_set():
                    query.stop()
        finally:
            # Stop the other streams too, or they would keep polling and mask this stream's failure.
            if self.poll_interval:
                self.stop()

    def stop(self) -> None:
        """Stop all streams reading this inbox. Interrupted batches are reprocessed on the next run."""
        self._stopping.set()

    def replay(
        self, archive: Source, feeds: Sequence[Table], num_deliveries: int
    ) -> Iterator[None]:
        """Replay archived feeds in arrival order, yielding after each delivery.

        The archive's time range is split into ``num_deliveries`` equal intervals. Running the streams after
        each yield rebuilds their tables in batches of a chosen size.
        """
        received_df = union_all(
            archive.read(feed).select("received_at") for feed in feeds
        )
        min_ts, max_ts = received_df.agg(
            *(unix_micros(agg_func("received_at")) for agg_func in (F.min, F.max))
        ).first()
        if min_ts is None:
            return
        bounds = [
            min_ts + (max_ts + 1 - min_ts) * i // num_deliveries
            for i in range(num_deliveries + 1)
        ]
        for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds):
            in_range = (col("received_at") >= start) & (col("received_at") < end)
            run_concurrently(
                self.spark,
                *(
                    partial(self.deliver, feed, archive.read(feed).filter(in_range))
                    for feed in feeds
                ),
            )
            yield
