"""Find the stored rows that may share a key with a batch, without shuffling the full history.

Most rows in a batch belong to a few recent dates, but late-arriving rows are spread across many older ones. Joining
against all stored rows for those dates would shuffle most of the table to match only a few keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, unix_date

from daytally.functions.dates import calendar_date_or_null
from daytally.sources.store import Store
from daytally.sources.tables import Table

# Maximum size of the Bloom filter in 64-bit words, regardless of batch size.
FILTER_WORDS = 2**21
# Target rows per word for the date with the most rows, subject to that cap. Every date gets the same number of words.
ROWS_PER_WORD = 16


@dataclass(frozen=True)
class Footprint:
    """A batch's ``rows``, the ``dates`` they cover, and the maximum row count per date (``busiest``)."""

    rows: DataFrame
    dates: Sequence[date | None]
    busiest: int

    @classmethod
    def of(cls, batch_df: DataFrame) -> "Footprint":
        """Count a batch's rows per date. The collect is bounded, as dates outside the calendar range map to None."""
        counts = dict(batch_df.groupBy(calendar_date_or_null("date")).count().collect())
        return cls(batch_df, list(counts), max(counts.values(), default=0))

    def stored_rows(self, store: Store, table: Table) -> DataFrame:
        """Return all rows of a daily table that match the batch's keys, possibly with false positives.

        Stored rows are checked against a broadcast Bloom filter of the keys during the scan. Each date has its own
        words, so a high-volume date that saturates them doesn't raise the false positive rate for sparse dates.
        """
        words_per_date = max(
            min(self.busiest // ROWS_PER_WORD, FILTER_WORDS // max(len(self.dates), 1)),
            1,
        )
        epoch_day = coalesce(
            unix_date(calendar_date_or_null("date")), lit(-(2**31))
        ).cast("bigint")
        key_hash = "xxhash64(date, location_id)"
        word_index = epoch_day * words_per_date + expr(
            f"shiftrightunsigned({key_hash}, 18) % {words_per_date}"
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = self.rows.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        might_contain = (word_index == col("word")) & (
            col("bits").bitwiseAND(mask) == mask
        )
        return store.read(table, self.dates).join(
            broadcast(bloom_filter), might_contain, "left_semi"
        )
