"""What a stream remembers, kept as a table from which other tables are derived exactly once.

A message can be repeated or answered months later, so that memory is as large as the history. Streaming
state would have to hold all of it, or forget by a watermark and lose late rows. Of a table, a batch reads
only the dates it names.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daytally.sources.store import Progress, Store
from daytally.sources.tables import Table


@dataclass(frozen=True)
class Ledger:
    """An append-only table whose rows carry the rising number of the ``entry`` that added them.

    A derived table is written with the ledger's :meth:`position` as its progress. Rows and progress take
    effect together, so a batch that runs twice is published once, and a new table catches up by itself.
    """

    store: Store
    table: Table

    def record(self, rows: DataFrame, arranged: bool = False) -> None:
        """Add rows as the next entry."""
        entry = lit(self.store.last_load(self.table) + 1)
        self.store.append(self.table, rows.withColumn("entry", entry), arranged)

    def position(self) -> Progress:
        """The progress of a table that accounts for every entry so far."""
        return {self.table.name: self.store.last_load(self.table)}

    def unseen_by(self, derived: Table) -> DataFrame:
        """The rows that a derived table doesn't account for yet."""
        seen = self.store.progress(derived).get(self.table.name, 0)
        # Compacting moves old entries into a new load.
        return self.store.read_after(self.table, seen).filter(col("entry") > seen)


def merge_aggregates(
    rows: DataFrame, key: str, **mergers: Callable[[str], Column]
) -> DataFrame:
    """Merge the figures of several batches by key. Columns are summed unless ``mergers`` says otherwise."""
    merged = [
        mergers.get(column, F.sum)(column).alias(column)
        for column in rows.columns
        if column != key
    ]
    return rows.groupBy(key).agg(*merged)
