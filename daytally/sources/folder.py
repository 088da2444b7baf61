"""Read-only source for Parquet tables stored in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.constraints import apply_defaults
from daytally.sources.tables import Table


@dataclass(frozen=True)
class Folder:
    """A folder that holds each table as a file or subfolder called ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, applying any defaults for columns missing from its files."""
        path = f"{self.path}/{table.name}.parquet"
        df = self.spark.read.schema(table.ddl).parquet(path)
        if not table.defaults:
            return df
        missing_columns = (
            table.defaults.keys()
            - self.spark.read.parquet(path, mergeSchema=True).columns
        )
        return apply_defaults(df.drop(*missing_columns), table.defaults).select(
            *table.columns
        )
