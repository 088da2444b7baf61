"""Data quality checks for the stored tables and feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daytally.jobs.full_refresh import check_integrity
from daytally.operators import audits, feeds, validation
from daytally.operators.constraints import find_violations
from daytally.operators.keys import union_all
from daytally.plans.common import LAST_CLOSED_DATE, open_folder, load_pairs
from daytally.sources import tables
from daytally.sources.tables import (
    ACTUALS_FEED,
    DAILY_ACTUALS,
    DAILY_FLASH,
    FLASH_FEED,
    LOCATIONS,
    SIDES,
)

# Tables whose ``location_id`` is a foreign key to the locations table.
CHILD_TABLES = [
    table
    for table in tables.INPUT_TABLES
    if table not in (LOCATIONS, tables.LOCATION_FEED)
]


def daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily validation status and message for every date in the history, including dates without rows."""
    data = open_folder(spark, data_dir)
    return validation.validate_dates(
        data.read(DAILY_FLASH), data.read(DAILY_ACTUALS), data.read(LOCATIONS)
    )


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each constraint. Any nonzero count means the reports are unreliable."""
    return check_integrity(open_folder(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of target table constraints in the daily and location feeds, by column and rule."""
    data = open_folder(spark, data_dir)
    violations = {
        side.feed: find_violations(
            data.read(side.feed), side.table, data.read(LOCATIONS)
        )
        for side in SIDES
    }
    violations[tables.LOCATION_FEED] = find_violations(
        data.read(tables.LOCATION_FEED), LOCATIONS
    )
    return union_all(
        df.select(lit(feed.name).alias("table_name"), "feed_id", "column_name", "rule")
        for feed, df in violations.items()
    ).distinct()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (location, date) keys that would be duplicated by a plain append of the feeds."""
    data = open_folder(spark, data_dir)
    return union_all(
        feeds.find_duplicate_keys(data.read(side.feed), side, data.read(side.table))
        for side in SIDES
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown location ids in all child tables, and flag those pending registration."""
    data = open_folder(spark, data_dir)
    child_dfs = {table.name: data.read(table) for table in CHILD_TABLES}
    return audits.find_orphan_references(
        child_dfs, data.read(LOCATIONS), data.read(tables.LOCATION_FEED)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, location count and date range of each stored table."""
    data = open_folder(spark, data_dir)
    return union_all(
        audits.summarize_table(data.read(table), table)
        for table in tables.STORED_TABLES
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, last_closed: date = LAST_CLOSED_DATE
) -> DataFrame:
    """Find the date ranges in which a location is missing plan or actual rows."""
    data = open_folder(spark, data_dir)
    plan_df = data.read(DAILY_FLASH)
    actuals_df = data.read(DAILY_ACTUALS)
    return audits.find_reporting_gaps(
        plan_df, actuals_df, data.read(LOCATIONS), last_closed
    )


def stale_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days in which a location reported identical actuals."""
    return audits.find_stale_actuals(open_folder(spark, data_dir).read(DAILY_ACTUALS))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible stratified sample for manual review: 10% of anomalies and 1% of other pairs per month."""
    return audits.draw_audit_sample(load_pairs(spark, data_dir), seed)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actuals whose latest reported values differ from those the daily load keeps."""
    data = open_folder(spark, data_dir)
    return feeds.find_ignored_corrections(
        data.read(ACTUALS_FEED), data.read(DAILY_ACTUALS), data.read(LOCATIONS)
    )


def late_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies whose data arrived after the report for their date had run."""
    data = open_folder(spark, data_dir)
    return feeds.find_late_anomalies(
        data.read(FLASH_FEED), data.read(ACTUALS_FEED), data.read(LOCATIONS)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delays of each location's actuals."""
    data = open_folder(spark, data_dir)
    return feeds.compute_arrival_delays(data.read(ACTUALS_FEED), data.read(LOCATIONS))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for at least 2% of the actuals feed."""
    return feeds.find_heavy_hitters(open_folder(spark, data_dir).read(ACTUALS_FEED))
