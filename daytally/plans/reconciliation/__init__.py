"""Plan-versus-actuals reconciliation, its exceptions and the daily anomaly report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.variance import THRESHOLD, Threshold
from daytally.jobs.outputs import ANOMALY_REPORT
from daytally.operators import locations, reconcile, reports, views
from daytally.operators.reconcile import reconcile_source
from daytally.operators.validation import build_calendar_from_tables
from daytally.plans.common import LAST_CLOSED_DATE, open_folder, load_pairs, open_store
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, LOCATIONS


def daily_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and return plan versus actuals for every location and day, oldest first."""
    views.register_views(load_pairs(spark, data_dir))
    # Compute the variance columns after the sort to keep them out of the shuffle.
    return reconcile.with_variances(
        reconcile.sort_oldest_first(spark.table(views.VARIANCE_VIEW))
    )


def flagged_anomalies(
    spark: SparkSession, data_dir: str, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Register the views and return the location-days whose revenue variance breaches ``threshold``, newest first."""
    views.register_views(load_pairs(spark, data_dir), threshold)
    return spark.table(views.ANOMALY_VIEW)


def anomalies_for_date(
    spark: SparkSession, data_dir: str, day: date = LAST_CLOSED_DATE
) -> DataFrame:
    """Query the anomaly view for one date. The date filter is pushed down to the scans of both daily tables."""
    views.register_views(load_pairs(spark, data_dir))
    columns = "location_name, revenue_variance_pct, anomaly_type"
    return views.query(
        spark, f"SELECT {columns} FROM {views.ANOMALY_VIEW} WHERE date = :day", day=day
    )


def anomaly_log(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Write the anomaly report for every date in the history, regardless of validation status, and return its lines."""
    store = open_store(spark, data_dir, store_root)
    calendar_df = build_calendar_from_tables(
        store.read(DAILY_FLASH), store.read(DAILY_ACTUALS)
    )
    report_df = reports.build_anomaly_log(
        reconcile.flag_anomalies(reconcile_source(store)), calendar_df
    )
    return store.replace(ANOMALY_REPORT, report_df, arranged=True).select(
        "date", "line_no", "message"
    )


def location_statement(
    spark: SparkSession, data_dir: str, location_id: int | None = None
) -> DataFrame:
    """Return one location's daily plan and actuals, including missing days. Defaults to the lowest location id."""
    data = open_folder(spark, data_dir)
    if location_id is None:
        location_id = data.read(LOCATIONS).agg(F.min("id")).first()[0]
    return locations.statement(
        data.read(DAILY_FLASH),
        data.read(DAILY_ACTUALS),
        data.read(LOCATIONS),
        location_id,
    )


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plan and actual rows excluded from reports because their matching row or location is missing."""
    data = open_folder(spark, data_dir)
    return reconcile.find_unmatched_rows(
        data.read(DAILY_FLASH), data.read(DAILY_ACTUALS), data.read(LOCATIONS)
    )
