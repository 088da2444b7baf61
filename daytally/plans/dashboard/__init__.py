"""Queries for the full dashboard refresh and for individual panels."""

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.dashboard import refresh_dashboard
from daytally.operators import reports
from daytally.operators.reconcile import reconcile_source
from daytally.plans.common import load_pairs, open_store

DEFAULT_LOCATION_NAME = "Velmora Quay Club"


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Publish every panel and return the KPIs, both chain-wide and per location name."""
    store = open_store(spark, data_dir, store_root)
    return refresh_dashboard(store, reconcile_source(store)).select(
        "is_all", "selection", *reports.KPI_COLUMNS
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four chain-wide KPIs with their labels."""
    return reports.summarize_kpis(load_pairs(spark, data_dir))


def kpi_summary_for_location(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_LOCATION_NAME
) -> DataFrame:
    """Return the four KPIs for one location name, with their labels."""
    return reports.summarize_kpis(load_pairs(spark, data_dir, name))


def revenue_trend(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return the revenue trend chart data, for all locations or for one location name."""
    return reports.build_revenue_trend(load_pairs(spark, data_dir, name))


def variance_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily revenue variance per location name."""
    return reports.compute_variance_by_location(
        reports.aggregate_kpis_by_name(load_pairs(spark, data_dir))
    )


def location_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location filter options: all locations, then each location name that has a reconciled pair."""
    return reports.get_location_options(load_pairs(spark, data_dir))


def anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomalies, newest first."""
    return reports.build_anomaly_table(load_pairs(spark, data_dir))
