"""Plan generation from baselines, roll-forward projections and what-if scenarios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.roll_forward import roll_plan_forward
from daytally.operators import planning, seasonality
from daytally.operators.reconcile import reconcile_source
from daytally.plans.common import RUN_DATE, open_folder, open_store
from daytally.sources.tables import (
    DAILY_ACTUALS,
    DAILY_FLASH,
    GROWTH_RATES,
    LOCATIONS,
    PLAN_BASELINES,
    SCENARIO_RATES,
)


def latest_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest projection, or the default if it has none."""
    data = open_folder(spark, data_dir)
    return planning.get_latest_projection_or_default(
        data.read(LOCATIONS), data.read(DAILY_FLASH)
    )


def project_trend(
    spark: SparkSession,
    data_dir: str,
    end_date: date = RUN_DATE,
    days: int = planning.PLAN_DAYS,
) -> DataFrame:
    """Project each baseline along its trend into a daily plan, up to but excluding ``end_date``."""
    return planning.project_trend(
        open_folder(spark, data_dir).read(PLAN_BASELINES), end_date, days
    )


def roll_forward_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store_root: str | None = None,
) -> DataFrame:
    """Insert a ``run_date`` plan for locations that lack one, and return every location's plan for that date."""
    rates_df = open_folder(spark, data_dir).read(GROWTH_RATES)
    return roll_plan_forward(
        open_store(spark, data_dir, store_root), rates_df, run_date
    )


def roll_forward_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projection for every run date with growth rates, using only the plan prior to that date."""
    data = open_folder(spark, data_dir)
    return planning.roll_forward_backfill(
        data.read(LOCATIONS), data.read(DAILY_FLASH), data.read(GROWTH_RATES)
    )


def roll_forward_chain(
    spark: SparkSession, data_dir: str, first_date: date = RUN_DATE, days: int = 28
) -> DataFrame:
    """Project each location's plan from ``first_date`` onward, compounding growth daily."""
    data = open_folder(spark, data_dir)
    inputs = data.read(LOCATIONS), data.read(DAILY_FLASH), data.read(GROWTH_RATES)
    return planning.roll_forward_chain(*inputs, first_date, days)


def seasonal_plan(
    spark: SparkSession, data_dir: str, first_date: date = RUN_DATE, days: int = 28
) -> DataFrame:
    """Project each location's plan from ``first_date`` onward, applying the weekly seasonality of its actuals."""
    data = open_folder(spark, data_dir)
    inputs = data.read(LOCATIONS), data.read(DAILY_FLASH), data.read(DAILY_ACTUALS)
    return seasonality.build_seasonal_plan(*inputs, first_date, days)
