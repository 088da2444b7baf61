"""Membership reports that provide context for the plan."""

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import members
from daytally.plans.common import open_folder
from daytally.sources.tables import DAILY_ACTUALS, MEMBERS


def member_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's members by sign-up month and current status."""
    return members.build_member_cohorts(open_folder(spark, data_dir).read(MEMBERS))


def revenue_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly revenue and visits per active member."""
    data = open_folder(spark, data_dir)
    return members.revenue_per_member(data.read(DAILY_ACTUALS), data.read(MEMBERS))
