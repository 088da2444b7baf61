"""Publish precomputed dashboard tables that a front end only needs to filter and render."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daytally.functions.exact import DERIVED, MONEY, TOTAL
from daytally.functions.variance import THRESHOLD, Threshold
from daytally.operators import reports
from daytally.operators.reconcile import flag_anomalies
from daytally.session import run_concurrently
from daytally.sources.scratch import materialize
from daytally.sources.store import Store
from daytally.sources.tables import declare_table

HEADLINES = declare_table(
    "dashboard_headlines",
    is_all="boolean",
    selection="string",
    actual_total=TOTAL,
    projected_total=TOTAL,
    avg_variance_pct="double",
    anomaly_days="bigint",
    actual_label="string",
    projected_label="string",
    variance_label="string",
)
OPTIONS = declare_table("dashboard_options", position="bigint", label="string")
TREND = declare_table(
    "dashboard_trend",
    date="date",
    location_name="string",
    metric="string",
    revenue=MONEY,
)
MEAN_VARIANCE = declare_table(
    "dashboard_mean_variance", location_name="string", avg_variance_pct="double"
)
ANOMALIES = declare_table(
    "dashboard_anomalies",
    date="date",
    location_name="string",
    projected_revenue=MONEY,
    actual_revenue=MONEY,
    revenue_variance_pct=DERIVED,
    anomaly_type="string",
)
NOTICES = declare_table("dashboard_notices", message="string")
TABLES = (HEADLINES, OPTIONS, TREND, MEAN_VARIANCE, ANOMALIES, NOTICES)


def refresh_dashboard(
    store: Store, reconciled_df: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Overwrite the ``dashboard_*`` tables from a single reconciliation and return the headline KPIs."""
    selected_df = reconciled_df.select(
        "date",
        "location_name",
        "projected_revenue",
        "actual_revenue",
        "revenue_variance_pct",
    )
    reconciled_df = materialize(selected_df, "dashboard")
    return run_concurrently(
        store.spark,
        lambda: _publish_summaries(
            store, reports.aggregate_kpis_by_name(reconciled_df, threshold)
        ),
        # Cluster the trend files by location, since the dashboard filters on it.
        lambda: store.replace(
            TREND,
            reports.build_revenue_trend(reconciled_df, "location_name"),
            arranged=not store.daily_folders,
        ),
        lambda: store.replace(ANOMALIES, flag_anomalies(reconciled_df, threshold)),
    )[0]


def _publish_summaries(store: Store, location_kpis: DataFrame) -> DataFrame:
    location_kpis = materialize(location_kpis, "dashboard-names")
    headlines = reports.with_labels(reports.build_dashboard_kpis(location_kpis))
    has_no_anomalies = col("is_all") & (col("anomaly_days") == 0)
    notices = headlines.filter(has_no_anomalies).withColumn(
        "message", lit(reports.NO_ANOMALIES)
    )
    return run_concurrently(
        store.spark,
        lambda: store.replace(HEADLINES, headlines, arranged=True),
        lambda: store.replace(NOTICES, notices, arranged=True),
        lambda: store.replace(
            OPTIONS, reports.get_location_options(location_kpis), arranged=True
        ),
        lambda: store.replace(
            MEAN_VARIANCE,
            reports.compute_variance_by_location(location_kpis),
            arranged=True,
        ),
    )[0]
