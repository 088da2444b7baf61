"""Tables derived incrementally from the arrivals ledger. Previously published pairs are never reprocessed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from daytally.functions.exact import DERIVED, MONEY, TOTAL
from daytally.functions.labels import anomaly_label
from daytally.operators.reconcile import flag_anomalies, with_location
from daytally.operators.reports import aggregate_kpis_by_name, with_mean_variance
from daytally.operators.validation import (
    COUNT_MISMATCH,
    is_invalid,
    location_count,
    validation_status,
)
from daytally.sources.tables import LOCATIONS, declare_table
from daytally.streaming.arrivals import MicroBatch
from daytally.streaming.ledger import merge_aggregates

LIVE_VARIANCE = declare_table(
    "live_variance",
    date="date",
    location_id="bigint",
    projected_revenue=MONEY,
    actual_revenue=MONEY,
    revenue_variance_pct=DERIVED,
    attendance_variance="bigint",
)
ALERTS = declare_table(
    "alerts", date="date", location_id="bigint", anomaly_type="string", message="string"
)
LIVE_KPIS = declare_table(
    "live_kpis",
    location_name="string",
    actual_total=TOTAL,
    projected_total=TOTAL,
    avg_variance_pct="double",
    anomaly_days="bigint",
    pct_total=TOTAL,
    pct_count="bigint",
)
LIVE_STATUS = declare_table(
    "live_status",
    date="date",
    flash_rows="bigint",
    actual_rows="bigint",
    negative_rows="bigint",
    status="string",
    completed_at="timestamp",
    last_arrival="timestamp",
)
LIVE_TABLES = (LIVE_VARIANCE, ALERTS, LIVE_KPIS, LIVE_STATUS)


def publish_variance(batch: MicroBatch) -> None:
    """Append each plan/actuals pair to ``live_variance`` once both sides have arrived."""
    pairs_df = batch.pairs_unseen_by(LIVE_VARIANCE)
    batch.store.append(
        LIVE_VARIANCE, pairs_df, arranged=True, progress=batch.arrivals.position()
    )


def publish_alerts(batch: MicroBatch) -> None:
    """Append one row to ``alerts`` for each new anomaly. Downstream consumers handle notifications."""
    anomalies_df = with_location(
        flag_anomalies(batch.pairs_unseen_by(ALERTS)), batch.store.read(LOCATIONS)
    )
    message = anomaly_label(
        col("location_name"), col("revenue_variance_pct"), col("anomaly_type")
    )
    batch.store.append(
        ALERTS,
        anomalies_df.withColumn("message", message),
        progress=batch.arrivals.position(),
    )


def publish_kpis(batch: MicroBatch) -> None:
    """Aggregate new pairs by location name and append to ``live_kpis``. Names without new pairs are skipped."""
    delta_df = aggregate_kpis_by_name(
        with_location(batch.pairs_unseen_by(LIVE_KPIS), batch.store.read(LOCATIONS))
    )
    batch.store.append(
        LIVE_KPIS,
        with_mean_variance(delta_df),
        arranged=True,
        progress=batch.arrivals.position(),
    )


def merge_kpis(rows: DataFrame) -> DataFrame:
    """Merge the per-batch rows of ``live_kpis`` into the current KPIs for each location name."""
    return LIVE_KPIS.conform(
        with_mean_variance(merge_aggregates(rows, "location_name"))
    )


def publish_status(batch: MicroBatch) -> None:
    """Add new arrivals to the per-date counts in ``live_status`` and recompute each date's validation status."""
    delta_df = (
        batch.arrivals.unseen_by(LIVE_STATUS)
        .groupBy("date")
        .agg(
            count_if("plan.is_new").alias("flash_rows"),
            count_if("actuals.is_new").alias("actual_rows"),
            count_if(col("actuals.is_new") & is_invalid(col("actuals.revenue"))).alias(
                "negative_rows"
            ),
            F.max(greatest("plan.received_at", "actuals.received_at")).alias(
                "last_arrival"
            ),
        )
    )
    status_df = (
        merge_aggregates(
            batch.store.read(LIVE_STATUS).select(delta_df.columns).union(delta_df),
            "date",
            last_arrival=F.max,
        )
        .withColumn("expected", location_count(batch.store.read(LOCATIONS)))
        .withColumn("status", validation_status(col("expected"), col("negative_rows")))
        .withColumn(
            "completed_at", when(col("status") != COUNT_MISMATCH, col("last_arrival"))
        )
    )
    batch.store.replace(
        LIVE_STATUS, status_df, arranged=True, progress=batch.arrivals.position()
    )


ALL_PUBLISHERS = (publish_variance, publish_alerts, publish_kpis, publish_status)
