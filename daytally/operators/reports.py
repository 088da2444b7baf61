"""Datasets for the dashboard and the daily anomaly report. Locations that share a name are reported as one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    struct,
    try_divide,
    when,
)

from daytally.functions.exact import total
from daytally.functions.labels import anomaly_label, money_label, percent_label
from daytally.functions.variance import THRESHOLD, Threshold, is_anomaly
from daytally.operators.numbering import location_bucket, number_in_buckets, number_rows
from daytally.operators.reconcile import (
    flag_anomalies,
    filter_by_location_name,
    sort_newest_first,
)

# Display strings for the dashboard and the anomaly report.
ALL_LOCATIONS = "All locations"
NO_ANOMALIES = "No anomalies currently flagged."
REPORT_HEADING = "%d anomaly(ies) flagged for %s:"
REPORT_EMPTY = "No anomalies flagged for %s."
REPORT_BULLET = "  - "

KPI_COLUMNS = ["actual_total", "projected_total", "avg_variance_pct", "anomaly_days"]
ANOMALY_COLUMNS = [
    "date",
    "location_id",
    "location_name",
    "revenue_variance_pct",
    "anomaly_type",
]


def kpi_aggregates(threshold: Threshold = THRESHOLD) -> list[Column]:
    """Return the aggregate expressions for the KPIs. All are additive across groups and batches."""
    return [
        total("actual_revenue").alias("actual_total"),
        total("projected_revenue").alias("projected_total"),
        total("revenue_variance_pct").alias("pct_total"),
        count("revenue_variance_pct").alias("pct_count"),
        count_if(is_anomaly(col("revenue_variance_pct"), threshold)).alias(
            "anomaly_days"
        ),
    ]


def with_mean_variance(aggregates: DataFrame) -> DataFrame:
    """Add ``avg_variance_pct``, the unweighted mean of the daily percentages, to :func:`kpi_aggregates` results."""
    # Dividing whole numbers yields the double closest to the true mean, which preserves exact halves for rounding.
    mean = try_divide((col("pct_total") * 100).cast("double"), col("pct_count") * 100)
    return aggregates.withColumn("avg_variance_pct", mean)


def with_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted display labels for the KPIs."""
    return kpis.withColumns(
        {
            "actual_label": money_label(col("actual_total")),
            "projected_label": money_label(col("projected_total")),
            "variance_label": percent_label(col("avg_variance_pct")),
        }
    )


def summarize_kpis(
    pairs: DataFrame, location_name: str | None = None, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Return a single row of KPIs and their labels, for one location name or for all locations."""
    aggregates = filter_by_location_name(pairs, location_name).agg(
        *kpi_aggregates(threshold)
    )
    return with_labels(with_mean_variance(aggregates).select(KPI_COLUMNS))


def aggregate_kpis_by_name(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Compute :func:`kpi_aggregates` per location name."""
    return pairs.groupBy("location_name").agg(*kpi_aggregates(threshold))


def build_dashboard_kpis(location_kpis: DataFrame) -> DataFrame:
    """Build the KPIs per dashboard ``selection``: each row of :func:`aggregate_kpis_by_name`, plus a grand total."""
    measure_columns = location_kpis.drop("location_name").columns
    grand_total = location_kpis.agg(
        *(coalesce(F.sum(column), lit(0)).alias(column) for column in measure_columns)
    )
    total_row = grand_total.select(
        lit(True).alias("is_all"),
        lit(ALL_LOCATIONS).alias("selection"),
        *measure_columns,
    )
    location_rows = location_kpis.select(
        lit(False).alias("is_all"),
        col("location_name").alias("selection"),
        *measure_columns,
    )
    return with_mean_variance(total_row.unionByName(location_rows)).select(
        "is_all", "selection", *KPI_COLUMNS
    )


def compute_variance_by_location(location_kpis: DataFrame) -> DataFrame:
    """Compute the mean daily revenue variance for each row of :func:`aggregate_kpis_by_name`."""
    return with_mean_variance(location_kpis).select("location_name", "avg_variance_pct")


def get_location_options(df: DataFrame) -> DataFrame:
    """Return the location picker options: all locations first, then each ``location_name`` in code point order."""
    names = df.select(col("location_name").alias("label")).distinct()
    all_locations_option = df.sparkSession.range(1, numPartitions=1).toDF("position")
    return all_locations_option.withColumn("label", lit(ALL_LOCATIONS)).unionByName(
        number_rows(names, ["label"], "position")
    )


def build_revenue_trend(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to long format for the trend chart: two rows per pair, with ``metric`` and ``revenue``.

    The identifier columns are ``date`` and any ``extra_columns``.
    """
    return pairs.unpivot(
        ["date", *extra_columns],
        ["projected_revenue", "actual_revenue"],
        "metric",
        "revenue",
    )


def build_anomaly_table(
    pairs: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Build the dashboard's table of all anomalies, newest first."""
    return sort_newest_first(flag_anomalies(pairs, threshold)).select(
        "date",
        "location_name",
        "projected_revenue",
        "actual_revenue",
        "revenue_variance_pct",
        "anomaly_type",
    )


def build_anomaly_log(anomalies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the report lines for each date in ``calendar``, which must cover all dates in ``anomalies``.

    Line 0 is a heading that gives the anomaly count or states that there are none. One line per anomaly
    follows, ordered by location, with the anomaly's columns alongside its ``message``.
    """
    # Numbering each heading together with its date's anomalies, sorted first, also gives it the anomaly count.
    heading_rows = calendar.select("date", lit(-(2**63)).alias("range"))
    anomaly_rows = anomalies.select(*ANOMALY_COLUMNS, location_bucket().alias("range"))
    entries = heading_rows.unionByName(anomaly_rows, allowMissingColumns=True)
    entries = entries.select(
        "date", "range", struct(*ANOMALY_COLUMNS[1:]).alias("anomaly")
    )
    lines = number_in_buckets(
        entries, ["date"], [col("range")], ["anomaly.location_id"], "place"
    )

    anomaly_count = col("place_count") - 1
    date_str = col("date").cast("string")
    label = anomaly_label(*(col(f"anomaly.{name}") for name in ANOMALY_COLUMNS[2:]))
    message = (
        when(col("place") > 1, concat(lit(REPORT_BULLET), label))
        .when(anomaly_count > 0, format_string(REPORT_HEADING, anomaly_count, date_str))
        .otherwise(format_string(REPORT_EMPTY, date_str))
    )
    return lines.select(
        "date", expr("place - 1 AS line_no"), message.alias("message"), "anomaly.*"
    )
