"""Evaluation metrics for predictions on days that now have actuals. Each scorecard is a single row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    rint,
    try_divide,
)

from daytally.functions.variance import (
    THRESHOLD,
    Threshold,
    is_anomaly,
    revenue_variance_pct,
)
from daytally.sources.tables import DAY_KEY


def score_forecast(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the median relative error of the forecast and of the plan over days with positive revenue."""

    def median_relative_error(prediction_col: str) -> Column:
        return _median(
            F.abs(col(prediction_col).cast("double") / col("actual_revenue") - 1)
        )

    return (
        _with_actuals(forecast, actuals)
        .filter(col("actual_revenue") > 0)
        .agg(
            count("*").alias("days"),
            median_relative_error("predicted_revenue").alias("model_error"),
            median_relative_error("projected_revenue").alias("plan_error"),
        )
    )


def score_bands(bands: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute prediction interval coverage and the median interval width relative to the projection."""
    lower = col("lower_revenue")
    upper = col("upper_revenue")
    return _with_actuals(bands, actuals).agg(
        count("*").alias("days"),
        avg(col("actual_revenue").between(lower, upper).cast("int")).alias("coverage"),
        _median((upper - lower) / col("projected_revenue")).alias("width"),
    )


def score_risks(
    risks: DataFrame, actuals: DataFrame, threshold: Threshold = THRESHOLD
) -> DataFrame:
    """Compute the ROC AUC and the predicted and observed anomaly rates.

    Risks are rounded to four decimal places, so the global sort handles at most 10,001 rows.
    """
    variance_pct = revenue_variance_pct(col("projected_revenue"), col("actual_revenue"))
    risk_bins = (
        _with_actuals(risks, actuals)
        .groupBy((rint(col("risk") * 10_000) / 10_000).alias("risk"))
        .agg(
            count("*").alias("days"),
            count_if(is_anomaly(variance_pct, threshold))
            .cast("double")
            .alias("flagged"),
        )
    )
    negatives = col("days") - col("flagged")
    negatives_below = F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
    return risk_bins.withColumn("outranked", negatives_below).agg(
        coalesce(F.sum("days"), lit(0)).alias("days"),
        try_divide(
            F.sum(col("flagged") * col("outranked")),
            F.sum("flagged") * F.sum(negatives),
        ).alias("auc"),
        (F.sum(col("risk") * col("days")) / F.sum("days")).alias("predicted_share"),
        (F.sum("flagged") / F.sum("days")).alias("observed_share"),
    )


def _with_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    return predictions.join(actuals.select(*DAY_KEY, "actual_revenue"), DAY_KEY)


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)
