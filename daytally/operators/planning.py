"""Plan generation and roll-forward. Revenue is always rounded to cents, and attendance is truncated toward zero."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_add,
    datediff,
    element_at,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    when,
)

from daytally.functions.dates import date_literal
from daytally.functions.exact import (
    DERIVED,
    MONEY,
    divide_truncated,
    divide_rounded,
    scale_count,
    scale_money,
)
from daytally.operators.keys import first_per_key, latest_per_key, get_location_ids
from daytally.operators.skew import spread
from daytally.sources.tables import DAY_KEY

# Default projection for a location with no plan rows.
DEFAULT_REVENUE = Decimal("2500.00")
DEFAULT_ATTENDANCE = 150

PLAN_DAYS = 90

_MEASURE_COLUMNS = ["projected_revenue", "projected_attendance"]
_GROWTH_COLUMNS = ["revenue_growth", "attendance_growth"]


def expand_date_spine(
    df: DataFrame, end_date: date, days: int = PLAN_DAYS
) -> DataFrame:
    """Explode each row over the ``days`` days before ``end_date``, adding a zero-based ``offset`` and ``date``."""
    if days < 1:
        raise ValueError(f"A plan needs at least one day, not {days}.")
    exploded = df.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
    return exploded.withColumn(
        "date", date_add(date_literal(end_date - timedelta(days=days)), "offset")
    )


def project_trend(
    baselines: DataFrame, end_date: date, days: int = PLAN_DAYS
) -> DataFrame:
    """Expand each complete baseline into a daily plan, scaled by ``1 + drift * offset / days``."""
    complete_baselines = baselines.dropna(
        subset=["location_id", "base_revenue", "base_attendance"]
    )
    # Divide last to avoid precision loss: 90 * (1 + 0.1 * 30 / 90) must be 93, not 92.99.
    scale_numerator = coalesce("drift", lit(0)) * col("offset") + days
    revenue = divide_rounded(col("base_revenue") * scale_numerator, lit(days))
    return expand_date_spine(
        spread(complete_baselines, "baseline_id"), end_date, days
    ).select(
        "baseline_id",
        "location_id",
        "date",
        revenue.cast(DERIVED).alias("projected_revenue"),
        divide_truncated(col("base_attendance") * scale_numerator, lit(days)).alias(
            "projected_attendance"
        ),
    )


def get_latest_projection_or_default(
    locations: DataFrame, plan: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each location's latest projection and its ``base_date``, or the default with a null date.

    ``extra_columns`` names additional columns of ``locations`` to include in the result.
    """
    latest_projections = latest_per_key(
        plan.select(*DAY_KEY, *_MEASURE_COLUMNS), ["location_id"], ["date"]
    )
    base_projections = locations.select(
        col("id").alias("location_id"), *extra_columns
    ).join(latest_projections, "location_id", "left")
    return _with_default_projection(
        base_projections.withColumnRenamed("date", "base_date")
    )


def roll_forward(
    locations: DataFrame,
    plan: DataFrame,
    rates: DataFrame,
    run_date: date,
    as_of: bool = False,
) -> DataFrame:
    """Project ``run_date`` for each location by applying its growth factors to its latest projection or the default.

    The latest projection may be dated on or after the run date, unless ``as_of`` restricts it to earlier dates.
    """
    run_date_lit = date_literal(run_date)
    base_projections = get_latest_projection_or_default(
        locations, plan.filter(col("date") < run_date_lit) if as_of else plan
    )
    factors = _get_growth_factors(rates.filter(col("run_date") == run_date_lit)).drop(
        "run_date"
    )
    return _with_growth_applied(
        base_projections.join(factors, "location_id", "left")
    ).withColumn("date", run_date_lit)


def roll_forward_backfill(
    locations: DataFrame, plan: DataFrame, rates: DataFrame
) -> DataFrame:
    """Backfill :func:`roll_forward` as of every run date that has growth rates, in one pass over the plan.

    This is an as-of join implemented with a union and a window: each target date takes its location's
    preceding plan row, which avoids the fan-out of a range join.
    """
    run_dates = rates.select(collect_set("run_date")).scalar()
    target_dates = (
        spread(get_location_ids(locations), "location_id")
        .withColumn("run_dates", run_dates)
        .select("location_id", explode("run_dates").alias("run_date"))
    )
    plan_rows = plan.select(
        "location_id",
        col("date").alias("run_date"),
        struct(col("date").alias("base_date"), *_MEASURE_COLUMNS).alias("planned"),
    )
    # The target date sorts first on a tie, so a plan row is never the base for its own date.
    location_window = Window.partitionBy("location_id").orderBy(
        "run_date", isnotnull("planned")
    )
    previous_projection = last("planned", ignorenulls=True).over(
        location_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    base_projections = (
        target_dates.unionByName(plan_rows, allowMissingColumns=True)
        .withColumn("base", previous_projection)
        .filter(isnull("planned"))
        .select("location_id", "run_date", "base.*")
    )
    factors = _get_growth_factors(rates)
    projections = _with_growth_applied(
        _with_default_projection(base_projections).join(
            factors, ["location_id", "run_date"], "left"
        )
    )
    return projections.select("run_date", "location_id", "base_date", *_MEASURE_COLUMNS)


def roll_forward_chain(
    locations: DataFrame, plan: DataFrame, rates: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Roll each location's plan forward over consecutive days, compounding growth from the previous day.

    ``origin`` is ``stored`` if the plan already has the date, ``held`` if growth would overflow the column
    types and the previous values are carried forward, and ``rolled`` otherwise. Rounding compounds, so the days
    can't be computed independently; a single-pass array aggregate per location computes them in order instead.
    """
    if days < 1:
        raise ValueError(f"A plan needs at least one day, not {days}.")
    start_date_lit = date_literal(start_date)

    def build_offset_map(
        df: DataFrame, date_column: str, value_columns: list[str], output_column: str
    ) -> DataFrame:
        entry = struct(datediff(date_column, start_date_lit), struct(*value_columns))
        in_range = df.filter(
            col(date_column).between(start_date_lit, date_add(start_date_lit, days - 1))
        )
        return in_range.groupBy("location_id").agg(
            map_from_entries(collect_list(entry)).alias(output_column)
        )

    def append_next_day(acc: Column, offset: Column) -> Column:
        next_day = _project_next_day(
            element_at(acc, -1), col("stored")[offset], col("factors")[offset]
        )
        return concat(acc, array(next_day))

    initial_value = array(
        _plan_day_struct(col("projected_revenue"), col("projected_attendance"), "base")
    )
    projections = aggregate(
        sequence(lit(0), lit(days - 1)), initial_value, append_next_day
    )
    return (
        get_latest_projection_or_default(
            spread(locations, "id"), plan.filter(col("date") < start_date_lit)
        )
        .join(
            build_offset_map(
                first_per_key(plan, DAY_KEY, ["id"]), "date", _MEASURE_COLUMNS, "stored"
            ),
            "location_id",
            "left",
        )
        .join(
            build_offset_map(
                _get_growth_factors(rates), "run_date", _GROWTH_COLUMNS, "factors"
            ),
            "location_id",
            "left",
        )
        .select(
            "location_id",
            posexplode(F.slice(projections, 2, days)).alias("offset", "day"),
        )
        .select(
            date_add(start_date_lit, "offset").alias("run_date"), "location_id", "day.*"
        )
    )


def _get_growth_factors(rates: DataFrame) -> DataFrame:
    """Deduplicate growth factors by location and run date, keeping the lowest ``rate_id``."""
    valid_rates = rates.dropna(subset=["location_id", "run_date"])
    return first_per_key(valid_rates, ["location_id", "run_date"], ["rate_id"]).drop(
        "rate_id"
    )


def _with_default_projection(base_projections: DataFrame) -> DataFrame:
    return base_projections.withColumns(
        {
            "projected_revenue": coalesce("projected_revenue", lit(DEFAULT_REVENUE)),
            "projected_attendance": coalesce(
                "projected_attendance", lit(DEFAULT_ATTENDANCE)
            ),
        }
    )


def _apply_growth(measures: Column, factors: Column) -> tuple[Column, Column]:
    """Multiply revenue and attendance by their growth factors, treating a null factor as 1."""
    default_factor = lit(Decimal(1))
    return (
        scale_money(
            measures["projected_revenue"],
            coalesce(factors["revenue_growth"], default_factor),
        ),
        scale_count(
            measures["projected_attendance"],
            coalesce(factors["attendance_growth"], default_factor),
        ),
    )


def _with_growth_applied(base_projections: DataFrame) -> DataFrame:
    revenue, attendance = _apply_growth(
        struct(*_MEASURE_COLUMNS), struct(*_GROWTH_COLUMNS)
    )
    return base_projections.withColumns(
        {"projected_revenue": revenue, "projected_attendance": attendance}
    ).drop(*_GROWTH_COLUMNS)


def _plan_day_struct(revenue: Column, attendance: Column, origin: str) -> Column:
    return struct(
        revenue.alias("projected_revenue"),
        attendance.alias("projected_attendance"),
        lit(origin).alias("origin"),
    )


def _project_next_day(previous: Column, existing: Column, factors: Column) -> Column:
    revenue, attendance = _apply_growth(previous, factors)
    revenue = revenue.try_cast(MONEY)
    attendance = attendance.try_cast("int")
    return (
        when(
            existing.isNotNull(),
            _plan_day_struct(
                existing["projected_revenue"],
                existing["projected_attendance"],
                "stored",
            ),
        )
        .when(
            revenue.isNotNull() & attendance.isNotNull(),
            _plan_day_struct(revenue, attendance, "rolled"),
        )
        .otherwise(
            _plan_day_struct(
                previous["projected_revenue"], previous["projected_attendance"], "held"
            )
        )
    )
