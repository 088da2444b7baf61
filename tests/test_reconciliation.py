"""Test reconciliation, daily validation and reports against three days of hand-calculated results."""

from datetime import date

import pytest

from daytally.operators import anomalies, reconcile, reports, validation, views
from daytally.plans import reconciliation
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, LOCATIONS
from tests.building import MATCHED, make_df, collect_rows, collect_sorted_rows

DAYS = [date(2026, 7, day) for day in (20, 21, 22, 23)]


def read_input_tables(source):
    return source.read(DAILY_FLASH), source.read(DAILY_ACTUALS), source.read(LOCATIONS)


def test_variances_are_sorted_by_date_ascending(spark, golden):
    result_df = reconciliation.daily_variance(spark, golden.path)
    assert collect_rows(
        result_df,
        "date",
        "location_id",
        "revenue_variance_pct",
        "attendance_variance_pct",
    ) == [
        ("2026-07-20", 1, "15.00", "10.00"),
        ("2026-07-20", 2, "-20.00", "-10.00"),
        ("2026-07-20", 3, "9.50", "33.33"),
        ("2026-07-21", 1, "15.00", "0.00"),
        ("2026-07-21", 2, None, None),
        ("2026-07-21", 3, "-101.00", "-100.00"),
        ("2026-07-22", 1, "14.99", "-50.00"),
    ]


def test_anomalies_are_sorted_by_date_descending(spark, golden, golden_pairs):
    assert collect_rows(reconciliation.flagged_anomalies(spark, golden.path)) == [
        (
            "2026-07-21",
            1,
            "North Club",
            "1000.00",
            "1149.95",
            "149.95",
            "15.00",
            "over_projection",
        ),
        (
            "2026-07-21",
            3,
            "North Club",
            "1000.00",
            "-10.00",
            "-1010.00",
            "-101.00",
            "under_projection",
        ),
        (
            "2026-07-20",
            1,
            "North Club",
            "1000.00",
            "1150.00",
            "150.00",
            "15.00",
            "over_projection",
        ),
        (
            "2026-07-20",
            2,
            "Harbor Club",
            "1000.00",
            "800.00",
            "-200.00",
            "-20.00",
            "under_projection",
        ),
    ]
    assert collect_rows(
        reports.build_anomaly_table(golden_pairs, threshold=20), "date", "location_name"
    ) == [
        ("2026-07-21", "North Club"),
        ("2026-07-20", "Harbor Club"),
    ]


def test_unmatched_rows_include_reason(golden):
    assert collect_sorted_rows(
        reconcile.find_unmatched_rows(*read_input_tables(golden))
    ) == [
        ("2026-07-22", 2, "no_actual", "1000.00", None),
        ("2026-07-22", 3, "no_projection", None, "900.00"),
    ]


def test_name_filter_matches_all_same_name_locations_and_id_filter_matches_one(
    golden_pairs,
):
    assert reconcile.filter_by_location_name(golden_pairs, "North Club").count() == 5
    assert reconcile.filter_by_location_id(golden_pairs, 3).count() == 2
    assert reconcile.filter_by_date(golden_pairs, DAYS[2]).count() == 1


def test_bound_parameters_prevent_sql_injection(spark, golden_pairs):
    views.register_views(golden_pairs)
    sql = "SELECT count(*) FROM flagged_anomalies WHERE location_name = :name AND date = :day"
    assert collect_rows(views.query(spark, sql, name="North Club", day=DAYS[1])) == [
        (2,)
    ]
    assert collect_rows(
        views.query(spark, sql, name="x' OR '1' = '1", day=DAYS[1])
    ) == [(0,)]


@pytest.mark.parametrize(
    ("name", "figures"),
    [
        (None, ("6479.89", "7000.00", -11.085, 4, "$6,480", "$7,000", "-11.1%")),
        ("Harbor Club", ("850.00", "1000.00", -20.0, 1, "$850", "$1,000", "-20.0%")),
        ("North Club", ("5629.89", "6000.00", -9.302, 3, "$5,630", "$6,000", "-9.3%")),
        ("north club", ("0.00", "0.00", None, 0, "$0", "$0", None)),
    ],
)
def test_kpi_summary(golden, golden_pairs, name, figures):
    assert collect_rows(reports.summarize_kpis(golden_pairs, name)) == [figures]
    assert collect_rows(
        reports.summarize_kpis(reconcile.reconcile_source(golden, name))
    ) == [figures]


def test_location_options_start_with_all(golden_pairs):
    options = collect_sorted_rows(reports.get_location_options(golden_pairs))
    assert options == [(0, "All locations"), (1, "Harbor Club"), (2, "North Club")]


def test_trend_has_two_points_per_pair(golden_pairs):
    assert reports.build_revenue_trend(golden_pairs).count() == 14
    assert collect_sorted_rows(
        reports.build_revenue_trend(reconcile.filter_by_date(golden_pairs, DAYS[2]))
    ) == [
        ("2026-07-22", "actual_revenue", "1149.94"),
        ("2026-07-22", "projected_revenue", "1000.00"),
    ]


def test_anomaly_log_has_header_for_every_date(spark, golden_pairs):
    log_df = reports.build_anomaly_log(
        reconcile.flag_anomalies(golden_pairs),
        validation.build_calendar_from_dates(spark, DAYS[:3]),
    )
    assert collect_sorted_rows(log_df, "date", "line_no", "message") == [
        ("2026-07-20", 0, "2 anomaly(ies) flagged for 2026-07-20:"),
        ("2026-07-20", 1, "  - North Club: 15.00% (over_projection)"),
        ("2026-07-20", 2, "  - Harbor Club: -20.00% (under_projection)"),
        ("2026-07-21", 0, "2 anomaly(ies) flagged for 2026-07-21:"),
        ("2026-07-21", 1, "  - North Club: 15.00% (over_projection)"),
        ("2026-07-21", 2, "  - North Club: -101.00% (under_projection)"),
        ("2026-07-22", 0, "No anomalies flagged for 2026-07-22."),
    ]


def test_validation_messages(spark, golden):
    result_df = validation.validate_dates(
        *read_input_tables(golden), validation.build_calendar_from_dates(spark, DAYS)
    )
    assert [
        message for _, message in collect_sorted_rows(result_df, "date", "message")
    ] == [
        "Validation passed for 2026-07-20: 3 flash rows, 3 actuals rows, all valid.",
        "Found 1 invalid (null/negative) actual_revenue rows for 2026-07-21.",
        "Row count mismatch for 2026-07-22: expected 3 locations, got 2 flash rows and 2 actuals rows.",
        "Row count mismatch for 2026-07-23: expected 3 locations, got 0 flash rows and 0 actuals rows.",
    ]


def test_decimal_shift_detection_requires_normal_attendance(spark):
    actuals = [
        ("10400.50", 98),
        ("9.80", 101),
        ("10400.50", 1000),
        ("3000.00", 100),
        ("1000.00", 100),
    ]
    rows = [
        (i, DAYS[0], "1000.00", revenue, 100, attendance, "Port")
        for i, (revenue, attendance) in enumerate(actuals)
    ]
    shift_errors_df = anomalies.find_decimal_shift_errors(
        reconcile.with_variances(make_df(spark, MATCHED, rows))
    )
    assert collect_sorted_rows(
        shift_errors_df, "location_id", "places_slipped", "likely_revenue", "likely_pct"
    ) == [
        (0, 1, "1040.05", "4.01"),
        (1, -2, "980.00", "-2.00"),
    ]
