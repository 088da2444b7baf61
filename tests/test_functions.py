"""Test column expressions against exact fraction arithmetic and Python's standard parsers."""

import json
import random
from datetime import date
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daytally.functions import dates, exact, labels, parsing, variance
from daytally.sources.tables import declare_table
from tests.building import make_df, collect_rows

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, sql_type, cases):
    """Apply a Column function to each tuple of arguments."""
    columns = [f"x{i}" for i in range(len(cases[0]))]
    input_df = make_df(
        spark, declare_table("cases", **dict.fromkeys(columns, sql_type)), cases
    )
    return [
        value
        for (value,) in collect_rows(input_df.select(column_fn(*map(col, columns))))
    ]


def assert_maps(spark, column_fn, sql_type, expected):
    cases = [case if isinstance(case, tuple) else (case,) for case in expected]
    assert dict(zip(expected, evaluate(spark, column_fn, sql_type, cases))) == expected


def divide_half_up(dividend, divisor):
    if divisor == 0:
        return None
    quotient = Fraction(dividend * 100, divisor)
    return in_hundredths(
        int(abs(quotient) + Fraction(1, 2)) * (-1 if quotient < 0 else 1)
    )


def in_hundredths(number):
    return f"{'-' if number < 0 else ''}{abs(number) // 100}.{abs(number) % 100:02}"


def integer_pairs(limit):
    return st.lists(
        st.tuples(*[st.integers(-limit, limit)] * 2), min_size=50, max_size=200
    )


def test_revenue_variance_pct_basic_cases(spark):
    expected = {
        ("1000.00", "1150.00"): "15.00",
        ("1000.00", "800.00"): "-20.00",
        ("1000.00", "1149.95"): "15.00",
        ("1000.00", "1149.94"): "14.99",
        ("1000.00", "850.05"): "-15.00",
        ("-100.00", "-120.00"): "20.00",
        ("0.00", "50.00"): None,
        ("0.01", "99999999.99"): "999999999800.00",
    }
    assert_maps(spark, variance.revenue_variance_pct, exact.MONEY, expected)


def test_variance_pct_avoids_double_rounding(spark):
    cases = [
        ("1000000.00", "1149949.99"),
        ("80000000.00", "91995999.99"),
        ("80000169.99", "91996195.48"),
    ]
    assert (
        evaluate(spark, variance.revenue_variance_pct, exact.MONEY, cases)
        == ["14.99"] * 3
    )
    assert evaluate(spark, variance.variance_pct, exact.TOTAL, cases) == ["14.99"] * 3
    assert (
        evaluate(spark, variance.totals_variance_pct, exact.TOTAL, cases)
        == ["14.99"] * 3
    )


@FEW_LARGE_EXAMPLES
@given(cents=integer_pairs(10**10 - 1))
def test_revenue_variance_pct_is_exact(spark, cents):
    cases = [tuple(map(in_hundredths, pair)) for pair in cents]
    expected = [
        divide_half_up(100 * (actual - projected), projected)
        for projected, actual in cents
    ]
    assert (
        evaluate(spark, variance.revenue_variance_pct, exact.MONEY, cases) == expected
    )


@FEW_LARGE_EXAMPLES
@given(counts=integer_pairs(2**31 - 1))
@example(counts=[(-(2**31), 2**31 - 1), (1, -(2**31)), (3, 4), (0, 5)])
def test_attendance_variance_pct_is_exact(spark, counts):
    expected = [
        divide_half_up(100 * (actual - projected), projected)
        for projected, actual in counts
    ]
    assert evaluate(spark, variance.attendance_variance_pct, "int", counts) == expected


@FEW_LARGE_EXAMPLES
@given(cents=integer_pairs(10**23))
@example(
    cents=[(1, 10**23), (2 * 10**22, 22999 * 10**18 - 1), (2 * 10**22, 22999 * 10**18)]
)
def test_totals_variance_pct_is_exact_for_large_totals(spark, cents):
    cases = [tuple(map(in_hundredths, pair)) for pair in cents]
    expected = [
        divide_half_up(100 * (actual - projected), projected)
        for projected, actual in cents
    ]
    assert evaluate(spark, variance.totals_variance_pct, exact.TOTAL, cases) == expected


def test_threshold_is_inclusive_in_both_directions(spark):
    over, under = variance.OVER, variance.UNDER
    types = {
        "16.71": over,
        "15.00": over,
        "14.99": None,
        "9.50": None,
        "-15.00": under,
        "-15.95": under,
        None: None,
    }
    assert_maps(spark, variance.anomaly_type, exact.DERIVED, types)
    assert_maps(
        spark,
        variance.is_anomaly,
        exact.DERIVED,
        {pct: bool(label) for pct, label in types.items()},
    )


def test_money_labels_round_half_even_and_preserve_sign(spark):
    expected = {
        "12345.49": "$12,345",
        "-1200.00": "$-1,200",
        "2.50": "$2",
        "3.50": "$4",
        "-0.40": "$-0",
        "0": "$0",
    }
    assert_maps(spark, labels.money_label, exact.TOTAL, expected)


def test_percent_labels_round_half_even_and_preserve_sign(spark):
    expected = {
        0.15: "0.2%",
        0.25: "0.2%",
        -0.04: "-0.0%",
        12345678.0: "12345678.0%",
        None: None,
    }
    assert_maps(spark, labels.percent_label, "double", expected)


def test_timestamps_are_interpreted_in_utc(spark):
    days = {
        "2026-07-20 23:59:59.999999": "2026-07-20",
        "2026-07-21": "2026-07-21",
        "1969-12-31 23:00": "1969-12-31",
    }
    assert_maps(spark, dates.utc_date, "timestamp", days)
    assert_maps(
        spark, dates.report_deadline, "date", {"2026-12-31": "2027-01-01 06:00:00"}
    )
    in_july = {
        "2026-06-30 23:59:59": False,
        "2026-07-01": True,
        "2026-07-31 23:59:59": True,
        "2026-08-01": False,
    }
    assert_maps(
        spark,
        lambda _: dates.in_utc_month("x0", date(2026, 7, 1)),
        "timestamp",
        in_july,
    )


def test_strings_are_parsed_strictly(spark):
    invalid_dates = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-01",
        "2025-01-01\n",
        "2025-01-01T00",
        "+2025-01-01",
        "",
    ]
    assert_maps(
        spark,
        parsing.parse_date,
        "string",
        {"2024-02-29": "2024-02-29", **dict.fromkeys(invalid_dates)},
    )

    valid_amounts = {
        "-3063.605": "-3063.61",
        "0" * 50 + "1.5": "1.50",
        "1.004" + "9" * 60: "1.00",
        "+7": "7.00",
    }
    invalid_amounts = ["99999999.995", "9" * 60, "1.", ".5", "1e3", "NaN", "１"]
    assert_maps(
        spark,
        parsing.parse_money,
        "string",
        {**valid_amounts, **dict.fromkeys(invalid_amounts)},
    )

    counts = {
        "+00216": 216,
        "-2147483648": -(2**31),
        "2147483648": None,
        "106.0": None,
        "1 ": None,
    }
    assert_maps(spark, parsing.parse_count, "string", counts)


def test_is_json_object_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # Synthetic test data: valid payloads, then copies with deliberately corrupted characters.
    valid = [
        '{"a": "x\\n\\u00e9", "b": [1, -2.5e3, {"c": null}], "a": true}',
        " {} ",
        '{"_seal": "x", "n": 10}',
    ]
    cases = valid + [
        "",
        "[]",
        "[{}]",
        "null",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"x"}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    rng = random.Random(3)
    for _ in range(3000):
        text = rng.choice(valid)
        pos = rng.randrange(len(text) + 1)
        cases.append(
            text[:pos]
            + rng.choice(["", *'{}[],:"\\ 0.-+e/\n\t\f\x00'])
            + text[pos + rng.randrange(3) :]
        )
    assert_maps(
        spark,
        parsing.is_json_object,
        "string",
        {None: False, **{text: is_object(text) for text in cases}},
    )
