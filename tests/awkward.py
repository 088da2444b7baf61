"""Synthetic tables for a small chain of clubs, covering the edge cases that their schemas allow."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from daytally.sources import tables

MAX_MONEY = Decimal("99999999.99")
MAX_INT = 2**31 - 1

LOCATIONS = [
    (1, "Velmora Quay Club", "Port"),
    (2, "Velmora Quay Club", "Port"),
    (3, "velmora quay club ", "Port"),
    (5, "All locations", "port"),
    (8, "Café 100%s", "Hill, QM"),
    (13, "Café 100%s", "Hill, QM"),
    (-4, "\U0001f3ca", ""),
    (2**40, "Ａ", ""),
    (21, "", "Nowhere"),
]
KNOWN_LOCATION_IDS = [location[0] for location in LOCATIONS]
NO_HISTORY_LOCATION_ID = 21
UNKNOWN_LOCATION_IDS = [77, 78]

# Every location sends a valid record on these dates, so the dates pass validation.
VALID_DATES = [date(2026, 7, 20), date(2026, 7, 25)]

EDGE_CASE_AMOUNTS = [
    0,
    0,
    Decimal("0.01"),
    Decimal("-0.01"),
    -250,
    MAX_MONEY,
    -MAX_MONEY,
    Decimal("80000169.99"),
]
EDGE_CASE_COUNTS = [0, 0, 1, -1, -7, MAX_INT, -MAX_INT - 1]
NEAR_THRESHOLD_AMOUNTS = [
    Decimal(text)
    for text in ("1149.94", "1149.95", "1150.00", "850.05", "850.06", "850.00")
]


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    return {
        tables.LOCATIONS: LOCATIONS,
        tables.MEMBERS: _generate_members(rng),
        tables.DAILY_FLASH: _generate_history(
            rng, _random_projected_metrics, date(2026, 7, 28)
        ),
        tables.DAILY_ACTUALS: _generate_history(
            rng, _random_actual_metrics, date(2026, 7, 22)
        ),
        tables.FLASH_FEED: _generate_daily_feed(rng, _random_projected_metrics),
        tables.ACTUALS_FEED: _generate_daily_feed(rng, _random_actual_metrics),
        tables.LOCATION_FEED: _generate_location_feed(rng),
        tables.MEMBER_FEED: _generate_sign_ups(rng),
        tables.SHEET_LINES: _generate_csv_lines(rng),
        tables.PLAN_BASELINES: _generate_baselines(rng),
        tables.GROWTH_RATES: _generate_growth_rates(rng),
        tables.SCENARIO_RATES: _generate_scenario_rates(rng),
    }


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _maybe(rng: random.Random, value: object, null_probability: float = 0.08) -> object:
    return None if rng.random() < null_probability else value


def _random_location_id(rng: random.Random) -> int | None:
    return _maybe(rng, rng.choice(KNOWN_LOCATION_IDS + UNKNOWN_LOCATION_IDS))


def _random_projected_metrics(rng: random.Random) -> tuple:
    return (
        rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.06 else Decimal(1000),
        rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.1 else rng.randint(80, 120),
    )


def _random_actual_metrics(rng: random.Random) -> tuple:
    typical_revenue = (
        rng.choice(NEAR_THRESHOLD_AMOUNTS)
        if rng.random() < 0.25
        else Decimal(rng.randint(75_000, 125_000)) / 100
    )
    return (
        rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.04 else typical_revenue,
        rng.choice(EDGE_CASE_COUNTS) if rng.random() < 0.1 else rng.randint(80, 120),
    )


def _generate_history(
    rng: random.Random, generate_metrics, end_date: date
) -> list[tuple]:
    rows = []
    for location_id in KNOWN_LOCATION_IDS + UNKNOWN_LOCATION_IDS[:1]:
        metrics = generate_metrics(rng)
        for day in _date_range(
            date(2026, 4, 20) + timedelta(days=rng.randrange(20)), end_date
        ):
            metrics = metrics if rng.random() < 0.25 else generate_metrics(rng)
            is_missing = rng.random() < (0.07 if day < date(2026, 7, 20) else 0.7)
            if not (
                is_missing
                or location_id == NO_HISTORY_LOCATION_ID
                or day in (date(2026, 5, 17), *VALID_DATES)
            ):
                rows.append((day, location_id, *metrics))
    rng.shuffle(rows)
    return [(2**35 + 3 * index, *row) for index, row in enumerate(rows)]


def _simulate_delivery(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Assign feed IDs out of timestamp order and duplicate some messages to simulate at-least-once delivery."""
    rng.shuffle(messages)
    rows = [(feed_id, *message) for feed_id, message in enumerate(messages, start=-5)]
    rows += rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _generate_daily_feed(rng: random.Random, generate_metrics) -> list[tuple]:
    # Include arrivals within a microsecond of the deadline, the 48-hour mark and a month boundary.
    delays = [
        timedelta(hours=hours)
        for hours in (-6, 20, 20, 30, 48, 24 * 5, 24 * 12, 24 * 40)
    ]
    jitter = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 1)]
    messages = []
    for day in _date_range(date(2026, 7, 16), date(2026, 8, 3)):
        midnight = datetime.combine(day, time())
        for location_id in KNOWN_LOCATION_IDS + UNKNOWN_LOCATION_IDS:
            if day in VALID_DATES:
                messages.append(
                    (
                        midnight - timedelta(days=1),
                        day,
                        location_id,
                        rng.randint(700, 1300),
                        100,
                    )
                )
            for _ in range(
                rng.choice([0, 1, 1, 2, 3]) * (4 if location_id == 1 else 1)
            ):
                revenue, attendance = generate_metrics(rng)
                revenue = (
                    rng.choice([10**8, -(10**8), 10**11])
                    if rng.random() < 0.05
                    else revenue
                )
                payload = [
                    _maybe(rng, value, 0.03)
                    for value in (day, location_id, revenue, attendance)
                ]
                messages.append(
                    (midnight + rng.choice(delays) + rng.choice(jitter), *payload)
                )
    for day in (
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2000, 1, 1),
        date(2026, 5, 17),
        date(9999, 12, 31),
    ):
        messages.append((datetime(2026, 8, 2, 12), day, 2, *generate_metrics(rng)))
    return _simulate_delivery(rng, messages)


def _generate_location_feed(rng: random.Random) -> list[tuple]:
    texts = ["North", " North ", "", "\U0001f3ca" * 100, "x" * 101, "y" * 100 + " "]
    messages = [
        (
            datetime(2026, 8, rng.randint(1, 3)),
            _random_location_id(rng),
            _maybe(rng, rng.choice(texts)),
            _maybe(rng, rng.choice(texts)),
        )
        for _ in range(45)
    ]
    return _simulate_delivery(rng, messages)


def _generate_members(rng: random.Random) -> list[tuple]:
    statuses = [
        "active",
        " ACTIVE ",
        "active\t",
        "actİve",
        "Cancelled",
        "frozen ",
        "",
        "gelé",
    ]
    days = _date_range(date(2026, 2, 1), date(2026, 8, 31))
    return [
        (
            7 * index,
            rng.choice(KNOWN_LOCATION_IDS[:5] + UNKNOWN_LOCATION_IDS),
            rng.choice(days),
            rng.choice(statuses),
        )
        for index in range(150)
    ]


def _generate_sign_ups(rng: random.Random) -> list[tuple]:
    payloads = ['{"join_date": "2026-08-30"}', '{"join_date": "2026-02-30"}', "{", None]
    return _simulate_delivery(
        rng,
        [
            (datetime(2026, 8, 1), _random_location_id(rng), rng.choice(payloads))
            for _ in range(30)
        ],
    )


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    dates = ["2025-12-01"] * 12 + [
        " 0001-01-01 ",
        "0000-01-01",
        "2025-02-29",
        "2025-12-1",
        "2025-12-01\n",
        "",
    ]
    amounts = ["12.50"] * 12 + [
        "+0012.345",
        "-0.005",
        "99999999.994",
        "99999999.995",
        "1.",
        ".5",
        "1e3",
        "$5",
        "\t1",
    ]
    counts = ["7"] * 12 + [
        "+007",
        "-2147483648",
        "2147483648",
        "7.0",
        "１２",
        " 8 ",
        "8\n",
        "0" * 30 + "1",
    ]
    lines = [
        ",".join(map(rng.choice, (dates, amounts, counts, amounts, counts)))
        for _ in range(200)
    ]
    lines += [
        None,
        "",
        ",,,,",
        "2025-12-01,1,1,1",
        "2025-12-01,1,1,1,1,",
        '2025-12-01,"1,000.00",1,1,1',
    ]
    return [
        (line_id, _random_location_id(rng), "december.csv", line)
        for line_id, line in enumerate(lines)
    ]


def _random_rate(rng: random.Random, low: int, high: int) -> Decimal | None:
    basis_points = (
        rng.choice([-99_999, -15_000, 0, 99_999])
        if rng.random() < 0.1
        else rng.randint(low, high)
    )
    return _maybe(rng, Decimal(basis_points) / 10_000)


def _generate_baselines(rng: random.Random) -> list[tuple]:
    return [
        (
            baseline_id,
            _random_location_id(rng),
            _maybe(rng, rng.choice([*EDGE_CASE_AMOUNTS, *NEAR_THRESHOLD_AMOUNTS])),
            _maybe(rng, rng.choice([*EDGE_CASE_COUNTS, 90, 101])),
            _random_rate(rng, -500, 1500),
        )
        for baseline_id in range(40)
    ]


def _generate_growth_rates(rng: random.Random) -> list[tuple]:
    days = [
        date(2026, 1, 1),
        date(2026, 5, 18),
        *_date_range(date(2026, 7, 20), date(2026, 8, 18)),
    ]
    days += [date(2026, 7, 20)] * 3
    return [
        (
            rate_id,
            _maybe(rng, rng.choice(days)),
            _random_location_id(rng),
            _random_rate(rng, 9800, 10300),
            _random_rate(rng, 9800, 10300),
        )
        for rate_id in rng.sample(range(1000), 400)
    ]


def _generate_scenario_rates(rng: random.Random) -> list[tuple]:
    days = _date_range(date(2026, 4, 1), date(2026, 8, 1))[::15]
    return [
        (
            rate_id,
            _maybe(rng, rng.choice(["storm", "Storm", ""])),
            _random_location_id(rng),
            _maybe(rng, rng.choice(days), 0.3),
            _maybe(rng, rng.choice(days), 0.3),
            _random_rate(rng, -10_000, 3000),
            _random_rate(rng, -12_000, 3000),
        )
        for rate_id in rng.sample(range(1000), 80)
    ]
