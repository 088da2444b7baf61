"""Check that samples and approximate aggregates stay within their stated bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from daytally.operators import anomalies, audits, feeds, trends
from daytally.sources.tables import declare_table
from tests.building import (
    make_df,
    make_pairs_with_pcts,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(5)
    series = {
        location_id: [
            None if rng.random() < 0.02 else round(rng.gauss(0, 9), 1)
            for _ in range(rng.randrange(57))
        ]
        for location_id in range(800)
    }
    return make_pairs_with_pcts(spark, series)


@pytest.fixture(scope="module")
def pcts(pairs):
    rows = collect_rows(pairs, "date", "location_id", "revenue_variance_pct")
    return {
        (row_date, location_id): pct and Decimal(pct)
        for row_date, location_id, pct in rows
    }


def get_stratum(pct):
    return "flagged" if pct is not None and abs(pct) >= 15 else "normal"


def test_audit_sample_has_exact_size_per_stratum(pairs, pcts):
    stratum_sizes = Counter(
        (row_date[:7], get_stratum(pct)) for (row_date, _), pct in pcts.items()
    )
    sample = collect_rows(audits.draw_audit_sample(pairs))
    assert len({row[:2] for row in sample}) == len(sample)
    assert Counter((row_date[:7], stratum) for row_date, _, stratum, *_ in sample) == {
        key: math.ceil(size / (10 if key[1] == "flagged" else 100))
        for key, size in stratum_sizes.items()
    }
    for row_date, location_id, stratum, size, pct in sample:
        assert (pct and Decimal(pct)) == pcts[row_date, location_id]
        assert (stratum, size) == (
            get_stratum(pcts[row_date, location_id]),
            stratum_sizes[row_date[:7], stratum],
        )
    assert 0.4 < sum(row[1] < 400 for row in sample) / len(sample) < 0.6


def test_audit_sample_depends_only_on_seed(pairs, monkeypatch):
    sample = collect_sorted_rows(audits.draw_audit_sample(pairs))
    assert (
        len(set(collect_rows(audits.draw_audit_sample(pairs, seed=43))) & set(sample))
        < len(sample) / 4
    )
    monkeypatch.setattr(audits, "_BIN_BITS", 2)
    assert collect_sorted_rows(audits.draw_audit_sample(pairs.repartition(3))) == sample


def test_quantiles_stay_within_rank_error_bound(pairs, pcts):
    estimates = collect_rows(trends.compute_variance_quantiles(pairs))
    assert len(estimates) == 3 * len(trends.PERCENTILES)
    for month, percentile, size, estimate in estimates:
        values = [
            pct
            for (row_date, _), pct in pcts.items()
            if row_date[:7] == month[:7] and pct is not None
        ]
        assert size == len(values)
        assert Decimal(estimate) in values
        assert (
            sum(value < Decimal(estimate) for value in values)
            <= size * (percentile + 0.5) / 100 + 1
        )
        assert (
            sum(value <= Decimal(estimate) for value in values)
            >= size * (percentile - 0.5) / 100 - 1
        )


def test_sketches_estimate_distinct_flagged_locations(pairs, pcts):
    flagged = [
        (date.fromisoformat(key[0]), key[1])
        for key, pct in pcts.items()
        if get_stratum(pct) == "flagged"
    ]
    ids_by_period = defaultdict(list)
    min_date = min(flagged)[0]
    for day, location_id in flagged:
        period_starts = {
            "week": day - timedelta(days=day.weekday()),
            "month": day.replace(day=1),
            "all": min_date,
        }
        for level, start in period_starts.items():
            ids_by_period[level, str(start)].append(location_id)

    estimates = collect_rows(
        anomalies.estimate_flagged_locations(anomalies.build_daily_sketches(pairs))
    )
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in ids_by_period.items()
    )
    for level, start, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(ids_by_period[level, start])), rel=0.05, abs=2
        )


def test_heavy_hitters_include_location_at_threshold(spark):
    location_ids = (
        [1] * 200 + [2] * 199 + [None] * 900 + list(range(100, 6701)) + [3] * 3000
    )
    messages_df = make_df(
        spark,
        declare_table("senders", location_id="bigint"),
        [(key,) for key in location_ids],
    )
    assert collect_sorted_rows(feeds.find_heavy_hitters(messages_df)) == [
        (1, 200, 10_000),
        (3, 3000, 10_000),
    ]
