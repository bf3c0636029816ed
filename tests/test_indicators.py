import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlewick.functions.times import within_dates
from candlewick.operators import daily, incremental, serving, stored
from candlewick.schemas import (
    BAR_KEY,
    DAILY_INDICATORS,
    PROCESSED_BAR,
    STORED_INDICATORS,
)
from tests import brute_force
from tests.brute_force import make_edge_case_closes, daily_bars, make_stored_bars
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_ordered_by,
    to_price,
    table,
    collect_sorted_tuples,
)


def raw(spark, bars):
    return table(spark, "raw_bars", bars)


def daily_figures(spark, closes, per_date=1):
    bars_df = table(spark, "daily_bars", daily_bars("A", closes, per_date))
    return collect_ordered_by(daily.enrich(bars_df), ["bar_id"], DAILY_INDICATORS.names)


def stored_figures(spark, closes):
    bars_df = raw(spark, make_stored_bars("A", closes))
    return collect_ordered_by(
        stored.enrich(bars_df), ["date_time"], STORED_INDICATORS.names
    )


def indicators_by_key(bars: list[dict]) -> dict[tuple, tuple]:
    result = {}
    for ticker in {bar["ticker"] for bar in bars}:
        series = sorted(
            (bar["date_time"], bar["close"]) for bar in bars if bar["ticker"] == ticker
        )
        indicators = brute_force.compute_stored_indicators(
            [close for _, close in series]
        )
        result |= {(ticker, time): row for (time, _), row in zip(series, indicators)}
    return result


@pytest.fixture(scope="module")
def history_and_new() -> tuple[list[dict], list[dict]]:
    """Return history and a batch with scattered late bars (one before a null run) and a new ticker."""
    gap_bars = make_stored_bars(
        "GAP",
        [to_price(n % 7 + 1) for n in range(100)] + [None] * 80 + [to_price(2)] * 99,
    )
    walk_bars = make_stored_bars("WALK", make_edge_case_closes(7, 600))
    new_bars = [
        gap_bars[99],
        walk_bars[0],
        walk_bars[200],
        walk_bars[201],
        walk_bars[450],
        walk_bars[-1],
    ]
    history = [
        bar for bar in gap_bars + walk_bars if bar not in new_bars
    ] + make_stored_bars("IDLE", [to_price(1)] * 40)
    return history, new_bars + make_stored_bars("NEW", [to_price(1), to_price(2)])


def test_daily_indicators_match_known_values(spark):
    assert daily_figures(
        spark, [100.0, 102.0, 101.0, 104.0, 102.0, 99.0, 98.0, 103.0]
    ) == [
        (100.0, 100.0, None, None, "NEUTRAL"),
        (101.0, 101.0, 2.0, None, "UP"),
        (101.0, 101.0, -0.9804, 2.1075, "NEUTRAL"),
        (101.75, 101.75, 2.9703, 2.0588, "UP"),
        (101.8, 101.8, -1.9231, 2.3391, "NEUTRAL"),
        (101.3333, 101.3333, -2.9412, 2.5485, "DOWN"),
        (100.8571, 100.8571, -1.0101, 2.3048, "DOWN"),
        (101.2857, 101.125, 5.102, 2.9355, "UP"),
    ]


def test_daily_bars_without_finite_close_are_dropped(spark):
    actual = daily_figures(spark, [0.0, 100.0, None, math.nan, math.inf, 110.0])
    assert [row[2] for row in actual] == [None, None, 10.0]


@pytest.mark.parametrize("closes", [(99.5, 100.5), (100.5, 99.5)])
def test_close_on_trend_band_boundary_is_neutral(spark, closes):
    assert daily_figures(spark, closes)[-1][-1] == "NEUTRAL"
    assert (
        stored_figures(spark, [to_price(close) for close in closes])[-1][-1]
        == "NEUTRAL"
    )


def test_null_stored_close_is_forward_filled_for_returns_only(spark):
    actual = stored_figures(spark, [to_price(100), None, to_price(110)])
    assert [(row[0], row[1], row[4]) for row in actual] == [
        (None, 100, "NEUTRAL"),
        (0.0, 100, "NEUTRAL"),
        (0.1, 105, "UP"),
    ]


def test_daily_indicators_match_exact_arithmetic(spark, either_scale):
    rng = random.Random(5)
    closes = [
        rng.choice([0, -2, *[rng.randint(630, 650) / 32] * 30]) for _ in range(300)
    ]
    closes += [float(np.float32(rng.uniform(40, 41))) for _ in range(200)]
    assert_close(
        daily_figures(spark, closes, per_date=60),
        brute_force.compute_daily_indicators(closes),
    )


def test_stored_indicators_match_exact_arithmetic(spark, either_scale):
    closes = [None, None, *make_edge_case_closes(1, 900)]
    assert_close(
        stored_figures(spark, closes), brute_force.compute_stored_indicators(closes)
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [
        (dt.date(2023, 3, 25), dt.date(2023, 6, 1)),
        (None, dt.date(2023, 2, 1)),
        (dt.date(2023, 7, 1), None),
    ],
)
def test_enrich_date_range_matches_full_recompute(spark, either_scale, first, last):
    gap_bars = make_stored_bars(
        "GAP", [to_price(4), to_price(5)] + [None] * 90 + [to_price(6)] * 3
    )
    bars_df = raw(
        spark, gap_bars + make_stored_bars("A", make_edge_case_closes(2, 800), hours=7)
    )
    expected = stored.enrich(bars_df).filter(
        within_dates(col("date_time"), first, last)
    )
    assert_same_rows(stored.enrich_date_range(bars_df, first, last), expected)


def test_enrich_latest_matches_full_recompute(spark):
    suffixes = [
        [None] * gap + [to_price(6)] * tail for gap in (0, 25, 70) for tail in (0, 1, 5)
    ]
    series = [
        make_stored_bars(f"T{n}", make_edge_case_closes(n, 90) + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    bars_df = raw(spark, [bar for ticker_bars in series for bar in ticker_bars])
    actual = stored.enrich_latest(bars_df).select(*PROCESSED_BAR.names)
    assert_same_rows(actual, serving.get_latest_prices(stored.enrich(bars_df)))


def test_upserting_refreshed_rows_matches_full_recompute(
    spark, either_scale, history_and_new
):
    history, new_bars = history_and_new
    refreshed_df = incremental.compute_refreshed_rows(
        raw(spark, history), raw(spark, new_bars)
    )
    upserts = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            refreshed_df.select(*BAR_KEY, *STORED_INDICATORS.names)
        )
    }
    updated = indicators_by_key(history) | upserts
    expected = indicators_by_key(history + new_bars)
    assert_close([updated[key] for key in expected], list(expected.values()))
    assert len(upserts) < len(expected) / 3


def test_recompute_stale_rows_returns_only_changed_rows(
    spark, either_scale, history_and_new
):
    history, new_bars = history_and_new
    before = indicators_by_key(history)
    after = indicators_by_key(history + new_bars)
    changed = [
        (*key, *after[key], old[-1]) for key, old in before.items() if old != after[key]
    ]
    actual = incremental.recompute_stale_rows(raw(spark, history), raw(spark, new_bars))
    assert_close(collect_sorted_tuples(actual), sorted(changed))


def test_new_bars_are_enriched_in_event_time_order(
    spark, either_scale, history_and_new
):
    history, new_bars = history_and_new
    expected = indicators_by_key(history + new_bars)
    actual = incremental.enrich_new(raw(spark, history), raw(spark, new_bars))
    keys = sorted((bar["ticker"], bar["date_time"]) for bar in new_bars)
    assert_close(
        collect_ordered_by(actual, BAR_KEY, STORED_INDICATORS.names),
        [expected[key] for key in keys],
    )
