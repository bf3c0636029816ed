"""Pure-Python reference indicators for one series using exact fractions, and test data builders."""

import datetime as dt
import math
import random
import statistics
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from tests.support import to_price, parse_utc

TREND_BAND = Fraction(5, 1000)


def round_half_away(value: Fraction | None, places: int) -> float | None:
    if value is None:
        return None
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def round_half_even(value: Fraction | None, places: int) -> float | None:
    return None if value is None else float(round(value, places))


def compute_daily_indicators(closes: Sequence[float]) -> list[tuple]:
    """Return ``(ma_7, ma_30, daily_return_pct, volatility_7d, trend_label)`` for each close."""
    exact_closes = [Fraction(close) for close in closes]
    returns = [
        None,
        *(
            100 * (curr - prev) / prev if prev else None
            for prev, curr in zip(exact_closes, exact_closes[1:])
        ),
    ]
    rows = []
    for end, close in enumerate(exact_closes, 1):
        metrics = (
            _mean(exact_closes[:end][-7:]),
            _mean(exact_closes[:end][-30:]),
            returns[end - 1],
        )
        rounded = [
            round_half_away(metric, 4)
            for metric in (*metrics, _stddev(returns[:end][-7:]))
        ]
        ma_7 = Fraction(str(rounded[0]))
        rows.append(
            (
                *rounded,
                _classify_trend(
                    close > ma_7 * (1 + TREND_BAND), close < ma_7 * (1 - TREND_BAND)
                ),
            )
        )
    return rows


def compute_stored_indicators(closes: Sequence[Decimal | None]) -> list[tuple]:
    """Return ``(daily_return, ma_7, ma_30, volatility, trend_label)`` for each close."""
    exact_closes = [None if close is None else Fraction(close) for close in closes]
    previous_close, returns, rows = None, [], []
    for end, close in enumerate(exact_closes, 1):
        filled_close = previous_close if close is None else close
        returns.append(filled_close / previous_close - 1 if previous_close else None)
        previous_close = filled_close
        ma_7 = _mean(exact_closes[:end][-7:])
        deviation = (close - ma_7) / ma_7 if ma_7 and close is not None else 0
        rows.append(
            (
                round_half_even(returns[-1], 6),
                to_price(round_half_even(ma_7, 4)),
                to_price(round_half_even(_mean(exact_closes[:end][-30:]), 4)),
                round_half_even(_stddev(returns[-7:]), 6),
                _classify_trend(deviation > TREND_BAND, deviation < -TREND_BAND),
            )
        )
    return rows


def make_edge_case_closes(seed: int, count: int) -> list[Decimal | None]:
    """Generate a random walk with null runs, zeros and outliers. Small steps often tie means."""
    rng = random.Random(seed)
    closes, ticks = [], 1600
    while len(closes) < count:
        ticks = max(ticks + rng.randint(-12, 12), 1)
        random_value = rng.random()
        if random_value < 0.03:
            closes += [None] * rng.choice([1, 2, 8, 45])
        elif random_value < 0.07:
            closes.append(to_price(rng.choice(["0", "0.0001", "99999999.9999", "-3"])))
        else:
            closes += [to_price(ticks / 10_000)] * rng.choice([1, 1, 1, 9])
    return closes[:count]


def make_stored_bars(
    ticker: str, closes: Sequence[Decimal | None], hours: int = 24
) -> list[dict]:
    start = parse_utc("2023-01-01")
    timestamps = (start + dt.timedelta(hours=hours * i) for i in range(len(closes)))
    return [
        {
            "ticker": ticker,
            "date_time": timestamp,
            "close": close,
            "created_at": timestamp,
        }
        for timestamp, close in zip(timestamps, closes)
    ]


def daily_bars(
    ticker: str, closes: Sequence[float | None], per_date: int = 1
) -> list[dict]:
    start = dt.date(2024, 7, 10)
    return [
        {
            "ticker": ticker,
            "date": start + dt.timedelta(days=i // per_date),
            "close": close,
        }
        for i, close in enumerate(closes)
    ]


def _mean(values: Sequence[Fraction | None]) -> Fraction | None:
    non_null = [value for value in values if value is not None]
    return statistics.mean(non_null) if non_null else None


def _stddev(values: Sequence[Fraction | None]) -> Fraction | None:
    non_null = [value for value in values if value is not None]
    if len(non_null) < 2:
        return None
    return Fraction(
        math.isqrt(math.floor(statistics.variance(non_null) * 10**60)), 10**30
    )


def _classify_trend(is_up: bool, is_down: bool) -> str:
    return "UP" if is_up else "DOWN" if is_down else "NEUTRAL"
