"""Synthetic input tables with a high rate of every edge case the schemas allow.

The data is skewed, with one ticker holding over a third of the rows. Duplicate keys have conflicting
values, and any optional field may be null, NaN, infinite, zero, negative or out of range.
"""

import datetime as dt
import json
import math
import random

from candlewick.schemas import OHLCV_COLUMNS, PRICE_COLUMNS
from tests.support import to_price, parse_utc

TICKERS = ["ZQVX"] * 7 + [
    "007",
    "7",
    "^A.B=F",
    "a/b%",
    " ZQVX",
    "ZQVX ",
    "Ö😀",
    "",
    "UNKNOWN",
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.5, 2.0**-13, 1e8, 5e6]
EDGE_CASE_VOLUMES = [None, 0, -700, 10**13]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_replace(value, edge_cases=(None,), rate=0.1):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def make_timestamp(start: str, days: int) -> dt.datetime:
        time_of_day = maybe_replace(0, [1, 43_200 * 10**6, 86_400 * 10**6 - 1], 0.3)
        return parse_utc(start) + dt.timedelta(
            days=rng.randrange(days), microseconds=time_of_day
        )

    def make_ohlcv() -> dict:
        prices = {
            name: maybe_replace(rng.randint(630, 650) / 32, EDGE_CASE_PRICES)
            for name in PRICE_COLUMNS
        }
        return prices | {
            "volume": maybe_replace(rng.randint(1, 9) * 250, EDGE_CASE_VOLUMES)
        }

    def make_bar() -> dict:
        timestamp = maybe_replace(
            make_timestamp("2024-08-25", 130),
            [parse_utc("1969-12-31T23:59:59.5")],
            0.01,
        )
        return {"ticker": rng.choice(TICKERS), "date_time": timestamp, **make_ohlcv()}

    def make_timestamp_string(timestamp: dt.datetime) -> str | None:
        zone = dt.timezone(dt.timedelta(minutes=rng.choice([0, -300, 330])))
        formatted = timestamp.astimezone(zone).isoformat(rng.choice("T "))
        return maybe_replace(
            formatted, [None, "NaT", "2024-11-31", formatted[:10], formatted[:10] + "?"]
        )

    def make_incoming_bar() -> dict:
        bar = make_bar() | {"source": maybe_replace("mirror", [None, "s" * 51])}
        return bar | {"ticker": maybe_replace(bar["ticker"], [None, "NEW", "T" * 11])}

    def make_payload() -> str | None:
        bar = make_incoming_bar()
        fields_without_inf = {
            key: value
            for key, value in bar.items()
            if value not in (math.inf, -math.inf)
        }
        text = json.dumps(
            fields_without_inf | {"date_time": make_timestamp_string(bar["date_time"])}
        )
        return maybe_replace(
            text, [None, "", text[:40], f"[{text}]", text.replace("close", "Close")]
        )

    def make_csv_content() -> str | None:
        columns = rng.sample(["date", "extra", *OHLCV_COLUMNS], maybe_replace(7, [6]))
        rows = [
            bar | {"date": make_timestamp_string(bar["date_time"])}
            for bar in make_batch(make_bar, 6)
        ]
        lines = [
            ",".join(str(row.get(name)) for name in columns[: maybe_replace(7, [0, 3])])
            for row in rows
        ]
        return maybe_replace(
            rng.choice(["\n", "\r\n"]).join([",".join(columns).title(), *lines])
        )

    def make_stored_bars() -> list[dict]:
        bars_by_key = {
            (bar["ticker"], bar["date_time"]): bar for bar in make_batch(make_bar, 900)
        }
        return [
            bar
            | {name: _to_price_or_none(bar[name]) for name in PRICE_COLUMNS}
            | {"created_at": make_timestamp("2024-11-01", 40)}
            for bar in bars_by_key.values()
        ]

    def make_minute_bar() -> dict:
        bar_time = parse_utc("2024-11-28T23:50") + dt.timedelta(
            minutes=rng.randrange(20)
        )
        polled_at = bar_time + dt.timedelta(microseconds=rng.randrange(10**11))
        symbol = rng.choice(TICKERS)
        return {
            "symbol": symbol,
            "bar_time": bar_time,
            "polled_at": polled_at,
            **make_ohlcv(),
        }

    def make_log_entry() -> dict:
        return {
            "ticker": maybe_replace(rng.choice(TICKERS)),
            "event_type": maybe_replace(rng.choice(["VALIDATION", "RAW_INSERT"])),
            "status": maybe_replace(rng.choice(["SUCCESS", "ERROR"])),
            "created_at": make_timestamp("2024-11-01", 9),
        }

    def make_batch(factory, count: int) -> list:
        return [factory() for _ in range(count)]

    return {
        "watchlists": make_batch(
            lambda: {"tickers": maybe_replace(",".join(rng.sample(TICKERS, 5)))}, 12
        ),
        "vendor_files": [
            {"ticker": "7", "feed_rank": 1, "content": text}
            for text in make_batch(make_csv_content, 40)
        ],
        "vendor_bars": [
            bar
            | {
                "feed_rank": maybe_replace(2, [1, 3], 0.02),
                "bar_time": make_timestamp_string(bar["date_time"]),
            }
            | {"volume": maybe_replace(1000.75, [None, math.nan, -0.5, 1e19])}
            for bar in make_batch(make_bar, 700)
        ],
        "daily_bars": [
            bar | {"date": bar["date_time"].date()}
            for bar in make_batch(make_bar, 2500)
        ],
        "bar_messages": [
            {"arrived_at": make_timestamp("2024-12-05", 20), "payload": text}
            for text in make_batch(make_payload, 600)
        ],
        "landed_bars": [
            bar
            | {
                "date_time": maybe_replace(bar["date_time"]),
                "created_at": make_timestamp("2024-12-01", 9),
            }
            for bar in make_batch(make_incoming_bar, 400) * 2
        ],
        "raw_bars": make_stored_bars(),
        "price_points": [
            bar
            | {
                "symbol": bar["ticker"],
                "price_time": bar["date_time"],
                "price": bar["close"],
            }
            for bar in make_stored_bars()
        ],
        "ingestion_logs": make_batch(make_log_entry, 300),
        "minute_bars": make_batch(make_minute_bar, 300) * 2,
    }


def _to_price_or_none(value: float | None):
    return to_price(value) if value is not None and abs(value) < 1e8 else None
