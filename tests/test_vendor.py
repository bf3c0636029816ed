import datetime as dt
import math

from candlewick.operators import vendor
from candlewick.schemas import OHLCV_COLUMNS
from tests.support import collect_ordered_by, table, collect_sorted_tuples

# Synthetic vendor files, several of them intentionally malformed.
CSV_CONTENTS = [
    "Volume,CLOSE,Extra,Low,High,Open,Date\r\n"
    "-7.9,2,x,1e0,inf,1d,2024-01-02 23:00:00-05:00\r\n"
    "\r\n"
    "9007199254740993,n/a,,.5,NaN,1e999,2024-01-03\r\n"
    "1,1,1,1,1,1,2023-02-29\r\n"
    "1,1\r\n",
    "date,open,high,low,close,volume\n2024-01-04,3\n2024-01-04,3",
    "Date,Close,Open\n2024-01-02,1,1\n",
    "date,open,high,low,close,volume\n\n",
    "Quota used up",
    "",
    None,
]


def create_vendor_files_df(spark):
    return table(
        spark,
        "vendor_files",
        [{"ticker": "A", "content": text} for text in CSV_CONTENTS],
    )


def test_validation_checks_for_empty_files_before_missing_columns(spark):
    validated_df = vendor.validate_files(create_vendor_files_df(spark))
    actual = collect_ordered_by(
        validated_df, ["file_id"], ["status", "missing", "data_lines"]
    )
    expected_valid = [("OK", None, 4), ("OK", None, 2)]
    assert actual == [
        *expected_valid,
        ("MISSING_COLUMNS", "high,low,volume", 1),
        *[("EMPTY", None, 0)] * 4,
    ]


def test_normalization_maps_columns_by_header_and_parses_only_finite_numbers(spark):
    normalized_df = vendor.normalize_files(create_vendor_files_df(spark)).select(
        "file_id", "line_no", "date", *OHLCV_COLUMNS
    )
    assert collect_sorted_tuples(normalized_df) == [
        (0, 2, dt.date(2024, 1, 2), None, None, 1.0, 2.0, -7),
        (0, 4, dt.date(2024, 1, 3), None, None, 0.5, None, 9007199254740993),
        (1, 2, dt.date(2024, 1, 4), 3.0, None, None, None, None),
        (1, 3, dt.date(2024, 1, 4), 3.0, None, None, None, None),
    ]


def test_watchlist_tickers_are_normalized_and_counted_once_per_list(spark):
    watchlists_df = table(
        spark, "watchlists", [{"tickers": t} for t in ("a, A ,\tb.x,, ", "A", "", None)]
    )
    assert collect_sorted_tuples(vendor.get_watched_tickers(watchlists_df)) == [
        ("A", 2),
        ("B.X", 1),
    ]


def test_preferred_feed_is_selected_even_with_one_incomplete_row(spark, either_scale):
    rows = [{"ticker": "A", "feed_rank": 1}, {"ticker": "a", "feed_rank": 3}]
    rows += [{"ticker": "A", "feed_rank": 2, "close": 1.0}] * 60
    preferred_df = vendor.select_preferred_feed(table(spark, "vendor_bars", rows))
    assert collect_sorted_tuples(preferred_df.select("ticker", "feed_rank")) == [
        ("A", 1),
        ("a", 3),
    ]


def test_published_records_are_in_utc_and_rounded_half_to_even(spark):
    values = {
        "open": 0.03125,
        "high": math.inf,
        "low": 0.09375,
        "close": math.nan,
        "volume": 1e19,
    }
    times = ("2024-01-02 00:00:00+09:00", "NaT")
    rows = [{"ticker": "A", "bar_time": time, **values} for time in times]
    assert collect_sorted_tuples(
        vendor.to_bar_records(table(spark, "vendor_bars", rows))
    ) == [
        (
            0,
            "A",
            "2024-01-01T15:00:00+00:00",
            0.0312,
            None,
            0.0938,
            None,
            None,
            "vendor",
        )
    ]
