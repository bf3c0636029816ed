"""Dashboard queries over the stored tables.

*Processed* rows are stored bars with their indicators. *Presented* rows are processed rows converted
to the report's column names and units. The report's CSV export has the same schema, so panels
built on presented rows work with either source.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    max_by,
    rint,
    struct,
    when,
    zeroifnull,
)

from candlewick.functions import display
from candlewick.functions.numeric import round_half_even
from candlewick.functions.times import utc_date, utc_midnight, within_dates
from candlewick.operators.frames import label_counts
from candlewick.operators.ranking import (
    with_global_row_number,
    top_n_overall,
    top_n_per_group,
)
from candlewick.schemas import AUDIT_ENTRY, OHLCV_COLUMNS, FRACTION, PROCESSED_BAR

KPI_COLUMNS = (
    "close",
    "ma_7",
    "ma_30",
    "daily_return_pct",
    "volatility_7d",
    "trend_label",
)
_SNAPSHOT_DECIMALS = {"close": 2, "ma_7": 2, "ma_30": 2, "daily_return_pct": 3}


def to_report_format(processed: DataFrame) -> DataFrame:
    """Rename processed columns to the report's names and convert fractions to percentages."""

    def to_percent(column_name: str) -> Column:
        return rint(col(column_name) * 10**FRACTION.scale) / 10 ** (FRACTION.scale - 2)

    return processed.select(
        "ticker",
        col("date_time").alias("date"),
        *OHLCV_COLUMNS,
        to_percent("daily_return").alias("daily_return_pct"),
        "ma_7",
        "ma_30",
        to_percent("volatility").alias("volatility_7d"),
        "trend_label",
    )


def ticker_list(rows: DataFrame) -> DataFrame:
    """Return the distinct tickers with their row number (``place``) in code point order."""
    return with_global_row_number(rows.select("ticker").distinct(), ["ticker"])


def summarize_dataset(rows: DataFrame, date: Column) -> DataFrame:
    """Return a single row with the row count, ticker count, and first and last dates."""
    return rows.agg(
        F.count("*").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def get_latest_prices(processed: DataFrame) -> DataFrame:
    """Return the latest processed row for each ticker, without forward-filling nulls."""
    return top_n_per_group(processed, ["ticker"], [desc("date_time")]).select(
        *PROCESSED_BAR.names
    )


def get_price_history(
    processed: DataFrame,
    ticker: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return a ticker's rows between ``start`` and ``end``, oldest first.

    Both bounds are inclusive and fall at UTC midnight, so later bars on ``end`` are excluded.
    """
    history = processed.filter(col("ticker") == ticker)
    if start is not None:
        history = history.filter(col("date_time") >= utc_midnight(start))
    if end is not None:
        history = history.filter(col("date_time") <= utc_midnight(end))
    return history.select(*PROCESSED_BAR.names).orderBy("date_time")


def get_price_series(points: DataFrame, symbol: str) -> DataFrame:
    """Return a symbol's price points, oldest first."""
    symbol_points = points.filter(col("symbol") == symbol)
    return symbol_points.select("symbol", "price", "price_time").orderBy("price_time")


def filter_date_range(
    presented: DataFrame, first: dt.date | None, last: dt.date | None
) -> DataFrame:
    """Filter presented rows to a UTC date range, including all of the last day."""
    return presented.filter(within_dates(col("date"), first, last))


def get_latest_kpis(presented: DataFrame) -> DataFrame:
    """Return the KPIs from each ticker's latest row."""
    latest = top_n_per_group(presented, ["ticker"], [desc("date")])
    return latest.select("ticker", col("date").alias("date_time"), *KPI_COLUMNS)


def compute_ticker_totals(presented: DataFrame) -> DataFrame:
    """Compute the per-ticker aggregates used by the summary, snapshot and overview panels."""
    last_non_null_columns = [
        expr(f"max_by({name}, if({name} IS NULL, NULL, date)) AS {name}")
        for name in (*_SNAPSHOT_DECIMALS, "trend_label")
    ]
    return presented.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        *label_counts(),
        F.min("date").alias("first_time"),
        F.max("date").alias("last_time"),
        max_by(struct(*KPI_COLUMNS), "date").alias("newest"),
        struct(*last_non_null_columns).alias("last_known"),
    )


def summary_panel(totals: DataFrame) -> DataFrame:
    """Return each ticker's bar counts by trend, time range and latest KPIs."""
    return totals.select("*", "newest.*").drop("newest", "last_known")


def snapshot_panel(totals: DataFrame) -> DataFrame:
    """Build the :func:`get_latest_snapshot` result from :func:`compute_ticker_totals` output."""
    rounded_columns = [
        _round_for_display(name, places) for name, places in _SNAPSHOT_DECIMALS.items()
    ]
    last_known = totals.selectExpr("ticker", "last_time AS date_time", "last_known.*")
    return last_known.select("ticker", "date_time", *rounded_columns, "trend_label")


def overview_panel(totals: DataFrame) -> DataFrame:
    """Build the :func:`summarize_dataset` result from :func:`compute_ticker_totals` output."""
    return totals.agg(
        zeroifnull(F.sum("bars")).alias("row_count"),
        F.count("ticker").alias("ticker_count"),
        utc_date(F.min("first_time")).alias("first_date"),
        utc_date(F.max("last_time")).alias("last_date"),
    )


def recent_trends(presented: DataFrame, count: int = 15) -> DataFrame:
    """Return each ticker's latest trend labels with the underlying close and moving average."""
    return top_n_per_group(
        presented, ["ticker"], [desc("date")], count, "place"
    ).select(
        "ticker",
        "place",
        col("date").alias("date_time"),
        _round_for_display("close", 2),
        _round_for_display("ma_7", 4),
        "trend_label",
    )


def trend_counts(
    presented: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Count bars per ticker and trend, overall (``bars``) and in a date range (``range_bars``)."""
    return presented.groupBy("ticker", "trend_label").agg(
        F.count("*").alias("bars"),
        count_if(within_dates(col("date"), first, last)).alias("range_bars"),
    )


def get_latest_snapshot(presented: DataFrame) -> DataFrame:
    """Return each ticker's last non-null snapshot values, which may come from different bars."""
    return snapshot_panel(compute_ticker_totals(presented))


def classify_change(change: Column, zero_is_gain: bool) -> Column:
    """Classify a change as ``gain`` or ``loss``. Null counts as a loss."""
    return when(change >= 0 if zero_is_gain else change > 0, "gain").otherwise("loss")


def label_return_direction(processed: DataFrame) -> DataFrame:
    """Label each bar's return as a gain or a loss.

    Zero counts as a gain in ``direction`` and as a loss in ``strict_direction``.
    """
    change = col("daily_return")
    return processed.select(
        "ticker",
        "date_time",
        change,
        classify_change(change, zero_is_gain=True).alias("direction"),
        classify_change(change, zero_is_gain=False).alias("strict_direction"),
    )


def format_quote_board(latest: DataFrame) -> DataFrame:
    """Format processed rows as display strings for a quote board."""
    return latest.select(
        "ticker",
        "date_time",
        display.compact_number(col("volume")).alias("volume_text"),
        display.money_text(col("close")).alias("close_text"),
        display.percent_text(col("daily_return")).alias("return_text"),
        display.trend_badge(col("trend_label")).alias("badge"),
    )


def recent_raw(raw_bars: DataFrame, count: int = 50) -> DataFrame:
    """Return the latest raw bars overall (scope ``all``) and per ticker (scope ``ticker``)."""
    columns = ["ticker", "place", "date_time", *OHLCV_COLUMNS, "source", "created_at"]
    overall = top_n_overall(raw_bars, [desc("date_time"), "ticker"], count)
    per_ticker = top_n_per_group(
        raw_bars, ["ticker"], [desc("date_time")], count, "place"
    )
    return overall.selectExpr("'all' AS scope", *columns).unionByName(
        per_ticker.selectExpr("'ticker' AS scope", *columns)
    )


def get_recent_logs(
    logs: DataFrame, count: int = 100, sequence_column: str = "log_id"
) -> DataFrame:
    """Return the latest audit rows, breaking timestamp ties by descending ``sequence_column``."""
    latest = top_n_overall(logs, [desc("created_at"), desc(sequence_column)], count)
    return latest.select("place", *AUDIT_ENTRY.names)


def _round_for_display(name: str, places: int) -> Column:
    return round_half_even(col(name).cast("double"), places).alias(name)
