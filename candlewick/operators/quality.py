"""Data quality checks: invalid records, gaps and cross-table reconciliation."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from candlewick.functions.numeric import TICKS_PER_UNIT, is_finite, nan_to_null
from candlewick.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
    within_dates,
    parse_date_prefix,
)
from candlewick.schemas import BAR_KEY, PRICE_COLUMNS

# Closes that differ by at most one stored tick are treated as equal.
PRICE_TOLERANCE = 1 / TICKS_PER_UNIT

_BAR_QUALITY_CHECKS = {
    "no_close": "close IS NULL",
    "zero_close": "close = 0",
    "negative_price": "least(open, high, low, close) < 0",
    "high_below_low": "high < low",
    "negative_volume": "volume < 0",
}


def compute_error_rates(logs: DataFrame) -> DataFrame:
    """Count audit rows and tickers per UTC day, stage and status, with the share of daily rows."""
    totals = logs.groupBy(
        utc_date("created_at").alias("day"), "event_type", "status"
    ).agg(
        count("*").alias("entries"),
        count_distinct("ticker").alias("tickers"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    share_expr = "entries / sum(entries) OVER (PARTITION BY day) AS share"
    return totals.selectExpr(
        "day",
        "event_type",
        "status",
        "entries",
        "tickers",
        share_expr,
        "first_at",
        "last_at",
    )


def detect_outages(logs: DataFrame) -> DataFrame:
    """Find runs of consecutive UTC hours in which most audit rows are errors.

    Hours without audit rows do not end an outage. Rows are pre-aggregated by hour, so the global
    sort is bounded by the number of hours.
    """
    error_time = expr("if(status = 'ERROR', created_at, NULL)")
    hourly_stats = logs.groupBy(
        time_bucket("created_at", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        count("*").alias("entries"),
        count(error_time).alias("errors"),
        F.min(error_time).alias("started_at"),
        F.max(error_time).alias("ended_at"),
    )
    return (
        hourly_stats.withColumn("is_down", expr("2 * errors > entries"))
        .withColumn("sound_hours", expr("count_if(NOT is_down) OVER (ORDER BY hour)"))
        .filter("is_down")
        .groupBy("sound_hours")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("entries").alias("entries"),
            F.sum("errors").alias("errors"),
        )
        .drop("sound_hours")
    )


def check_freshness(
    tickers: DataFrame, raw_bars: DataFrame, as_of: dt.date, stale_after_days: int
) -> DataFrame:
    """Compute the days from each ticker's last close to ``as_of``. ``tickers`` must be distinct.

    ``status`` is ``NO_CLOSE`` if there is no close, ``STALE`` if the lag exceeds
    ``stale_after_days``, and ``FRESH`` otherwise. Bars dated after ``as_of`` are ignored.
    """
    closes = raw_bars.filter(
        isnotnull("close") & within_dates(col("date_time"), None, as_of)
    )
    last_closes = closes.groupBy("ticker").agg(
        F.max("date_time").alias("last_close_at")
    )
    days_behind = datediff(lit(as_of), utc_date("last_close_at")).alias("days_behind")
    status_expr = f"""CASE WHEN days_behind IS NULL THEN 'NO_CLOSE'
        WHEN days_behind > {stale_after_days:d} THEN 'STALE' ELSE 'FRESH' END"""
    lags = tickers.join(last_closes, "ticker", "left").select(
        "ticker", "last_close_at", days_behind
    )
    return lags.withColumn("status", expr(status_expr))


def count_bar_faults(bars: DataFrame) -> DataFrame:
    """Count the landed bars that fail each quality check, per ticker. A bar may fail several."""
    cleaned = bars.withColumns(
        {price_col: nan_to_null(price_col) for price_col in PRICE_COLUMNS}
    )
    return cleaned.groupBy("ticker").agg(
        expr("count(*) AS row_count"),
        expr("count(*) - count(date_time) AS no_time"),
        expr("count(date_time) - count(DISTINCT date_time) AS resent"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _BAR_QUALITY_CHECKS.items()
        ],
    )


def find_missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find the ranges of missing trading dates between each ticker's first and last date.

    A trading date is a date on which at least one ticker has a finite close.
    """
    ticker_dates = bars.filter(is_finite("close")).select("ticker", "date")
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    gap_length = col("number") - lag("number").over(ticker_window) - 1
    return (
        ticker_dates.distinct()
        .join(_build_trading_calendar(bars), "date")
        .select(
            "ticker",
            lag("date_after").over(ticker_window).alias("gap_start"),
            col("date_before").alias("gap_end"),
            gap_length.cast("bigint").alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def find_refetch_sources(bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Find the highest-priority feed with a positive close, if any, for each missing trading day."""
    gaps = find_missing_trading_days(bars)
    gap_dates = gaps.select(
        "ticker", explode(sequence("gap_start", "gap_end")).alias("date")
    )
    missing_dates = gap_dates.join(_build_trading_calendar(bars), "date", "left_semi")
    candidates = _get_feed_closes(vendor_bars.filter("close > 0")).groupBy(
        "ticker", "date"
    )
    preferred_feeds = candidates.agg(
        F.min("feed_rank").alias("feed_rank"),
        min_by("close", "feed_rank").alias("close"),
    )
    return missing_dates.join(preferred_feeds, ["ticker", "date"], "left")


def compare_feeds(vendor_bars: DataFrame) -> DataFrame:
    """Count common and mismatched dates per ticker and feed pair, with the max close difference."""
    closes = _get_feed_closes(vendor_bars)
    feed_a, feed_b = (
        closes.selectExpr(
            "ticker", "date", f"feed_rank AS rank_{suffix}", f"close AS close_{suffix}"
        )
        for suffix in "ab"
    )
    return (
        feed_a.join(feed_b, ["ticker", "date"])
        .filter("rank_a < rank_b")
        .groupBy("ticker", "rank_a", "rank_b")
        .agg(
            count("*").alias("common_days"),
            count_if(_exceeds_price_tolerance("close_a", "close_b")).alias(
                "differing_days"
            ),
            expr("max(abs(close_a - close_b)) AS max_gap"),
        )
    )


def reconcile_points(raw_bars: DataFrame, price_points: DataFrame) -> DataFrame:
    """Return the keys where the raw bar or price point is missing, or their prices differ."""
    bars = raw_bars.selectExpr(*BAR_KEY, "close", "true AS has_bar")
    points = price_points.selectExpr(
        "symbol ticker", "price_time date_time", "price", "true AS has_point"
    )
    fault_expr = """CASE WHEN has_point IS NULL THEN 'MISSING_POINT'
        WHEN has_bar IS NULL THEN 'ORPHAN_POINT'
        WHEN NOT close <=> price THEN 'PRICE_DIFFERS' END AS fault"""
    joined = bars.join(points, list(BAR_KEY), "full")
    return joined.selectExpr(*BAR_KEY, fault_expr, "close", "price").filter(
        "fault IS NOT NULL"
    )


def reconcile_report(daily_bars: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Compare the report's first close of each date with the store's last, summarized per ticker.

    The two sides are unioned and aggregated together, which saves one shuffle over a join.
    """
    report_closes = daily_bars.filter(is_finite("close")).select(
        "ticker", "date", "bar_id", "close"
    )
    stored_closes = raw_bars.filter("close IS NOT NULL").select(
        "ticker",
        utc_date("date_time").alias("date"),
        "date_time",
        col("close").alias("stored"),
    )
    daily_closes = (
        report_closes.unionByName(stored_closes, allowMissingColumns=True)
        .groupBy("ticker", "date")
        .agg(
            min_by("close", "bar_id").alias("close"),
            max_by("stored", "date_time").alias("stored"),
        )
    )
    is_mismatch = _exceeds_price_tolerance("close", "stored")
    return daily_closes.groupBy("ticker").agg(
        expr("count_if(close IS NOT NULL AND stored IS NOT NULL) AS both_days"),
        expr("count_if(stored IS NULL) AS report_only_days"),
        expr("count_if(close IS NULL) AS store_only_days"),
        count_if(is_mismatch).alias("differing_days"),
        F.min(when(is_mismatch, col("date"))).alias("first_differing"),
    )


def compute_store_totals(
    raw_bars: DataFrame,
    processed_bars: DataFrame,
    price_points: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Compute control totals across the store's four tables for each ticker with raw bars."""
    unioned = (
        raw_bars.selectExpr("ticker", "'raw' AS origin", "NULL AS price")
        .union(processed_bars.selectExpr("ticker", "'processed'", "NULL"))
        .union(price_points.selectExpr("symbol", "'point'", "price"))
        .union(
            logs.filter("status = 'SUCCESS'").selectExpr("ticker", "'audit'", "NULL")
        )
    )
    totals = unioned.groupBy("ticker").agg(
        expr("count_if(origin = 'raw') AS raw_rows"),
        expr("count_if(origin = 'processed') AS processed_rows"),
        expr("count_if(origin = 'point') AS point_rows"),
        expr("double(sum(price)) AS point_sum"),
        expr("count_if(origin = 'audit') AS success_logs"),
    )
    return totals.filter("raw_rows > 0")


def _build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each trading date with its row number and the previous and next trading dates.

    With one row per date, the calendar is small enough to number in one task and to broadcast.
    """
    dates = bars.filter(is_finite("close")).select("date").distinct()
    calendar = dates.selectExpr(
        "date",
        "row_number() OVER (ORDER BY date) AS number",
        "lag(date) OVER (ORDER BY date) AS date_before",
        "lead(date) OVER (ORDER BY date) AS date_after",
    )
    return broadcast(calendar)


def _get_feed_closes(vendor_bars: DataFrame) -> DataFrame:
    """Return each feed's first finite ``close`` per ticker and ``bar_time`` date prefix."""
    return (
        vendor_bars.filter(is_finite("close"))
        .withColumn("date", parse_date_prefix("bar_time"))
        .filter("date IS NOT NULL")
        .groupBy("ticker", "date", "feed_rank")
        .agg(min_by("close", "row_id").alias("close"))
    )


def _exceeds_price_tolerance(left_col: str, right_col: str) -> Column:
    return expr(f"abs({left_col} - {right_col}) > {PRICE_TOLERANCE}D")
