"""Ingestion health and data quality queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import messages, quality, sketches, vendor
from candlewick.sources.tables import read_table


def ingestion_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day by final stage and status."""
    return quality.compute_error_rates(read_table(spark, data_dir, "ingestion_logs"))


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect store outages to identify which ranges of the topic need to be replayed."""
    return quality.detect_outages(read_table(spark, data_dir, "ingestion_logs"))


def store_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2024, 12, 2),
    stale_after_days: int = 4,
) -> DataFrame:
    """Check the freshness of each watched ticker's closes; the default allows for a long weekend."""
    tickers = vendor.get_watched_tickers(read_table(spark, data_dir, "watchlists"))
    raw_bars = read_table(spark, data_dir, "raw_bars")
    return quality.check_freshness(tickers, raw_bars, as_of, stale_after_days)


def bar_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues in each ticker's landed bars, including those that pass validation."""
    return quality.count_bar_faults(read_table(spark, data_dir, "landed_bars"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's daily history.

    Gaps lengthen the period that a moving average covers and need to be refetched.
    """
    return quality.find_missing_trading_days(read_table(spark, data_dir, "daily_bars"))


def refetch_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendor feed and close that could backfill each missing trading day."""
    vendor_bars = read_table(spark, data_dir, "vendor_bars")
    return quality.find_refetch_sources(
        read_table(spark, data_dir, "daily_bars"), vendor_bars
    )


def price_point_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the price points and the raw bars."""
    points = read_table(spark, data_dir, "price_points")
    return quality.reconcile_points(read_table(spark, data_dir, "raw_bars"), points)


def report_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's closes with those in the live store."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    return quality.reconcile_report(read_table(spark, data_dir, "daily_bars"), raw_bars)


def approx_replay_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, by day, how much of the landed traffic consists of replayed bars."""
    return sketches.estimate_replay_factor(read_table(spark, data_dir, "landed_bars"))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tickers on the bar topic, with their message counts."""
    tickers = messages.named_tickers(read_table(spark, data_dir, "bar_messages"))
    return sketches.find_busiest_tickers(tickers)
