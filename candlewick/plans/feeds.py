"""Producer queries: vendor files, feeds, watchlists and publishing."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from candlewick.jobs.publish import publish_cycle
from candlewick.operators import candles, quality, vendor
from candlewick.plans.defaults import AS_OF
from candlewick.schemas import BAR_PAYLOAD
from candlewick.sources.tables import read_table
from candlewick.sources.topics import FolderTopic
from candlewick.workspace import create_scratch_folder


def vendor_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each downloaded file is valid, empty or missing required columns."""
    return vendor.validate_files(read_table(spark, data_dir, "vendor_files"))


def vendor_files_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid files into one table of bars with a standard schema."""
    return vendor.normalize_files(read_table(spark, data_dir, "vendor_files"))


def time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vendor time strings to trading dates, UTC timestamps and ISO strings."""
    times = read_table(spark, data_dir, "vendor_bars").select("row_id", "bar_time")
    return vendor.normalize_times(times).drop("bar_time")


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's bars from its highest-priority available feed."""
    return vendor.replace_nan_with_null(
        vendor.select_preferred_feed(read_table(spark, data_dir, "vendor_bars"))
    )


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closes across each ticker's feeds, as a check before using one as a fallback."""
    return quality.compare_feeds(read_table(spark, data_dir, "vendor_bars"))


def watchlist_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Count each watched ticker's vendor bars in the two lookback windows."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return vendor.compute_watchlist_coverage(
        watchlists, read_table(spark, data_dir, "vendor_bars"), as_of
    )


def bars_load(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    lookback_days: int = vendor.REPORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the report's input: recent bars with a close, from one feed per watched ticker."""
    tickers = vendor.get_watched_tickers(read_table(spark, data_dir, "watchlists"))
    bars = read_table(spark, data_dir, "vendor_bars")
    return vendor.prepare_report_bars(bars, tickers, as_of, lookback_days)


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest one-minute close without starting the tick feed."""
    return candles.get_latest_ticks(read_table(spark, data_dir, "minute_bars"))


def publish_bars_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    lookback_days: int = vendor.PUBLISH_LOOKBACK_DAYS,
) -> DataFrame:
    """Run one producer cycle and return the published messages with their decoded fields."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "bar-topic"))
    tickers = vendor.get_watched_tickers(read_table(spark, data_dir, "watchlists"))
    publish_cycle(
        read_table(spark, data_dir, "vendor_bars"), tickers, as_of, topic, lookback_days
    )
    decoded = topic.read().withColumn("bar", from_json("payload", BAR_PAYLOAD))
    return decoded.select("bar.*", "payload")
