"""Plans that build the batch report and its tables from ``daily_bars`` or ``vendor_bars``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlewick.jobs.report import IncrementalReport, run_report
from candlewick.operators import daily, reports, vendor
from candlewick.operators.views import register_views
from candlewick.plans.defaults import AS_OF
from candlewick.sources.tables import read_table
from candlewick.workspace import create_scratch_folder

_BAR_ID_COLUMNS = ("bar_id", "ticker", "date")

_PEAKS_SINCE_SQL = """
    SELECT ticker, count(*) AS days, count_if(trend_label = 'UP') AS up_days,
           max(ma_30) AS max_ma_30, max(daily_return_pct) AS max_return_pct,
           max(volatility_7d) AS max_volatility_7d
    FROM bars_with_trend
    WHERE date >= :start
    GROUP BY ticker
"""


def enriched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars that have a close, with moving averages, return, volatility and trend."""
    return daily.enrich(read_table(spark, data_dir, "daily_bars"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-row and 30-row moving averages of the close."""
    return enriched_report(spark, data_dir).select(
        *_BAR_ID_COLUMNS, "close", "ma_7", "ma_30"
    )


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage return and the 7-row rolling standard deviation of returns."""
    enriched = enriched_report(spark, data_dir)
    return enriched.select(
        *_BAR_ID_COLUMNS, "close", "daily_return_pct", "volatility_7d"
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's day count, min, max and mean close, and mean volume in millions."""
    return reports.summary_stats(_read_usable_bars(spark, data_dir))


def trend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each ticker's days per trend label."""
    return reports.trend_share(enriched_report(spark, data_dir))


def best_and_worst_days(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the highest and lowest single-day returns across all tickers."""
    return reports.get_best_and_worst_days(enriched_report(spark, data_dir), count)


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the highest and lowest returns for each trading day."""
    return reports.get_daily_top_movers(enriched_report(spark, data_dir), count)


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each day's volume to the ticker's all-time mean volume."""
    return reports.with_volume_ratio(
        _read_usable_bars(spark, data_dir).select(*_BAR_ID_COLUMNS, "volume")
    )


def volume_spikes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find the top days by volume ratio among those above twice the ticker's mean volume."""
    return reports.volume_spikes(_read_usable_bars(spark, data_dir), count)


def return_vs_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tickers by mean return, maximum volatility and mean absolute return."""
    return reports.return_vs_volatility(enriched_report(spark, data_dir))


def recent_averages(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each ticker's latest closes with their moving averages."""
    return reports.get_recent_averages(read_table(spark, data_dir, "daily_bars"), count)


def recent_returns(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each ticker's latest daily returns with their volatility."""
    return reports.get_recent_returns(read_table(spark, data_dir, "daily_bars"), count)


def sql_views(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 10, 1)
) -> DataFrame:
    """Register the report views and query each ticker's peak indicator values since ``start``."""
    register_views(enriched_report(spark, data_dir))
    return spark.sql(_PEAKS_SINCE_SQL, args={"start": start})


def batch_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    lookback_days: int = vendor.REPORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Run the full report for all watchlist tickers and return the written dataset."""
    tickers = vendor.get_watched_tickers(read_table(spark, data_dir, "watchlists"))
    bars = read_table(spark, data_dir, "vendor_bars")
    return run_report(
        bars, tickers, as_of, create_scratch_folder(spark, "report"), lookback_days
    )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, written_before: dt.date = dt.date(2024, 12, 2)
) -> DataFrame:
    """Load dates before ``written_before``, add the rest incrementally and return the report."""
    bars = read_table(spark, data_dir, "daily_bars")
    report = IncrementalReport(spark, create_scratch_folder(spark, "growing-report"))
    report.extend(bars.filter(col("date") < written_before))
    report.extend(bars.filter(col("date") >= written_before))
    return report.read()


def _read_usable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
