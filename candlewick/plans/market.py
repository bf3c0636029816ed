"""Plans for per-ticker technical analysis and market-wide analytics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.numeric import is_finite
from candlewick.jobs.backtest import run_backtest
from candlewick.operators import (
    clipping,
    correlation,
    daily,
    market,
    patterns,
    peers,
    portfolios,
    sketches,
    stored,
    vendor,
)
from candlewick.plans.defaults import AS_OF
from candlewick.sources.tables import read_table
from candlewick.workspace import create_scratch_folder


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's consecutive stored bars with the same trend label into streaks."""
    return patterns.find_trend_streaks(_read_stored_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery timestamp."""
    return patterns.compute_max_drawdown(_read_stored_closes(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long exponential moving averages (EMAs)."""
    return patterns.add_emas(_read_stored_closes(spark, data_dir))


def strength_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) per stored bar."""
    return patterns.compute_rsi_and_atr(read_table(spark, data_dir, "raw_bars"))


def trend_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend and crossover strategies against buy-and-hold for each ticker."""
    bars = read_table(spark, data_dir, "daily_bars")
    return run_backtest(bars, create_scratch_folder(spark, "backtest"))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's equal-weighted daily growth, index level and top performer."""
    watchlists = vendor.parse_watchlists(read_table(spark, data_dir, "watchlists"))
    return portfolios.compute_watchlist_performance(
        watchlists, read_table(spark, data_dir, "daily_bars")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's tail and median return quantiles as a quick risk summary."""
    return sketches.estimate_return_quantiles(
        stored.enrich(_read_stored_closes(spark, data_dir))
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's short and long moving averages cross."""
    return patterns.find_ma_crossovers(read_table(spark, data_dir, "daily_bars"))


def trend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market-wide trend label transitions and their average next-bar return."""
    return market.trend_outcomes(read_table(spark, data_dir, "daily_bars"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances, declines and bars per trend label for each trading day."""
    return market.breadth(read_table(spark, data_dir, "daily_bars"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the market return."""
    return market.beta(_read_clean_returns(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility before and after clipping outlier returns."""
    return clipping.clipped_volatility(_read_clean_returns(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for tickers that share a watchlist."""
    watchlists = vendor.parse_watchlists(read_table(spark, data_dir, "watchlists"))
    return correlation.compute_pairwise_correlations(
        watchlists, _read_clean_returns(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of the watchlist correlation graph."""
    valid_bars = (
        read_table(spark, data_dir, "daily_bars")
        .filter("close > 0")
        .filter(is_finite("close"))
    )
    tickers = valid_bars.select("ticker").distinct()
    return correlation.find_comovement_groups(
        tickers, watchlist_correlations(spark, data_dir)
    )


def approx_closest_peer(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find each ticker's approximate nearest neighbour across the market by recent returns."""
    return peers.find_nearest_peers(_read_clean_returns(spark, data_dir), as_of)


def _read_stored_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars").select(
        "ticker", "date_time", "close"
    )


def _read_clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.clean_returns(read_table(spark, data_dir, "daily_bars"))
