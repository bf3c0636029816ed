"""Plans that train the ML models and apply them to the input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.models import clusters, forecasts, suspects
from candlewick.operators import conform, daily
from candlewick.plans.defaults import TEST_FROM
from candlewick.sources.tables import read_table


def next_trend_model(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Return the predicted and actual next trend per test day, and log accuracy and baselines."""
    return forecasts.next_trend(
        read_table(spark, data_dir, "daily_bars"), test_from
    ).predictions


def volatility_forecast_model(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Return forecast and actual volatility 7 bars ahead per test day, and log error metrics."""
    bars = read_table(spark, data_dir, "daily_bars")
    return forecasts.future_volatility(bars, test_from).predictions


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four groups by return and volatility profile."""
    return clusters.cluster_by_risk(
        daily.clean_returns(read_table(spark, data_dir, "daily_bars"))
    )


def suspect_bar_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each accepted landed bar against its ticker's stored bars."""
    accepted_bars = conform.accepted(read_table(spark, data_dir, "landed_bars"))
    return suspects.score_bars(accepted_bars, read_table(spark, data_dir, "raw_bars"))
