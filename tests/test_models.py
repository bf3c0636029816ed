"""Test the models on held-out dates and on insufficient training data."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from candlewick.models import clusters, forecasts
from candlewick.operators import daily
from candlewick.plans import learning, learning_sql
from candlewick.plans.defaults import TEST_FROM
from candlewick.sources.tables import read_table
from tests.brute_force import daily_bars
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    get_dataset_path,
    collect_dicts,
    run_sql,
    settings,
    table,
    collect_sorted_tuples,
)


def test_next_trend_beats_baselines_on_holdout(spark):
    backtest = forecasts.next_trend(
        read_table(spark, get_dataset_path("sf0.1"), "daily_bars"), TEST_FROM
    )
    labels_df = backtest.predictions.drop("predicted_label")
    assert_same_rows(
        labels_df, run_sql(learning_sql.NEXT_LABELS, get_dataset_path("sf0.1"))
    )
    is_correct = [
        row["predicted_label"] == row["next_label"]
        for row in collect_dicts(backtest.predictions)
    ]
    scores = backtest.scores
    assert scores["model"] == pytest.approx(statistics.mean(is_correct))
    assert scores["model"] > scores["same_label"] > scores["commonest_label"]


def test_volatility_forecast_beats_persistence_baseline(spark):
    actual = learning.volatility_forecast_model(spark, get_dataset_path("sf0.01"))
    expected = run_sql(learning_sql.FUTURE_VOLATILITIES, get_dataset_path("sf0.01"))
    assert_same_rows(actual.drop("predicted_volatility"), expected)
    baseline, target, predicted = np.array(
        [row[3:] for row in collect_sorted_tuples(actual)]
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.median(abs(predicted - target)) < 0.95 * np.median(abs(baseline - target))


@pytest.mark.parametrize("model", [forecasts.next_trend, forecasts.future_volatility])
def test_forecasts_are_independent_of_future_bars_and_partitioning(spark, model):
    def predict_before_cutoff(df):
        predictions_df = model(df, TEST_FROM).predictions.filter("date < '2024-11-05'")
        return dict(
            collect_sorted_tuples(
                predictions_df.select("bar_id", predictions_df.columns[-1])
            )
        )

    bars_df = read_table(spark, get_dataset_path("sf0.001"), "daily_bars")
    expected = predict_before_cutoff(bars_df)
    shock_factor = expr("if(date < '2024-11-05', 1, 2 + day(date) % 3)")
    perturbed_df = bars_df.withColumn("close", col("close") * shock_factor)
    with settings(spark, LARGE_INPUT_CONF):
        assert expected and predict_before_cutoff(perturbed_df) == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "test_from", [dt.date(2020, 1, 1), dt.date(2024, 8, 1)], ids=str
)
def test_forecasts_handle_empty_or_constant_training_data(spark, test_from):
    rows = daily_bars("FLAT", [5.0] * 40) + daily_bars("ZERO", [0.0] * 40)
    bars_df = table(spark, "daily_bars", rows)
    assert forecasts.next_trend(bars_df, test_from).scores["model"] == 1
    assert forecasts.future_volatility(bars_df, test_from).scores[
        "model"
    ] == pytest.approx(0)


def test_risk_clusters_are_compact_and_ordered_by_volatility(spark):
    actual = learning.risk_clusters(spark, get_dataset_path("sf0.01"))
    assert_same_rows(
        actual.drop("cluster"),
        run_sql(learning_sql.RISK_PROFILES, get_dataset_path("sf0.01")),
    )
    rows = np.array([row[1:] for row in collect_sorted_tuples(actual)])
    features = rows[:, :3]
    labels = rows[:, 3].astype(int)
    percentile_ranks = (features[None, :, :] < features[:, None, :]).mean(axis=1)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [percentile_ranks[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = ((percentile_ranks[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances[np.arange(len(labels)), labels].mean()
        < percentile_ranks.var(axis=0).sum() / 2
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_tickers_form_one_cluster(spark):
    bars = [bar for ticker in "ABC" for bar in daily_bars(ticker, [1.0, 2.0, 1.0])]
    actual = clusters.cluster_by_risk(
        daily.clean_returns(table(spark, "daily_bars", bars))
    )
    assert collect_sorted_tuples(actual.select("ticker", "cluster")) == [
        ("A", 0),
        ("B", 0),
        ("C", 0),
    ]
