"""Test recurrences, iterative algorithms and approximations against exact reference versions."""

import bisect
import datetime as dt
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from candlewick import tuning
from candlewick.operators import (
    clipping,
    correlation,
    graph,
    market,
    patterns,
    peers,
    quantiles,
)
from candlewick.operators.lookup import salted_join
from candlewick.operators.sketches import RETURN_QUANTILES, estimate_return_quantiles
from candlewick.plans import health, health_sql, ingest_sql, market_sql
from candlewick.plans import market as market_plans
from candlewick.schemas import PRICE_COLUMNS
from tests.brute_force import make_edge_case_closes, make_stored_bars
from tests.support import (
    LARGE_INPUT_CONF,
    assert_close,
    assert_same_rows,
    get_dataset_path,
    create_df,
    to_price,
    collect_dicts,
    run_sql,
    settings,
    count_shuffled_rows,
    table,
    collect_sorted_tuples,
)

AS_OF = dt.date(2024, 12, 31)
DAY = dt.timedelta(days=1)
BLOCKWISE_CONF = {**LARGE_INPUT_CONF, tuning.BLOCK_ROWS.name: "500"}


def create_returns_df(spark, series: dict[str, list[float]]):
    """Build daily returns, dating each series backwards from the day before ``AS_OF``."""
    rows = [
        (ticker, AS_OF - days_ago * DAY, AS_OF - (days_ago + 1) * DAY, float(value))
        for ticker, returns in series.items()
        for days_ago, value in enumerate(returns, 1)
    ]
    return create_df(
        spark, "ticker STRING, date DATE, previous_date DATE, change DOUBLE", rows
    )


def group_by_ticker(rows: list[dict], column: str) -> dict[str, list]:
    grouped = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            grouped[row["ticker"]].append(row[column])
    return grouped


def assert_matches_ema_recurrence(actual) -> None:
    state = {}
    for ticker, _, close, *emas in collect_sorted_tuples(actual):
        for alpha, ema in zip((2 / 8, 2 / 31), emas):
            if close is not None:
                previous_ema = state.get((ticker, alpha), float(close))
                state[ticker, alpha] = alpha * float(close) + (1 - alpha) * previous_ema
            if (ticker, alpha) in state:
                assert ema == pytest.approx(state[ticker, alpha], rel=1e-11, abs=0)
            else:
                assert ema is None


def sigma_clip_brute_force(returns: list[float]) -> tuple:
    remaining, passes = returns, 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(remaining):
            return (
                passes,
                len(remaining),
                len(returns) - len(remaining),
                stddev,
                statistics.stdev(returns),
            )
        remaining, passes = inliers, passes + 1


def assert_quantiles_close(actual, series: dict[str, list[float]]) -> None:
    rows = collect_dicts(actual)
    assert {row["ticker"] for row in rows} == set(series)
    for row in rows:
        sorted_returns = sorted(series[row["ticker"]])
        assert row["return_count"] == len(sorted_returns)
        for name, quantile in RETURN_QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_returns, row[name]) + 1
            max_rank = bisect.bisect_right(sorted_returns, row[name])
            tolerance = 0.001 * len(sorted_returns) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_returns)
                <= max_rank + tolerance
            )


def compute_peer_recall(actual, vectors: dict[str, np.ndarray]) -> float:
    """Return the fraction of tickers with best similarity >= 0.7 whose match is within 0.05 of it."""
    tickers = sorted(vectors)
    matrix = np.clip([vectors[ticker] for ticker in tickers], -0.1, 0.1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_scores = matrix @ matrix.T
    np.fill_diagonal(exact_scores, -np.inf)
    rows = collect_sorted_tuples(actual)
    assert [ticker for ticker, _, _ in rows] == tickers
    actual_scores = np.array([similarity for _, _, similarity in rows])
    peer_indices = np.searchsorted(tickers, [peer for _, peer, _ in rows])
    np.testing.assert_allclose(
        actual_scores, exact_scores[np.arange(len(tickers)), peer_indices], atol=1e-12
    )
    best_scores = exact_scores.max(axis=1)
    assert (best_scores >= 0.7).any()
    return float(np.mean((actual_scores >= best_scores - 0.05)[best_scores >= 0.7]))


@pytest.mark.parametrize("scale", [{}, BLOCKWISE_CONF], ids=["whole", "cut"])
def test_emas_match_recurrence(spark, scale):
    crash_closes = [to_price("99999999.9999")] + [to_price("0.0001")] * 2500
    bars = make_stored_bars("LONG", [None, *make_edge_case_closes(4, 5000)], hours=1)
    bars += make_stored_bars("CRASH", crash_closes) + make_stored_bars(
        "FADE", [to_price(100)] + [to_price(0)] * 1500
    )
    bars += make_stored_bars("FLAT", [to_price("10.1")] * 300) + make_stored_bars(
        "NONE", [None] * 3
    )
    with settings(spark, scale):
        closes_df = table(spark, "raw_bars", bars).select(
            "ticker", "date_time", "close"
        )
        actual = patterns.add_emas(closes_df).toArrow()
    assert actual.num_rows == len(bars)
    assert_matches_ema_recurrence(actual)
    assert {row[3:] for row in collect_sorted_tuples(actual) if row[0] == "FLAT"} == {
        (10.1, 10.1)
    }


def test_ema_query_matches_recurrence(spark):
    assert_matches_ema_recurrence(
        market_plans.exponential_averages(spark, get_dataset_path("sf0.01"))
    )


@pytest.mark.parametrize("scale", [{}, LARGE_INPUT_CONF], ids=["whole", "cut"])
def test_rsi_and_atr_use_wilder_smoothing(spark, scale):
    closes = make_edge_case_closes(5, 600)
    bars = [
        bar | {"high": closes[n - 3], "low": closes[n - 50]}
        for n, bar in enumerate(make_stored_bars("A", closes))
    ]
    bars += [
        bar | {"high": to_price(2), "low": to_price(2)}
        for bar in make_stored_bars("B", [to_price(2)] * 16)
    ]
    expected = []
    for ticker in "AB":
        valid_bars = [
            b
            for b in bars
            if b["ticker"] == ticker and None not in map(b.get, PRICE_COLUMNS[1:])
        ]
        expected.append(
            (ticker, valid_bars[0]["date_time"], valid_bars[0]["close"], None, None)
        )
        smoothed = np.zeros(3)
        for periods, (previous_bar, bar) in enumerate(pairwise(valid_bars), 1):
            change = bar["close"] - previous_bar["close"]
            true_range = np.ptp([bar["high"], bar["low"], previous_bar["close"]])
            observations = np.array(
                [max(change, 0), max(-change, 0), true_range], float
            )
            smoothed = (smoothed * (14 if periods <= 14 else 13) + observations) / 14
            gain, loss, atr = smoothed.tolist()
            indicators = (100 * gain / (gain + loss) if gain + loss else None, atr)
            expected.append((ticker, bar["date_time"], bar["close"], *indicators))
            if periods < 14:
                expected[-1] = (*expected[-1][:3], None, None)
    with settings(
        spark, scale | {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_close(
            collect_sorted_tuples(
                patterns.compute_rsi_and_atr(table(spark, "raw_bars", bars))
            ),
            expected,
        )


def test_sigma_clipping_iterates_until_convergence(spark):
    series = {
        "FLAT": [0.1] * 40,
        "FLAT_BUT_ONE": [0.1] * 40 + [5.0],
        "PAIR": [0.5, -0.5],
        "SLOW": [0.01, -0.01] * 30 + [(-4.0) ** power for power in range(60)],
    }
    actual = collect_sorted_tuples(
        clipping.clipped_volatility(create_returns_df(spark, series | {"ONE": [0.1]}))
    )
    assert_close(
        actual,
        [
            (ticker, *sigma_clip_brute_force(returns))
            for ticker, returns in series.items()
        ],
    )
    assert actual[-1][1] >= 50


def test_clipped_volatility_query_matches_brute_force(spark):
    series = group_by_ticker(
        collect_dicts(run_sql(market_sql.CLEAN_RETURNS, get_dataset_path("sf0.01"))),
        "change",
    )
    expected = [
        (ticker, *sigma_clip_brute_force(returns))
        for ticker, returns in series.items()
        if len(returns) > 1
    ]
    actual = market_plans.clipped_volatility(spark, get_dataset_path("sf0.01"))
    assert_close(collect_sorted_tuples(actual), sorted(expected))


@pytest.mark.parametrize("accuracy", [10, 2000])
def test_daily_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(6)
    groups = [
        [rng.random() for _ in range(size)] for size in (*range(1, 40), 1000, 5001)
    ]
    groups += [[rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(400)]]
    groups += [[0.0, 1.0] * 300]
    values_by_date = {
        AS_OF + dt.timedelta(days=n): values for n, values in enumerate(groups)
    }
    rows = [(day, x) for day, values in values_by_date.items() for x in values]
    df = create_df(spark, "date DATE, x DOUBLE", rows)
    actual = quantiles.compute_daily_median(df.repartition(7), "x", accuracy)
    assert collect_sorted_tuples(actual) == [
        (day, statistics.median(values)) for day, values in values_by_date.items()
    ]


def test_beta_of_constant_returns(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 30)
    series = {
        "A": returns,
        "B": returns,
        "C": returns,
        "DOUBLE": 2 * returns + 0.5,
        "FLAT": [0.1] * 30,
    }
    actual = collect_sorted_tuples(
        market.beta(create_returns_df(spark, series | {"SHORT": returns[:29]}))
    )
    assert_close(
        actual[3:], [("DOUBLE", 30, 2.0, 0.5, 1.0), ("FLAT", 30, 0.0, 0.1, None)]
    )
    constant_market_df = create_returns_df(
        spark, {"A": [0.1] * 30, "B": [0.1] * 30, "C": returns}
    )
    assert {
        row[2:] for row in collect_sorted_tuples(market.beta(constant_market_df))
    } == {(None, None, None)}


def test_tiled_correlation_covers_all_pairs(spark, monkeypatch, either_scale):
    monkeypatch.setattr(correlation, "TILE_ENTRIES", 4)
    watchlists = [
        list("qwertyuiopa"),
        list("qwertyuiopa"),
        list("azq"),
        ["x"],
        [],
        None,
    ]
    normal = np.random.default_rng(3).normal
    series = {ticker: normal(size=30 + ord(ticker) % 7) for ticker in "wertyuiazx"}
    series |= {"o": [0.1] * 40, "p": normal(size=29), "q": -2 * series["a"]}
    expected = []
    for a, b in sorted(
        {
            (a, b)
            for tickers in filter(None, watchlists)
            for a in tickers
            for b in tickers
            if a < b
        }
    ):
        if (days := min(len(series[a]), len(series[b]))) >= 30:
            aligned_returns = series[a][:days], series[b][:days]
            expected.append(
                (
                    a,
                    b,
                    days,
                    None if "o" in (a, b) else statistics.correlation(*aligned_returns),
                )
            )
    entries_df = create_df(spark, "entries ARRAY<STRING>", zip(watchlists))
    actual = correlation.compute_pairwise_correlations(
        entries_df, create_returns_df(spark, series)
    )
    assert_close(collect_sorted_tuples(actual), expected)


def test_returns_are_shuffled_per_tile_not_per_pair(spark):
    series = {f"T{n}": np.random.default_rng(n).normal(size=30) for n in range(200)}
    entries_df = create_df(spark, "entries ARRAY<STRING>", [(list(series),)])
    with settings(spark, LARGE_INPUT_CONF):
        correlations_df = correlation.compute_pairwise_correlations(
            entries_df, create_returns_df(spark, series)
        )
        assert count_shuffled_rows(correlations_df) - 200 * 199 // 2 <= 5 * 200


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    edges_df = spark.range(1, 9001).selectExpr(
        "id AS node", "if(id % 3 = 0, id - 1, 0) AS root"
    )
    root_counts_df = edges_df.groupBy("root").count()
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(edges_df, root_counts_df, "root", spread_by="node")
        assert_same_rows(joined_df, edges_df.join(root_counts_df, "root"))
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert (
            max(count for _, count in collect_sorted_tuples(partition_counts_df))
            < 9000 / 3
        )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(200, 300)), (5000, 5000)]
    edges += [(999, leaf) for leaf in range(400, 700)] * 2
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_tuples(
            graph.connected_components(create_df(spark, "a INT, b INT", edges))
        )
        == expected
    )


def test_nearest_peers_has_high_recall_with_few_comparisons(spark):
    noise = np.random.default_rng(1).normal
    vectors = {f"COPY{n}": np.linspace(-0.3, 0.3, 60) for n in range(600)}
    for pair in range(600):
        shared_returns = noise(0, 0.01, 60)
        vectors |= {
            f"P{pair}{side}": shared_returns + noise(0, 0.006, 60) for side in "ab"
        }
    ineligible = {"STILL": [0.0] * 60, "SHORT": [0.01] * 29}
    actual = peers.find_nearest_peers(
        create_returns_df(spark, vectors | ineligible), AS_OF, neighbours=32
    )
    assert compute_peer_recall(actual, vectors) >= 0.95


def test_single_ticker_has_no_peer(spark):
    actual = peers.find_nearest_peers(
        create_returns_df(spark, {"A": [0.01] * 30}), AS_OF
    )
    assert collect_sorted_tuples(actual) == [("A", None, None)]


def test_closest_peer_query_has_high_recall(spark):
    vectors = defaultdict(lambda: np.zeros(180))
    counts = defaultdict(int)
    for row in collect_dicts(
        run_sql(market_sql.CLEAN_RETURNS, get_dataset_path("sf0.1"))
    ):
        if 1 <= (days_ago := (AS_OF - row["date"]).days) <= 180:
            vectors[row["ticker"]][days_ago - 1] = row["change"]
            counts[row["ticker"]] += 1
    eligible = {
        ticker: vector
        for ticker, vector in vectors.items()
        if counts[ticker] >= 30 and vector.any()
    }
    assert (
        compute_peer_recall(
            market_plans.approx_closest_peer(spark, get_dataset_path("sf0.1")), eligible
        )
        >= 0.95
    )


def test_return_quantiles_of_long_short_and_tied_series(spark):
    long_series = np.random.default_rng(2).standard_cauchy(60_000).tolist()
    series = {"LONG": long_series, "ONE": [0.5], "TIED": [0.0] * 500 + [1.0, -1.0]}
    rows = [
        (ticker, value) for ticker, returns in series.items() for value in returns
    ] + [("NONE", None)]
    processed_df = create_df(
        spark, "ticker STRING, daily_return DOUBLE", rows
    ).repartition(9)
    assert_quantiles_close(estimate_return_quantiles(processed_df), series)


def test_return_quantiles_query_is_within_rank_tolerance(spark):
    processed_rows = collect_dicts(
        run_sql(ingest_sql.PROCESSED_BARS, get_dataset_path("sf0.01"))
    )
    actual = market_plans.approx_return_quantiles(spark, get_dataset_path("sf0.01"))
    assert_quantiles_close(actual, group_by_ticker(processed_rows, "daily_return"))


def test_replay_estimates_are_close_to_exact_counts(spark):
    expected = collect_sorted_tuples(
        run_sql(health_sql.EXACT_REPLAY_COUNTS, get_dataset_path("sf0.1"))
    )
    actual = collect_sorted_tuples(
        health.approx_replay_factor(spark, get_dataset_path("sf0.1"))
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:5] == pytest.approx(expected_row[3:5], rel=0.03)
        assert row[5] == row[2] / row[4]
