"""Compare each built-in query with its reference SQL on standard, edge-case and empty inputs."""

import json
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from candlewick.plans import (
    feeds,
    feeds_sql,
    health,
    health_sql,
    market,
    market_sql,
    report,
    report_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from candlewick.plans.catalog import Query, all_queries
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    columns,
    get_dataset_path,
    get_physical_plan,
    collect_dicts,
    run_sql,
    settings,
    watching_writes,
    write_dataset,
)

SQL_EQUIVALENTS = {
    report.enriched_report: report_sql.ENRICHED_REPORT,
    report.moving_averages: report_sql.MOVING_AVERAGES,
    report.returns_and_volatility: report_sql.RETURNS_AND_VOLATILITY,
    report.summary_stats: report_sql.SUMMARY_STATS,
    report.trend_share: report_sql.TREND_SHARE,
    report.best_and_worst_days: report_sql.BEST_AND_WORST_DAYS,
    report.daily_top_movers: report_sql.DAILY_TOP_MOVERS,
    report.volume_ratio: report_sql.VOLUME_RATIO,
    report.volume_spikes: report_sql.VOLUME_SPIKES,
    report.return_vs_volatility: report_sql.RETURN_VS_VOLATILITY,
    report.recent_averages: report_sql.RECENT_AVERAGES,
    report.recent_returns: report_sql.RECENT_RETURNS,
    report.sql_views: report_sql.PEAKS_SINCE_START,
    report.batch_report_job: report_sql.WATCHED_FEEDS_REPORT,
    report.report_incremental_refresh: report_sql.ENRICHED_REPORT,
    serving.distinct_tickers: serving_sql.DISTINCT_TICKERS,
    serving.dataset_overview: serving_sql.DATASET_OVERVIEW,
    serving.price_series: serving_sql.PRICE_SERIES,
    serving.recent_raw: serving_sql.RECENT_RAW,
    serving.recent_logs: serving_sql.RECENT_LOGS,
    serving.latest_prices: serving_sql.LATEST_PRICES,
    serving.display_board: serving_sql.DISPLAY_BOARD,
    serving.latest_snapshot: serving_sql.LATEST_SNAPSHOT,
    serving.price_history: serving_sql.PRICE_HISTORY,
    serving.calendar_slice: serving_sql.CALENDAR_SLICE,
    serving.latest_kpis: serving_sql.LATEST_KPIS,
    serving.recent_trends: serving_sql.RECENT_TRENDS,
    serving.trend_counts: serving_sql.TREND_COUNTS,
    serving.return_direction: serving_sql.RETURN_DIRECTION,
    serving.period_candles: serving_sql.PERIOD_CANDLES,
    serving.intraday_change: serving_sql.INTRADAY_CHANGE,
    serving.intraday_vwap: serving_sql.RUNNING_VWAP,
    serving.ticker_page_job: serving_sql.TICKER_PAGE,
    serving.dashboard_refresh_job: serving_sql.LIVE_TICKER_SUMMARY,
    serving.offline_dashboard_job: serving_sql.EXPORTED_REPORT,
    feeds.vendor_file_check: feeds_sql.VENDOR_FILE_CHECK,
    feeds.vendor_files_normalize: feeds_sql.VENDOR_FILE_BARS,
    feeds.time_normalize: feeds_sql.NORMALIZED_TIMES,
    feeds.source_priority: feeds_sql.PREFERRED_FEED_BARS,
    feeds.feed_disagreement: feeds_sql.FEED_DISAGREEMENT,
    feeds.bars_load: report_sql.REPORT_INPUT_BARS,
    feeds.latest_ticks: streams_sql.LATEST_TICKS,
    feeds.watchlist_coverage: feeds_sql.WATCHLIST_COVERAGE,
    streams.stream_enrich_job: streams_sql.INGESTED_BARS,
    streams.ingest_restart_job: streams_sql.STORE_TOTALS,
    streams.feed_to_board_job: streams_sql.BOARD_FROM_FEED,
    streams.stream_passthrough_job: streams_sql.DECODED_MESSAGES,
    streams.stream_replay_dedup: streams_sql.FIRST_SEEN_BARS,
    streams.stream_from_latest: streams_sql.MESSAGES_SINCE_SUBSCRIBING,
    streams.stream_hourly_health: streams_sql.HOURLY_HEALTH,
    streams.stream_publish_bursts: streams_sql.PUBLISH_BURSTS,
    streams.stream_late_bars: streams_sql.LATE_BARS,
    streams.stream_trend_changes: streams_sql.TREND_CHANGES,
    streams.stream_volume_alerts: streams_sql.VOLUME_ALERTS,
    streams.stream_daily_candles: streams_sql.DAILY_CANDLES,
    health.ingestion_error_rates: health_sql.ERROR_RATES,
    health.ingestion_outages: health_sql.OUTAGES,
    health.store_freshness: health_sql.FRESHNESS,
    health.bar_quality_profile: health_sql.BAR_FAULTS,
    health.missing_trading_days: health_sql.MISSING_TRADING_DAYS,
    health.refetch_sources: health_sql.REFETCH_SOURCES,
    health.price_point_reconcile: health_sql.POINT_FAULTS,
    health.report_store_reconcile: health_sql.REPORT_AGAINST_STORE,
    health.approx_busiest_tickers: health_sql.BUSIEST_TICKERS,
    market.trend_streaks: market_sql.TREND_STREAKS,
    market.max_drawdown: market_sql.MAX_DRAWDOWN,
    market.ma_crossovers: market_sql.MA_CROSSOVERS,
    market.trend_outcomes: market_sql.TREND_OUTCOMES,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.market_beta: market_sql.MARKET_BETA,
    market.watchlist_correlations: market_sql.WATCHLIST_CORRELATIONS,
    market.comovement_groups: market_sql.COMOVEMENT_GROUPS,
    market.trend_backtest_job: market_sql.STRATEGY_SUMMARY,
    market.watchlist_performance: market_sql.WATCHLIST_PERFORMANCE,
}

# Queries whose large-input code paths are not covered by any smaller test.
SIZE_DEPENDENT_QUERIES = [
    report.volume_spikes,
    report.recent_returns,
    report.batch_report_job,
    serving.latest_snapshot,
    serving.intraday_change,
    serving.intraday_vwap,
    streams.stream_enrich_job,
    streams.stream_late_bars,
    streams.stream_daily_candles,
    market.max_drawdown,
    market.ma_crossovers,
    market.market_breadth,
    market.comovement_groups,
]

SORT_KEYS = {
    report.summary_stats: lambda row: row["ticker"],
    report.return_vs_volatility: lambda row: -row["avg_daily_return_pct"],
    serving.price_series: lambda row: row["price_time"],
    serving.price_history: lambda row: row["date_time"],
}


def assert_scalable(plan: str) -> None:
    assert not re.search("Cartesian|NestedLoopJoin|BatchEvalPython", plan), plan


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


class ConcurrentQueryRunner:
    """Run the queries of all selected tests that use a given fixture in a thread pool.

    On small tables, query time is dominated by planning, which uses only one core.
    """

    def __init__(
        self, request: pytest.FixtureRequest, data_dir: str, conf: dict | None = None
    ):
        self.data_dir = data_dir
        spark = request.getfixturevalue("spark")
        thread_local = threading.local()

        def start_session() -> None:
            thread_local.spark = spark.newSession()

        def run_query(query: Query) -> QueryResult:
            with settings(thread_local.spark, conf or {}):
                result_df = query(thread_local.spark, data_dir)
                return QueryResult(result_df.toArrow(), get_physical_plan(result_df))

        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
        with ThreadPoolExecutor(4, initializer=start_session) as pool:
            self._outcomes = {query: pool.submit(run_query, query) for query in queries}

    def __getitem__(self, query: Query) -> QueryResult:
        return self._outcomes[query].result()

    def assert_equals_sql(self, query: Query) -> None:
        assert_same_rows(
            self[query].rows, run_sql(SQL_EQUIVALENTS[query], self.data_dir)
        )


@pytest.fixture(scope="module")
def usual(request) -> ConcurrentQueryRunner:
    """Run queries on the standard dataset, failing before any write with an unscalable plan."""
    with watching_writes(lambda df: assert_scalable(get_physical_plan(df))):
        return ConcurrentQueryRunner(request, get_dataset_path("sf0.01"))


@pytest.fixture(scope="module")
def odd(request, tmp_path_factory) -> ConcurrentQueryRunner:
    return ConcurrentQueryRunner(
        request,
        write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)),
    )


@pytest.fixture(scope="module")
def as_if_huge(request, tmp_path_factory) -> ConcurrentQueryRunner:
    data_dir = write_dataset(
        tmp_path_factory.mktemp("huge"), **make_edge_case_tables(seed=2)
    )
    return ConcurrentQueryRunner(request, data_dir, LARGE_INPUT_CONF)


@pytest.fixture(scope="module")
def empty(request, tmp_path_factory) -> ConcurrentQueryRunner:
    return ConcurrentQueryRunner(
        request, write_dataset(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql(usual, query):
    assert usual[query].rows.num_rows > 0
    usual.assert_equals_sql(query)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_on_edge_cases(odd, query):
    odd.assert_equals_sql(query)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_plan(as_if_huge, query):
    as_if_huge.assert_equals_sql(query)


@pytest.mark.parametrize("query", all_queries().values())
def test_query_handles_empty_tables(empty, query):
    assert empty[query].rows.num_rows == (2 if query is serving.dataset_overview else 0)


@pytest.mark.parametrize("query", all_queries().values())
def test_query_schema_is_consistent_across_inputs(usual, odd, empty, query):
    assert (
        columns(odd[query].rows)
        == columns(empty[query].rows)
        == columns(usual[query].rows)
    )


@pytest.mark.parametrize("query", all_queries().values())
def test_query_avoids_cross_joins_and_row_wise_python_udfs(usual, query):
    assert_scalable(usual[query].plan)


@pytest.mark.parametrize("query", SORT_KEYS)
def test_query_output_is_sorted(usual, query):
    keys = [SORT_KEYS[query](row) for row in collect_dicts(usual[query].rows)]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "sql", "not_sent"),
    [
        (feeds.publish_bars_job, feeds_sql.PUBLISHED_VALUES, ["payload"]),
        (streams.tick_feed_job, streams_sql.LATEST_TICKS, ["payload", "bar_time"]),
    ],
    ids=["bars", "ticks"],
)
def test_published_payloads_contain_expected_values(usual, query, sql, not_sent):
    actual = usual[query].rows
    assert_same_rows(actual.drop_columns("payload"), run_sql(sql, usual.data_dir))
    for row in collect_dicts(actual):
        assert json.loads(row["payload"]) == {
            k: v for k, v in row.items() if k not in not_sent
        }


@pytest.mark.parametrize("query", [streams.ingestion_audit])
def test_audit_records_stage_and_reason_for_every_message(usual, odd, query):
    for runner in (usual, odd):
        expected = run_sql(streams_sql.AUDIT_STAGES, runner.data_dir)
        assert_same_rows(runner[query].rows.drop_columns("message"), expected)
        assert runner[query].rows["message"].null_count == 0


@pytest.mark.parametrize("query", [streams.audit_trail_job])
def test_audit_trail_records_trend_on_arrival_or_failure_reason(
    usual, odd, as_if_huge, query
):
    for runner in (usual, odd, as_if_huge):
        expected = run_sql(streams_sql.AUDIT_TRAIL, runner.data_dir)
        assert_same_rows(runner[query].rows.drop_columns("reason"), expected)
        for row in collect_dicts(runner[query].rows):
            assert bool(row["reason"]) == (row["status"] != "SUCCESS")
