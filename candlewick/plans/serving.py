"""Dashboard queries over the stored tables.

The inputs contain no processed bars, so each query derives the indicators from ``raw_bars``, and
only for the part of the history that it needs.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlewick.functions.times import utc_date
from candlewick.jobs import dashboard, load
from candlewick.operators import candles, daily, serving, stored
from candlewick.plans.defaults import FIRST_DATE, LAST_DATE, TICKER
from candlewick.schemas import PROCESSED_BAR, REPORT_ROW, STORED_BAR
from candlewick.sources.csv_files import write_csv
from candlewick.sources.store import BarStore
from candlewick.sources.tables import read_table
from candlewick.workspace import create_scratch_folder


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored tickers, numbered in sort order, for the ticker picker."""
    return serving.ticker_list(_read_raw_bars(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, ticker count and date range of the live store and the report input."""
    live_summary = serving.summarize_dataset(
        _read_raw_bars(spark, data_dir), utc_date("date_time")
    )
    report_bars = daily.filter_valid_bars(read_table(spark, data_dir, "daily_bars"))
    report_summary = serving.summarize_dataset(report_bars, col("date"))
    return live_summary.selectExpr("'live' AS dataset", "*").union(
        report_summary.selectExpr("'report'", "*")
    )


def price_series(spark: SparkSession, data_dir: str, symbol: str = TICKER) -> DataFrame:
    """Return one symbol's price points in chronological order for the simple chart."""
    return serving.get_price_series(read_table(spark, data_dir, "price_points"), symbol)


def recent_raw(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the latest raw bars, both overall and per ticker."""
    return serving.recent_raw(_read_raw_bars(spark, data_dir), count)


def recent_logs(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest entries of the ingestion audit log."""
    return serving.get_recent_logs(read_table(spark, data_dir, "ingestion_logs"), count)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest processed bar with all columns."""
    return stored.enrich_latest(_read_raw_bars(spark, data_dir)).select(
        *PROCESSED_BAR.names
    )


def display_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's latest volume, close, return and trend as display strings."""
    return serving.format_quote_board(latest_prices(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each displayed column per ticker."""
    return serving.get_latest_snapshot(
        serving.to_report_format(
            stored.enrich_last_known(_read_raw_bars(spark, data_dir))
        )
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = TICKER,
    start: dt.date | None = FIRST_DATE,
    end: dt.date | None = LAST_DATE,
) -> DataFrame:
    """Return one ticker's processed bars between midnight on ``start`` and midnight on ``end``.

    Pass None for either date to leave that side unbounded.
    """
    ticker_bars = _read_raw_bars(spark, data_dir).filter(col("ticker") == ticker)
    return serving.get_price_history(
        stored.enrich_date_range(ticker_bars, start, end), ticker, start, end
    )


def calendar_slice(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
) -> DataFrame:
    """Return processed bars in a date range, using the report's column names and percent units."""
    return serving.to_report_format(
        stored.enrich_date_range(_read_raw_bars(spark, data_dir), first, last)
    )


def latest_kpis(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
) -> DataFrame:
    """Return each ticker's KPIs as of the end of a date range."""
    return serving.get_latest_kpis(
        _get_latest_in_range(spark, data_dir, 1, first, last)
    )


def recent_trends(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
    count: int = 15,
) -> DataFrame:
    """Return each ticker's latest trend labels within a date range."""
    return serving.recent_trends(
        _get_latest_in_range(spark, data_dir, count, first, last), count
    )


def trend_counts(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
) -> DataFrame:
    """Count stored bars per ticker and trend label, both all-time and within a date range."""
    return serving.trend_counts(
        serving.to_report_format(stored.enrich(_read_raw_bars(spark, data_dir))),
        first,
        last,
    )


def return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored bar's return as a gain or loss under both conventions for zero returns."""
    return serving.label_return_direction(
        stored.enrich(_read_raw_bars(spark, data_dir))
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars into weekly and monthly candles for long-range charts."""
    return candles.build_period_candles(_read_raw_bars(spark, data_dir))


def intraday_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each one-minute close with the latest close available in the store at that time."""
    minute_bars = read_table(spark, data_dir, "minute_bars")
    return candles.intraday_change(minute_bars, _read_raw_bars(spark, data_dir))


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price per symbol and day from minute bars."""
    return candles.intraday_vwap(read_table(spark, data_dir, "minute_bars"))


def ticker_page_job(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = "0000006",
    start: dt.date | None = dt.date(2024, 11, 1),
    end: dt.date | None = dt.date(2024, 12, 10),
) -> DataFrame:
    """Ingest the landed bars, then return one ticker's history, KPIs and latest raw bars."""
    store = BarStore(spark, create_scratch_folder(spark, "ticker-page"))
    store.seed(_read_raw_bars(spark, data_dir))
    load.ingest_landed(read_table(spark, data_dir, "landed_bars"), store)
    panels = dashboard.build_ticker_page(store, ticker, start, end)
    history, kpi, raw = (
        panels[name].withColumn("panel", lit(name))
        for name in ("history", "kpi", "recent_raw")
    )
    indicator_cols = (
        "daily_return_pct",
        "ma_7",
        "ma_30",
        "volatility_7d",
        "trend_label",
    )
    combined = history.unionByName(kpi).unionByName(raw, allowMissingColumns=True)
    return combined.selectExpr(
        "panel", "int(place) place", *STORED_BAR.names, "source", *indicator_cols
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a live store, refresh all panels from it and return the summary per ticker."""
    scratch_dir = create_scratch_folder(spark, "dashboard")
    live_table = BarStore(spark, f"{scratch_dir}/store").processed
    live_table.seed(stored.enrich(_read_raw_bars(spark, data_dir)))
    summary = dashboard.refresh_panels(
        live_table, f"{scratch_dir}/csv", f"{scratch_dir}/panels"
    )["ticker_summary"]
    return summary.select(
        "ticker", "data_source", *summary.drop("ticker", "data_source").columns
    )


def offline_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as CSV, then load it as the dashboard fallback for an empty live store."""
    scratch_dir = create_scratch_folder(spark, "offline-dashboard")
    enriched = daily.enrich(read_table(spark, data_dir, "daily_bars"))
    write_csv(enriched.select(*REPORT_ROW.names), f"{scratch_dir}/csv")
    live_table = BarStore(spark, f"{scratch_dir}/store").processed
    df, source = dashboard.load_rows(live_table, f"{scratch_dir}/csv")
    return df.withColumn("data_source", lit(source))


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars")


def _get_latest_in_range(
    spark: SparkSession, data_dir: str, count: int, first: dt.date, last: dt.date
) -> DataFrame:
    latest_bars = stored.enrich_latest(_read_raw_bars(spark, data_dir), count, last)
    return serving.filter_date_range(serving.to_report_format(latest_bars), first, last)
