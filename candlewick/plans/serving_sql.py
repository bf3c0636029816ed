"""DuckDB SQL equivalents of the queries in :mod:`candlewick.plans.serving`."""

from candlewick.plans.common_sql import (
    PROCESSED_CTE,
    REPORT_CTE,
    divide_half_even,
    utc_date,
)
from candlewick.plans.ingest_sql import MERGED_LANDED_CTE

_IN_DATE_RANGE = (
    f"{utc_date('date_time')} BETWEEN DATE '2024-09-03' AND DATE '2024-11-15'"
)
_RECENCY_RANK = "row_number() OVER (PARTITION BY ticker ORDER BY date_time DESC)::INT"
_KPI_COLUMNS = """close, ma_7, ma_30, round(daily_return * 100, 4) AS daily_return_pct,
    round(volatility * 100, 4) AS volatility_7d, trend_label"""


def _to_cents(price: str) -> str:
    return divide_half_even(f"{price} * 10000", "100")


def _last_non_null(column: str) -> str:
    return f"arg_max({column}, date_time) FILTER ({column} IS NOT NULL)"


def _format_volume(divisor: int, multiplier: str, suffix: str) -> str:
    return f"({divide_half_even('volume', str(divisor))}::BIGINT * {multiplier}) || '{suffix}'"


DISTINCT_TICKERS = """
    SELECT ticker, row_number() OVER (ORDER BY ticker) AS place FROM raw_bars GROUP BY ticker"""

DATASET_OVERVIEW = f"""
    SELECT 'live' AS dataset, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
           min({utc_date("date_time")}) AS first_date, max({utc_date("date_time")}) AS last_date
    FROM raw_bars
    UNION ALL
    SELECT 'report', count(*), count(DISTINCT ticker), min(date), max(date)
    FROM daily_bars WHERE isfinite(close)"""

PRICE_SERIES = """
    SELECT symbol, price, price_time FROM price_points WHERE symbol = 'ZQVX' ORDER BY price_time"""

RECENT_RAW = f"""
    SELECT scope, ticker, place, date_time, open, high, low, close, volume, source, created_at
    FROM (
        SELECT *, 'all' AS scope, row_number() OVER (ORDER BY date_time DESC, ticker)::INT AS place
        FROM raw_bars
        UNION ALL SELECT *, 'ticker', {_RECENCY_RANK} FROM raw_bars)
    WHERE place <= 50"""

RECENT_LOGS = """
    SELECT row_number() OVER (ORDER BY created_at DESC, log_id DESC)::INT AS place,
           ticker, event_type, status, message, created_at
    FROM ingestion_logs QUALIFY place <= 100"""

LATEST_PRICES = (
    f"WITH {PROCESSED_CTE} SELECT * FROM processed QUALIFY {_RECENCY_RANK} = 1"
)

DISPLAY_BOARD = f"""
    SELECT ticker, date_time,
           CASE WHEN volume IS NULL THEN '–'
                WHEN abs(volume) >= 1000000000 THEN {_format_volume(10**7, "0.01", "B")}
                WHEN abs(volume) >= 1000000 THEN {_format_volume(10**4, "0.01", "M")}
                WHEN abs(volume) >= 1000 THEN {_format_volume(10**2, "0.1", "K")}
                ELSE volume::VARCHAR END AS volume_text,
           coalesce('$' || {_to_cents("close")}::BIGINT * 0.01, '–') AS close_text,
           coalesce(CASE WHEN daily_return < 0 THEN '-' ELSE '+' END
               || {divide_half_even("round(abs(daily_return) * 1e6)", "100")}::BIGINT * 0.01
               || '%', '–') AS return_text,
           CASE trend_label WHEN 'UP' THEN '🟢' WHEN 'DOWN' THEN '🔴' ELSE '🟡' END
               || ' ' || trend_label AS badge
    FROM ({LATEST_PRICES})"""

LATEST_SNAPSHOT = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, max(date_time) AS date_time, {_to_cents(_last_non_null("close"))} / 100 AS close,
           {_to_cents(_last_non_null("ma_7"))} / 100 AS ma_7,
           {_to_cents(_last_non_null("ma_30"))} / 100 AS ma_30,
           {divide_half_even("round(" + _last_non_null("daily_return") + " * 1e6)", "10")} / 1000
               AS daily_return_pct,
           {_last_non_null("trend_label")} AS trend_label
    FROM processed GROUP BY ticker"""

PRICE_HISTORY = f"""
    WITH {PROCESSED_CTE}
    SELECT * FROM processed
    WHERE ticker = 'ZQVX'
      AND date_time AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2024-09-03' AND TIMESTAMP '2024-11-15'
    ORDER BY date_time"""

CALENDAR_SLICE = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, date_time AS date, open, high, low, close, volume,
           round(daily_return * 100, 4) AS daily_return_pct, ma_7, ma_30,
           round(volatility * 100, 4) AS volatility_7d, trend_label
    FROM processed WHERE {_IN_DATE_RANGE}"""

LATEST_KPIS = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, date_time, {_KPI_COLUMNS}
    FROM processed WHERE {_IN_DATE_RANGE} QUALIFY {_RECENCY_RANK} = 1"""

RECENT_TRENDS = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, {_RECENCY_RANK} AS place, date_time, {_to_cents("close")} / 100 AS close,
           ma_7::DOUBLE AS ma_7, trend_label
    FROM processed WHERE {_IN_DATE_RANGE} QUALIFY place <= 15"""

TREND_COUNTS = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, trend_label, count(*) AS bars, count(*) FILTER ({_IN_DATE_RANGE}) AS range_bars
    FROM processed GROUP BY ticker, trend_label"""

RETURN_DIRECTION = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, date_time, daily_return, if(daily_return >= 0, 'gain', 'loss') AS direction,
           if(daily_return > 0, 'gain', 'loss') AS strict_direction
    FROM processed"""

PERIOD_CANDLES = f"""
    SELECT ticker, period, date_trunc(period, {utc_date("date_time")})::DATE AS period_start,
           arg_min(open, date_time) FILTER (open IS NOT NULL) AS open, max(high) AS high,
           min(low) AS low, {_last_non_null("close")} AS close, sum(volume)::BIGINT AS volume,
           count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM raw_bars)
    GROUP BY ticker, period, period_start"""

INTRADAY_CHANGE = """
    WITH minutes AS (
        SELECT symbol, bar_time, close AS price FROM minute_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC) = 1)
    SELECT symbol, bar_time, price, max(date_time) AS ref_time,
           arg_max(close, date_time) AS ref_close, price / nullif(ref_close, 0) AS price_ratio
    FROM minutes LEFT JOIN (SELECT * FROM raw_bars WHERE close IS NOT NULL)
        ON ticker = symbol AND date_time <= bar_time AND created_at <= bar_time
    WHERE isfinite(price) GROUP BY symbol, bar_time, price"""

LIVE_TICKER_SUMMARY = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, 'live' AS data_source, count(*) OVER own AS bars,
           count(*) FILTER (trend_label = 'UP') OVER own AS up_bars,
           count(*) FILTER (trend_label = 'DOWN') OVER own AS down_bars,
           count(*) FILTER (trend_label = 'NEUTRAL') OVER own AS neutral_bars,
           min(date_time) OVER own AS first_time, date_time AS last_time, {_KPI_COLUMNS}
    FROM processed WINDOW own AS (PARTITION BY ticker) QUALIFY {_RECENCY_RANK} = 1"""

EXPORTED_REPORT = (
    f"WITH {REPORT_CTE} SELECT * EXCLUDE (bar_id), 'csv' AS data_source FROM report"
)

RUNNING_VWAP = f"""
    WITH final AS (
        SELECT *, if(isfinite(high) AND isfinite(low) AND isfinite(close) AND volume > 0,
                     volume, NULL) AS counted
        FROM minute_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC) = 1)
    SELECT symbol, bar_time, if(isfinite(close), close, NULL) AS close,
           try_cast(coalesce(sum(counted) OVER w, 0) AS BIGINT) AS day_volume,
           sum((high + low + close) / 3 * counted) OVER w / sum(counted) OVER w AS vwap
    FROM final WINDOW w AS (PARTITION BY symbol, {utc_date("bar_time")} ORDER BY bar_time)"""

TICKER_PAGE = f"""
    WITH {MERGED_LANDED_CTE},
    selection AS (
        SELECT ticker, date_time, open, high, low, close, volume, NULL::VARCHAR AS source,
               round(daily_return * 100, 4) AS daily_return_pct, ma_7, ma_30,
               round(volatility * 100, 4) AS volatility_7d, trend_label
        FROM enriched
        WHERE ticker = '0000006'
          AND {utc_date("date_time")} BETWEEN DATE '2024-11-01' AND DATE '2024-12-10')
    SELECT 'history' AS panel, row_number() OVER (ORDER BY date_time)::INT AS place, *
    FROM selection
    UNION ALL SELECT 'kpi', {_RECENCY_RANK} AS place, * FROM selection QUALIFY place = 1
    UNION ALL
    SELECT 'recent_raw', {_RECENCY_RANK} AS place, * EXCLUDE (created_at, inserted),
           NULL, NULL, NULL, NULL, NULL
    FROM winners WHERE ticker = '0000006' QUALIFY place <= 50"""
