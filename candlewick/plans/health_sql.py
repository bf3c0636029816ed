"""DuckDB reference queries for :mod:`candlewick.plans.health`, with exact results for estimates."""

from candlewick.plans.common_sql import (
    VALIDATED_MESSAGES_CTE,
    WATCHED_CTE,
    render_per_price,
    utc_date,
    parse_local_date,
)

ERROR_RATES = f"""
    SELECT day, event_type, status, count(*) AS entries, count(DISTINCT ticker) AS tickers,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM (SELECT *, {utc_date("created_at")} AS day FROM ingestion_logs)
    GROUP BY day, event_type, status"""

OUTAGES = """
    WITH hours AS (
        SELECT floor(epoch(created_at) / 3600) AS hour, count(*) AS entries,
               count(*) FILTER (status = 'ERROR') AS errors, 2 * errors > entries AS is_down,
               min(created_at) FILTER (status = 'ERROR') AS since,
               max(created_at) FILTER (status = 'ERROR') AS until
        FROM ingestion_logs GROUP BY hour)
    SELECT min(since) AS started_at, max(until) AS ended_at, sum(entries)::BIGINT AS entries,
           sum(errors)::BIGINT AS errors
    FROM (
        SELECT *, row_number() OVER (ORDER BY hour)
                - row_number() OVER (PARTITION BY is_down ORDER BY hour) AS run
        FROM hours)
    WHERE is_down GROUP BY run"""

FRESHNESS = f"""
    WITH {WATCHED_CTE},
    closes AS (
        SELECT *, {utc_date("date_time")} AS date FROM raw_bars
        WHERE close IS NOT NULL AND date <= DATE '2024-12-02')
    SELECT *, CASE WHEN days_behind <= 4 THEN 'FRESH' WHEN days_behind > 4 THEN 'STALE'
                   ELSE 'NO_CLOSE' END AS status
    FROM (
        SELECT ticker, max(date_time) AS last_close_at,
               (DATE '2024-12-02' - max(date))::INT AS days_behind
        FROM (SELECT DISTINCT ticker FROM watched) LEFT JOIN closes USING (ticker)
        GROUP BY ticker)"""

BAR_FAULTS = f"""
    SELECT ticker, count(*) AS row_count, count(*) FILTER (date_time IS NULL) AS no_time,
           count(date_time) - count(DISTINCT date_time) AS resent,
           count(*) FILTER (close IS NULL) AS no_close, count(*) FILTER (close = 0) AS zero_close,
           count(*) FILTER ({render_per_price("@ < 0", " OR ")}) AS negative_price,
           count(*) FILTER (high < low) AS high_below_low,
           count(*) FILTER (volume < 0) AS negative_volume
    FROM (SELECT * REPLACE ({render_per_price("if(isnan(@), NULL, @) AS @")}) FROM landed_bars)
    GROUP BY ticker"""

MISSING_TRADING_DAYS = """
    WITH present AS (SELECT DISTINCT ticker, date FROM daily_bars WHERE isfinite(close)),
    calendar AS (
        SELECT date, row_number() OVER (ORDER BY date) AS number FROM present GROUP BY date),
    expected AS (
        SELECT ticker, date, number
        FROM (SELECT ticker, min(date) AS since, max(date) AS until FROM present GROUP BY ticker)
        JOIN calendar ON date BETWEEN since AND until)
    SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM expected ANTI JOIN present USING (ticker, date))
    GROUP BY ticker, run"""

REFETCH_SOURCES = f"""
    WITH missed AS (
        SELECT ticker, date FROM ({MISSING_TRADING_DAYS})
        JOIN (SELECT DISTINCT date FROM daily_bars WHERE isfinite(close))
            ON date BETWEEN gap_start AND gap_end),
    offers AS (
        SELECT *, {parse_local_date("bar_time")} AS date FROM vendor_bars
        WHERE isfinite(close) AND close > 0)
    SELECT ticker, date, feed_rank, close FROM missed LEFT JOIN offers USING (ticker, date)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY feed_rank, row_id) = 1"""

POINT_FAULTS = """
    SELECT coalesce(ticker, symbol) AS ticker, coalesce(date_time, price_time) AS date_time,
           CASE WHEN point_id IS NULL THEN 'MISSING_POINT' WHEN raw_id IS NULL THEN 'ORPHAN_POINT'
                WHEN close IS DISTINCT FROM price THEN 'PRICE_DIFFERS' END AS fault, close, price
    FROM raw_bars FULL JOIN price_points ON ticker = symbol AND date_time = price_time
    WHERE fault IS NOT NULL"""

REPORT_AGAINST_STORE = f"""
    WITH reported AS (
        SELECT ticker, date, arg_min(close, bar_id) AS seen FROM daily_bars
        WHERE isfinite(close) GROUP BY ALL),
    held AS (
        SELECT ticker, {utc_date("date_time")} AS date, arg_max(close, date_time) AS kept
        FROM raw_bars WHERE close IS NOT NULL GROUP BY ALL)
    SELECT ticker, count(seen - kept) AS both_days, count(*) - count(kept) AS report_only_days,
           count(*) - count(seen) AS store_only_days,
           count(*) FILTER (abs(seen - kept) > 0.0001) AS differing_days,
           min(date) FILTER (abs(seen - kept) > 0.0001) AS first_differing
    FROM reported FULL JOIN held USING (ticker, date) GROUP BY ticker"""

EXACT_REPLAY_COUNTS = f"""
    WITH keyed AS (
        SELECT {utc_date("created_at")} AS day, ticker, date_time,
               row_number() OVER (PARTITION BY ticker, date_time ORDER BY created_at) = 1
                   AS is_first
        FROM landed_bars WHERE ticker IS NOT NULL AND date_time IS NOT NULL)
    SELECT day, count(*) AS messages,
           (sum(count(*)) OVER (ORDER BY day))::BIGINT AS messages_to_date,
           count(DISTINCT (ticker, date_time)) AS bars,
           (sum(count(*) FILTER (is_first)) OVER (ORDER BY day))::BIGINT AS bars_to_date
    FROM keyed GROUP BY day"""

BUSIEST_TICKERS = f"""
    WITH {VALIDATED_MESSAGES_CTE}
    SELECT name AS ticker, count(*) AS messages FROM checked WHERE name IS NOT NULL GROUP BY name
    QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()"""
