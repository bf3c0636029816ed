"""DuckDB SQL that reproduces the final results of :mod:`candlewick.plans.streams`."""

from candlewick.plans.common_sql import (
    VALIDATED_MESSAGES_CTE,
    STORED_PRICE_TEMPLATE,
    WATCHED_CTE,
    render_per_price,
    build_merge_ctes,
    divide_half_away,
    stored_indicators_sql,
    utc_date,
)
from candlewick.plans.feeds_sql import published_bars_sql
from candlewick.plans.ingest_sql import MERGED_LANDED_CTE

_MERGED_MESSAGES_CTE = f"{VALIDATED_MESSAGES_CTE}, {build_merge_ctes('msg_id')}"
_INDICATOR_COLUMNS = "daily_return, ma_7, ma_30, volatility, trend_label"

INGESTED_BARS = f"WITH {_MERGED_MESSAGES_CTE} {stored_indicators_sql('winners')}"

STORE_TOTALS = f"""
    WITH {_MERGED_MESSAGES_CTE},
    points AS (
        SELECT ticker, close AS price FROM winners SEMI JOIN accepted USING (ticker, date_time)
        UNION ALL
        SELECT symbol, price FROM price_points
        ANTI JOIN accepted ON ticker = symbol AND date_time = price_time)
    SELECT ticker, bars AS raw_rows, bars AS processed_rows,
           (SELECT count(*) FROM points p WHERE p.ticker = t.ticker) AS point_rows,
           (SELECT sum(price)::DOUBLE FROM points p WHERE p.ticker = t.ticker) AS point_sum,
           (SELECT count(*) FROM accepted a WHERE a.ticker = t.ticker) AS success_logs
    FROM (SELECT ticker, count(*) AS bars FROM winners GROUP BY ticker) t"""

BOARD_FROM_FEED = f"""
    WITH {WATCHED_CTE},
    sent AS (
        SELECT *, 1 AS cycle FROM ({published_bars_sql("2024-12-30")})
        UNION ALL SELECT *, 2 FROM ({published_bars_sql("2024-12-31")})),
    winners AS (
        SELECT ticker, date_time, {render_per_price(STORED_PRICE_TEMPLATE + " AS @")}, volume FROM sent
        WHERE {render_per_price("coalesce(@ >= 0 AND @ < 1e8, true)", " AND ")}
        QUALIFY row_number() OVER (PARTITION BY ticker, date_time ORDER BY cycle, row_id) = 1)
    SELECT ticker, messages, count(*) OVER (PARTITION BY ticker) AS bars, date_time, close,
           {_INDICATOR_COLUMNS}
    FROM ({stored_indicators_sql("winners")})
    JOIN (SELECT ticker, count(*) AS messages FROM sent GROUP BY ticker) USING (ticker)
    QUALIFY date_time = max(date_time) OVER (PARTITION BY ticker)"""

DECODED_MESSAGES = f"""
    WITH {VALIDATED_MESSAGES_CTE}
    SELECT msg_id, ticker, time_text AS date_time, open, high, low, close, volume, source
    FROM decoded"""

# The audit message is free text, so this query covers every column except that one.
AUDIT_STAGES = f"""
    WITH {VALIDATED_MESSAGES_CTE}
    SELECT msg_id, if(json_exists(body, '$.ticker'), name, 'UNKNOWN') AS ticker,
           CASE status WHEN 'FAILED' THEN 'VALIDATION' WHEN 'ERROR' THEN 'RAW_INSERT'
                ELSE 'PROCESSED_INSERT' END AS event_type, status
    FROM checked"""

FIRST_SEEN_BARS = f"""
    WITH {_MERGED_MESSAGES_CTE}
    SELECT ticker, date_time, msg_id, open, high, low, close, volume, source FROM added"""

MESSAGES_SINCE_SUBSCRIBING = f"""
    SELECT *, if({utc_date("arrived_at")} < DATE '2024-12-20', 1, 2) AS run
    FROM bar_messages WHERE {utc_date("arrived_at")} >= DATE '2024-12-10'"""

HOURLY_HEALTH = f"""
    WITH {VALIDATED_MESSAGES_CTE}
    SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS messages, count(*) FILTER (verdict != 'VALID') AS failed,
           count(DISTINCT name) FILTER (verdict = 'VALID') AS tickers,
           sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
    FROM checked GROUP BY hour_start"""

PUBLISH_BURSTS = """
    WITH paused AS (
        SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER w > 60000000 AS opens
        FROM landed_bars WHERE ticker IS NOT NULL
        WINDOW w AS (PARTITION BY ticker ORDER BY created_at))
    SELECT ticker, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS messages,
           min(date_time) AS oldest_bar, max(date_time) AS newest_bar
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY created_at) AS burst
        FROM paused)
    GROUP BY ticker, burst"""

LATE_BARS = f"""
    WITH {MERGED_LANDED_CTE},
    reached AS (
        SELECT landed_id,
               greatest(max(date_time) OVER (PARTITION BY ticker ORDER BY landed_id),
                        (SELECT max(date_time) FROM raw_bars r WHERE r.ticker = a.ticker)) AS newest
        FROM accepted a)
    SELECT ticker, date_time, landed_id,
           (epoch_us(newest) - epoch_us(date_time)) // 1000000 AS seconds_behind, added.close,
           {_INDICATOR_COLUMNS}
    FROM added JOIN reached USING (landed_id) JOIN enriched USING (ticker, date_time)
    WHERE newest > date_time"""

TREND_CHANGES = f"""
    WITH {MERGED_LANDED_CTE}
    SELECT * FROM (
        SELECT ticker, date_time, close,
               lag(trend_label) OVER (PARTITION BY ticker ORDER BY date_time) AS previous_label,
               trend_label
        FROM enriched QUALIFY previous_label != trend_label)
    SEMI JOIN added USING (ticker, date_time)"""

VOLUME_ALERTS = f"""
    WITH {MERGED_LANDED_CTE}
    SELECT ticker, date_time, landed_id, volume,
           {divide_half_away("volume::HUGEINT * known * 100", "total")} / 100 AS volume_ratio
    FROM added
    JOIN (SELECT ticker, sum(volume) AS total, count(volume) AS known FROM raw_bars GROUP BY ticker)
        USING (ticker)
    WHERE volume_ratio > 2"""

LATEST_TICKS = """
    SELECT symbol, bar_time, if(isfinite(close), close, NULL) AS price FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, polled_at DESC) = 1"""

DAILY_CANDLES = f"""
    WITH final AS (
        SELECT symbol, bar_time, {render_per_price("if(isfinite(@), @, NULL) AS @")}, volume
        FROM minute_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY polled_at DESC) = 1)
    SELECT symbol, {utc_date("bar_time")} AS date,
           arg_min(open, bar_time) FILTER (open IS NOT NULL) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, bar_time) FILTER (close IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS minutes
    FROM final GROUP BY symbol, date"""

# The rejection reason is free text, so this query covers every column except that one.
AUDIT_TRAIL = f"""
    WITH {_MERGED_MESSAGES_CTE},
    bars AS (
        SELECT ticker, date_time, close, NULL AS since FROM raw_bars
        UNION ALL SELECT ticker, date_time, close, msg_id FROM added),
    frames AS (
        SELECT msg_id, list(b.close ORDER BY b.date_time DESC)[:7] AS closes
        FROM accepted m JOIN bars b ON b.ticker = m.ticker AND b.date_time <= m.date_time
        WHERE coalesce(since <= msg_id, true) GROUP BY msg_id),
    labels AS (
        SELECT msg_id, closes[1] AS stored_close, list_sum(closes) AS total,
               sign(total) * 200 * (stored_close * list_count(closes) - total) AS gap,
               CASE WHEN gap > abs(total) THEN 'UP' WHEN gap < -abs(total) THEN 'DOWN'
                    ELSE 'NEUTRAL' END AS trend_label
        FROM frames)
    SELECT stages.*, if(stages.status = 'SUCCESS', date_time, NULL) AS date_time,
           stored_close AS close, trend_label,
           if(stages.status = 'SUCCESS', NULL, payload) AS rejected_payload
    FROM ({AUDIT_STAGES}) stages JOIN checked USING (msg_id) LEFT JOIN labels USING (msg_id)"""
