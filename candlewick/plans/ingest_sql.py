"""DuckDB reference queries for :mod:`candlewick.plans.ingest`."""

from candlewick.plans.common_sql import (
    ACCEPTED_LANDED_CTE,
    VALIDATED_MESSAGES_CTE,
    PROCESSED_CTE,
    STORED_PRICE_TEMPLATE,
    render_per_price,
    build_merge_ctes,
    stored_indicators_sql,
)
from candlewick.plans.feeds_sql import VENDOR_FILE_BARS

MERGED_LANDED_CTE = f"""{ACCEPTED_LANDED_CTE}, {build_merge_ctes("landed_id")},
    enriched AS ({stored_indicators_sql("winners")})"""

_FITS_DECIMAL = "coalesce(greatest(abs(daily_return), volatility), 0) < 10000"

MESSAGE_VERDICTS = f"""
    WITH {VALIDATED_MESSAGES_CTE}
    SELECT msg_id, verdict, coalesce(absent, bad_price) AS field FROM checked"""

PROCESSED_BARS = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

CONFORMED_BARS = f"""
    SELECT landed_id,
           CASE WHEN ticker IS NULL OR date_time IS NULL THEN 'NULL_KEY'
                WHEN length(ticker) > 10 OR length(source) > 50 THEN 'TOO_LONG'
                WHEN {render_per_price(f"NOT isnan(@) AND {STORED_PRICE_TEMPLATE} IS NULL", " OR ")}
                THEN 'OUT_OF_RANGE' ELSE 'OK' END AS outcome,
           ticker, date_time, {render_per_price(f"if(outcome = 'OK', {STORED_PRICE_TEMPLATE}, NULL) AS @")},
           volume, coalesce(source, 'vendor') AS source
    FROM landed_bars"""

MERGED_RAW_BARS = f"WITH {MERGED_LANDED_CTE} SELECT * FROM winners"

MERGED_PRICE_POINTS = f"""
    WITH {ACCEPTED_LANDED_CTE},
    written AS (
        SELECT ticker AS symbol, date_time AS price_time, last(close ORDER BY landed_id) AS price,
               arg_min(created_at, landed_id) AS created_at
        FROM accepted GROUP BY ALL)
    SELECT symbol, price_time, if(w.symbol IS NULL, p.price, w.price) AS price,
           coalesce(p.created_at, w.created_at) AS created_at,
           CASE WHEN w.symbol IS NULL THEN 'kept' WHEN p.symbol IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM price_points p FULL JOIN written w USING (symbol, price_time)"""

MERGED_PROCESSED_BARS = f"""
    WITH {PROCESSED_CTE}, {MERGED_LANDED_CTE},
    target AS (
        SELECT processed.*, created_at FROM processed JOIN raw_bars USING (ticker, date_time)
        WHERE {_FITS_DECIMAL}),
    sent AS (
        SELECT ticker, date_time, arg_min(created_at, landed_id) AS created_at
        FROM accepted GROUP BY ALL),
    written AS (
        SELECT fitting.*, coalesce(target.created_at, sent.created_at) AS created_at,
               if(target.ticker IS NULL, 'inserted', 'updated') AS action
        FROM (SELECT * FROM enriched WHERE {_FITS_DECIMAL}) fitting
        JOIN sent USING (ticker, date_time) LEFT JOIN target USING (ticker, date_time))
    SELECT * REPLACE (daily_return::DECIMAL(10, 6) AS daily_return,
                      volatility::DECIMAL(10, 6) AS volatility)
    FROM (
        SELECT * FROM written
        UNION ALL SELECT *, 'kept' FROM target ANTI JOIN written USING (ticker, date_time))"""

ENRICHED_NEW_BARS = f"""
    WITH {MERGED_LANDED_CTE} SELECT * FROM enriched SEMI JOIN added USING (ticker, date_time)"""

STALE_BARS = f"""
    WITH {PROCESSED_CTE}, {MERGED_LANDED_CTE}
    SELECT ticker, date_time, n.daily_return, n.ma_7, n.ma_30, n.volatility, n.trend_label,
           processed.trend_label AS old_trend_label
    FROM (SELECT * FROM enriched EXCEPT SELECT * FROM processed) n
    JOIN processed USING (ticker, date_time)"""

IGNORED_CORRECTIONS = f"""
    WITH {MERGED_LANDED_CTE}
    SELECT landed_id, ticker, date_time,
           concat_ws(',', {render_per_price("if(a.@ IS DISTINCT FROM w.@, '@', NULL)")},
                     if(a.volume IS DISTINCT FROM w.volume, 'volume', NULL)) AS changed,
           w.close AS kept_close, a.close AS sent_close
    FROM accepted a JOIN winners w USING (ticker, date_time) WHERE changed != ''"""

INSERTABLE_BARS = f"""
    SELECT * REPLACE ({render_per_price("if(isfinite(@), @, NULL) AS @")}) FROM landed_bars
    WHERE coalesce(length(ticker), 0) <= 10 AND coalesce(length(source), 0) <= 50"""

TICKER_HISTORY = """
    SELECT ticker, date_time, open, high, low, close, volume FROM raw_bars
    WHERE ticker = 'ZQVX' ORDER BY date_time"""

BACKFILLED_BARS = f"""
    WITH offered AS (
        SELECT * FROM ({VENDOR_FILE_BARS})
        QUALIFY feed_rank = min(feed_rank) OVER (PARTITION BY ticker)),
    accepted AS (
        SELECT ticker, date::TIMESTAMP AT TIME ZONE 'UTC' AS date_time, file_id, line_no,
               fetched_at, {render_per_price(STORED_PRICE_TEMPLATE + " AS @")}, volume
        FROM offered JOIN vendor_files USING (file_id, ticker)
        WHERE length(ticker) <= 10
          AND {render_per_price("coalesce(@ >= 0 AND @ < 99999999.99995, true)", " AND ")}),
    winners AS (
        SELECT * FROM (SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM accepted)
        QUALIFY row_number() OVER (
            PARTITION BY ticker, date_time ORDER BY raw_id, fetched_at, file_id, line_no) = 1)
    SELECT ticker, date_time, file_id, enriched.* EXCLUDE (ticker, date_time)
    FROM ({stored_indicators_sql("winners")}) enriched JOIN winners USING (ticker, date_time)"""
