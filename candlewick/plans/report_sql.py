"""DuckDB reference queries for :mod:`candlewick.plans.report`."""

from candlewick.plans.common_sql import (
    REPORT_CTE,
    WATCHED_CTE,
    daily_indicators_sql,
    round_half_away,
    divide_half_away,
    parse_local_date,
)

_VOLUME_RATIOS_CTE = f"""
    ratios AS (
        SELECT bar_id, ticker, date, volume,
               {divide_half_away("total", "known")}::BIGINT AS avg_volume,
               {divide_half_away("volume::HUGEINT * known * 100", "total")} / 100 AS volume_ratio
        FROM (
            SELECT *, sum(volume) OVER own AS total, count(volume) OVER own AS known
            FROM daily_bars WHERE isfinite(close) WINDOW own AS (PARTITION BY ticker)))"""

_BEST_WORST_CTE = """
    sides AS (
        SELECT *, 'best' AS side, -daily_return_pct AS standing FROM report
        UNION ALL SELECT *, 'worst', daily_return_pct FROM report)"""

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY ticker ORDER BY date DESC, bar_id DESC)::INT"
)

ENRICHED_REPORT = f"WITH {REPORT_CTE} SELECT * FROM report"

MOVING_AVERAGES = (
    f"WITH {REPORT_CTE} SELECT bar_id, ticker, date, close, ma_7, ma_30 FROM report"
)

RETURNS_AND_VOLATILITY = f"""
    WITH {REPORT_CTE} SELECT bar_id, ticker, date, close, daily_return_pct, volatility_7d FROM report"""

SUMMARY_STATS = f"""
    SELECT ticker, count(*) AS total_days, {round_half_away("min(close)", 2)} AS min_close,
           {round_half_away("max(close)", 2)} AS max_close, {round_half_away("avg(close)", 2)} AS avg_close,
           {divide_half_away("sum(volume)", "count(volume) * 10000")} / 100 AS avg_volume_m
    FROM daily_bars WHERE isfinite(close) GROUP BY ticker ORDER BY ticker"""

TREND_SHARE = f"""
    WITH {REPORT_CTE}
    SELECT ticker, trend_label, days,
           {divide_half_away("days * 1000", "total")} / 10 AS pct_of_ticker
    FROM (
        SELECT ticker, trend_label, count(*) AS days,
               sum(count(*)) OVER (PARTITION BY ticker) AS total
        FROM report GROUP BY ticker, trend_label)"""

BEST_AND_WORST_DAYS = f"""
    WITH {REPORT_CTE}, {_BEST_WORST_CTE}
    SELECT side, row_number() OVER w::INT AS place,
           ticker, date, {round_half_away("close", 2)} AS close, daily_return_pct AS return_pct
    FROM sides WHERE standing IS NOT NULL
    WINDOW w AS (PARTITION BY side ORDER BY standing, ticker, date, bar_id) QUALIFY place <= 5"""

DAILY_TOP_MOVERS = f"""
    WITH {REPORT_CTE}, {_BEST_WORST_CTE}
    SELECT date, side, row_number() OVER w::INT AS place,
           ticker, bar_id, daily_return_pct AS return_pct
    FROM sides WHERE standing IS NOT NULL
    WINDOW w AS (PARTITION BY date, side ORDER BY standing, ticker, bar_id) QUALIFY place <= 5"""

VOLUME_RATIO = f"WITH {_VOLUME_RATIOS_CTE} SELECT * FROM ratios"

VOLUME_SPIKES = f"""
    WITH {_VOLUME_RATIOS_CTE}
    SELECT row_number() OVER (ORDER BY volume_ratio DESC, ticker, date, bar_id)::INT AS place,
           ticker, date, volume, {divide_half_away("avg_volume", "10000")} / 100 AS avg_volume_m,
           volume_ratio
    FROM ratios WHERE volume_ratio > 2 QUALIFY place <= 10"""

RETURN_VS_VOLATILITY = f"""
    WITH {REPORT_CTE}
    SELECT ticker, {divide_half_away("sum(move)", "count(*)")} / 1e4 AS avg_daily_return_pct,
           max(volatility_7d) AS max_volatility_7d,
           {divide_half_away("sum(abs(move))", "count(*)")} / 1e4 AS avg_abs_move
    FROM (SELECT *, round(daily_return_pct * 1e4)::HUGEINT AS move FROM report)
    WHERE move IS NOT NULL GROUP BY ticker ORDER BY avg_daily_return_pct DESC, ticker"""

RECENT_AVERAGES = f"""
    WITH {REPORT_CTE}
    SELECT ticker, {_RECENCY_RANK} AS place, date, {round_half_away("close", 2)} AS close, ma_7, ma_30
    FROM report QUALIFY place <= 10"""

RECENT_RETURNS = f"""
    WITH {REPORT_CTE}
    SELECT ticker, {_RECENCY_RANK} AS place, date, {round_half_away("close", 2)} AS close,
           daily_return_pct AS return_pct, volatility_7d
    FROM report WHERE daily_return_pct IS NOT NULL QUALIFY place <= 10"""

PEAKS_SINCE_START = f"""
    WITH {REPORT_CTE}
    SELECT ticker, count(*) AS days, count(*) FILTER (trend_label = 'UP') AS up_days,
           max(ma_30) AS max_ma_30, max(daily_return_pct) AS max_return_pct,
           max(volatility_7d) AS max_volatility_7d
    FROM report WHERE date >= DATE '2024-10-01' GROUP BY ticker"""

WATCHED_FEEDS_REPORT = f"""
    WITH {WATCHED_CTE},
    chosen AS (
        SELECT row_id, ticker, {parse_local_date("bar_time")} AS date, open, high, low, close,
               try_cast(trunc(volume) AS BIGINT) AS volume
        FROM vendor_bars
        WHERE ticker IN (SELECT ticker FROM watched)
          AND DATE '2024-12-31' - date BETWEEN 1 AND 180
        QUALIFY feed_rank = min(feed_rank) OVER (PARTITION BY ticker))
    {daily_indicators_sql("chosen", "row_id")}"""

REPORT_INPUT_BARS = f"""
    SELECT row_id, ticker, date, open, high, low, close, volume FROM ({WATCHED_FEEDS_REPORT})"""
