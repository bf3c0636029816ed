"""DuckDB reference queries for the :mod:`candlewick.plans.market` plans expressible in SQL."""

from candlewick.plans.common_sql import (
    PROCESSED_CTE,
    REPORT_CTE,
    RETURNS_CTE,
    WATCHED_CTE,
    daily_indicators_sql,
)

_TICKER_DATE_WINDOW = "WINDOW w AS (PARTITION BY ticker ORDER BY date, bar_id)"

_CORRELATIONS_CTE = f"""{RETURNS_CTE}, {WATCHED_CTE},
    correlations AS (
        SELECT ticker_a, ticker_b, count(*) AS days,
               CASE WHEN min(x.change) < max(x.change) AND min(y.change) < max(y.change)
                    THEN corr(x.change, y.change) END AS correlation
        FROM (
            SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
            FROM watched a JOIN watched b USING (list_id) WHERE a.ticker < b.ticker)
        JOIN returns x ON x.ticker = ticker_a
        JOIN returns y ON y.ticker = ticker_b AND y.date = x.date
        GROUP BY ticker_a, ticker_b HAVING count(*) >= 30)"""

CLEAN_RETURNS = f"WITH {RETURNS_CTE} SELECT * FROM returns"

TREND_STREAKS = f"""
    WITH {PROCESSED_CTE}
    SELECT ticker, min(date_time) AS start_time, max(date_time) AS end_time, trend_label,
           count(*) AS bars, first(close ORDER BY date_time) AS start_close,
           last(close ORDER BY date_time) AS end_close
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date_time)
                - row_number() OVER (PARTITION BY ticker, trend_label ORDER BY date_time) AS run
        FROM processed)
    GROUP BY ticker, trend_label, run"""

MAX_DRAWDOWN = """
    WITH closes AS (
        SELECT ticker, date_time, close,
               max(close) OVER (PARTITION BY ticker ORDER BY date_time) AS peak,
               1 - (close * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
        FROM raw_bars WHERE close > 0),
    troughs AS (
        SELECT * FROM closes
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date_time) = 1)
    SELECT ticker, t.drawdown AS max_drawdown,
           min(c.date_time) FILTER (c.close = t.peak) AS peak_time, t.peak AS peak_close,
           t.date_time AS trough_time, t.close AS trough_close,
           min(c.date_time) FILTER (
               t.drawdown > 0 AND c.date_time > t.date_time AND c.close >= t.peak) AS recovery_time
    FROM troughs t JOIN closes c USING (ticker) GROUP BY ALL"""

MA_CROSSOVERS = f"""
    WITH {REPORT_CTE}
    SELECT bar_id, ticker, date, if(ma_7 > ma_30, 'above', 'below') AS direction, close, ma_7, ma_30
    FROM report WHERE ma_7 != ma_30 {_TICKER_DATE_WINDOW} QUALIFY (ma_7 > ma_30) != lag(ma_7 > ma_30) OVER w"""

TREND_OUTCOMES = f"""
    WITH {REPORT_CTE}
    SELECT trend_label, next_label, count(*) AS pairs,
           count(*) / sum(count(*)) OVER (PARTITION BY trend_label) AS share,
           avg(100 * (next_close - close) / nullif(close, 0)) AS avg_next_return_pct
    FROM (
        SELECT *, lead(trend_label) OVER w AS next_label, lead(close) OVER w AS next_close
        FROM report {_TICKER_DATE_WINDOW})
    WHERE next_label IS NOT NULL GROUP BY trend_label, next_label"""

MARKET_BREADTH = f"""
    WITH {REPORT_CTE}
    SELECT *, (sum(advances - declines) OVER (ORDER BY date))::BIGINT AS advance_decline_line
    FROM (
        SELECT date, count(DISTINCT ticker) AS tickers,
               count(*) FILTER (trend_label = 'UP') AS up_bars,
               count(*) FILTER (trend_label = 'DOWN') AS down_bars,
               count(*) FILTER (trend_label = 'NEUTRAL') AS neutral_bars,
               count(*) FILTER (close > previous) AS advances,
               count(*) FILTER (close < previous) AS declines
        FROM (SELECT *, lag(close) OVER w AS previous FROM report {_TICKER_DATE_WINDOW})
        GROUP BY date)"""

MARKET_BETA = f"""
    WITH {RETURNS_CTE},
    fits AS (
        SELECT ticker, count(*) AS days, regr_slope(change, market) AS slope,
               regr_intercept(change, market) AS intercept, corr(change, market) ** 2 AS fit,
               min(market) < max(market) AS market_moves, min(change) < max(change) AS moves
        FROM (SELECT *, median(change) OVER (PARTITION BY date) AS market FROM returns)
        GROUP BY ticker HAVING count(*) >= 30)
    SELECT ticker, days, if(market_moves, slope, NULL) AS beta,
           if(market_moves, intercept, NULL) AS alpha,
           if(market_moves AND moves, fit, NULL) AS r_squared
    FROM fits"""

WATCHLIST_CORRELATIONS = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE {_CORRELATIONS_CTE},
    links AS MATERIALIZED (
        SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
        FROM correlations WHERE correlation >= 0.5),
    reach(ticker, other) AS (
        SELECT ticker, ticker FROM closes
        UNION SELECT ticker, there FROM reach JOIN links ON here = other)
    SELECT *, count(*) OVER (PARTITION BY group_ticker) AS group_size
    FROM (SELECT ticker, min(other) AS group_ticker FROM reach GROUP BY ticker)"""

_POSITIVE_CLOSE_BARS = """(
    SELECT * FROM daily_bars WHERE isfinite(close) AND close > 0
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date))"""

STRATEGY_SUMMARY = f"""
    WITH signals AS (
        SELECT ticker, date, close, unnest(['trend', 'crossover', 'hold']) AS strategy,
               unnest([trend_label = 'UP', ma_7 > ma_30, true]) AS holds
        FROM ({daily_indicators_sql(_POSITIVE_CLOSE_BARS, "bar_id")})),
    steps AS (
        SELECT *, lag(holds, 1, false) OVER w AS held, lag(close) OVER w AS previous
        FROM signals WINDOW w AS (PARTITION BY ticker, strategy ORDER BY date)),
    curves AS (
        SELECT *, product(if(held, close / previous, 1)) OVER w AS equity,
               count(*) FILTER (NOT held) OVER w AS run
        FROM steps WINDOW w AS (PARTITION BY ticker, strategy ORDER BY date)),
    judged AS (
        SELECT *, 1 - equity / max(equity) OVER (PARTITION BY ticker, strategy ORDER BY date) fall,
               arg_max(close, date) OVER r > arg_min(close, date) OVER r AS wins
        FROM curves WINDOW r AS (PARTITION BY ticker, strategy, run))
    SELECT ticker, strategy, count(*) FILTER (held) AS held_steps,
           count(DISTINCT run) FILTER (held) AS trades,
           count(DISTINCT run) FILTER (wins) AS winning_trades,
           arg_max(equity, date) AS final_equity, max(fall) AS max_drawdown
    FROM judged GROUP BY ticker, strategy"""

WATCHLIST_PERFORMANCE = f"""
    WITH {RETURNS_CTE}, {WATCHED_CTE},
    ratios AS (
        SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) AS ratio
        FROM closes QUALIFY ratio IS NOT NULL)
    SELECT list_id, date, count(*) AS members, avg(ratio) AS growth,
           100 * product(avg(ratio)) OVER (PARTITION BY list_id ORDER BY date) AS index_level,
           first(ticker ORDER BY ratio DESC, ticker) AS leader
    FROM watched JOIN ratios USING (ticker) GROUP BY list_id, date"""
