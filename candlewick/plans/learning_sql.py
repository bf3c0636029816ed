"""DuckDB reference queries for the non-prediction columns of :mod:`candlewick.plans.learning`."""

from candlewick.plans.common_sql import REPORT_CTE, RETURNS_CTE

_OVER_TICKER_BY_DATE = "OVER (PARTITION BY ticker ORDER BY date, bar_id)"

NEXT_LABELS = f"""
    WITH {REPORT_CTE}
    SELECT bar_id, ticker, date, trend_label, lead(trend_label) {_OVER_TICKER_BY_DATE} AS next_label
    FROM report QUALIFY date >= DATE '2024-11-01' AND next_label IS NOT NULL"""

FUTURE_VOLATILITIES = f"""
    WITH {REPORT_CTE}
    SELECT bar_id, ticker, date, volatility_7d,
           lead(volatility_7d, 7) {_OVER_TICKER_BY_DATE} AS future_volatility
    FROM report
    QUALIFY date >= DATE '2024-11-01' AND volatility_7d + future_volatility IS NOT NULL"""

RISK_PROFILES = f"""
    WITH {RETURNS_CTE}
    SELECT ticker, avg(change) AS avg_return, avg(abs(change)) AS avg_abs_move,
           stddev_samp(change) AS volatility
    FROM returns GROUP BY ticker HAVING count(*) >= 2"""
