"""Market-wide and market-relative statistics computed from daily bars."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import avg, broadcast, col, count, expr, lag, try_divide

from candlewick.operators import daily
from candlewick.operators.frames import label_counts
from candlewick.operators.quantiles import compute_daily_median
from candlewick.workspace import materialize

# Minimum number of returns per ticker for a meaningful estimate.
MIN_RETURNS = 30


def breadth(bars: DataFrame) -> DataFrame:
    """Compute daily trend counts, advances, declines and the cumulative advance-decline line."""
    daily_counts = (
        _with_previous_bar(bars)
        .groupBy("date")
        .agg(
            expr("count_if(NOT date <=> previous_date) AS tickers"),
            *label_counts(),
            expr("count_if(close > previous_close) AS advances"),
            expr("count_if(close < previous_close) AS declines"),
        )
    )
    advance_decline_line = expr("sum(advances - declines) OVER (ORDER BY date)")
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def trend_outcomes(bars: DataFrame) -> DataFrame:
    """Compute the frequency and mean return of each trend label transition."""
    next_return = daily.percent_change(col("previous_close"), col("close"))
    transitions = (
        _with_previous_bar(bars)
        .filter("previous_trend_label IS NOT NULL")
        .groupBy("previous_trend_label", "trend_label")
        .agg(count("*").alias("pairs"), avg(next_return).alias("avg_next_return_pct"))
    )
    return transitions.selectExpr(
        "previous_trend_label AS trend_label",
        "trend_label AS next_label",
        "pairs",
        "pairs / sum(pairs) OVER (PARTITION BY previous_trend_label) AS share",
        "avg_next_return_pct",
    )


def beta(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit an OLS regression of each ticker's return on the market return (the daily median)."""
    returns = materialize(returns.select("ticker", "date", "change"), "returns")
    # Safe to broadcast: there is only one row per date.
    with_market = returns.join(
        broadcast(compute_daily_median(returns, "change")), "date"
    )
    moments = with_market.groupBy("ticker").agg(
        expr("count(*) AS days"),
        expr("avg(change) AS own_mean"),
        expr("avg(median) AS market_mean"),
        expr("if(min(change) < max(change), var_pop(change), NULL) AS own_variance"),
        expr("if(min(median) < max(median), var_pop(median), NULL) AS market_variance"),
        expr(
            "if(min(change) < max(change), covar_pop(change, median), 0) AS covariance"
        ),
    )
    return (
        moments.filter(col("days") >= min_returns)
        .withColumn("beta", try_divide("covariance", "market_variance"))
        .selectExpr(
            "ticker",
            "days",
            "beta",
            "own_mean - beta * market_mean AS alpha",
            "try_divide(beta * covariance, own_variance) AS r_squared",
        )
    )


def _with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add indicators and the date, close and trend label of the ticker's previous bar."""

    def add_indicators_and_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = ("date", "close", "trend_label")
        lag_exprs = {f"previous_{name}": lag(name).over(window) for name in columns}
        return daily.with_indicators(df, window).withColumns(lag_exprs)

    return daily.daily_series(bars).rolling(
        daily.filter_valid_bars(bars), add_indicators_and_lags, daily.PRECEDING_ROWS
    )
