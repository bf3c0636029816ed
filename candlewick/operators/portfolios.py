"""Backtests of trading strategies and watchlist portfolios.

Every series has one row per date, so window sizes are bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
    zeroifnull,
)

from candlewick.operators import daily
from candlewick.operators.frames import cumulative_frame
from candlewick.operators.lookup import lookup_join_salted
from candlewick.workspace import materialize

# The condition under which each strategy holds a ticker from one close to the next.
STRATEGIES = {
    "trend": "trend_label = 'UP'",
    "crossover": "ma_7 > ma_30",
    "hold": "true",
}


def compute_equity_curves(bars: DataFrame) -> DataFrame:
    """Compute ``equity`` per ticker, strategy and date with a positive close.

    Equity starts at 1 and ignores trading costs. ``held`` indicates whether a position was held
    since ``previous_date``, and ``trade`` numbers each run of consecutive held periods.
    ``drawdown`` is the relative decline from the running peak equity.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    cumulative_window = cumulative_frame(ticker_window)
    signals = daily.with_indicators(
        daily.deduplicate_closes(bars.filter("close > 0")), ticker_window
    ).select(
        "ticker",
        "date",
        "close",
        *[
            lag(name).over(ticker_window).alias(f"previous_{name}")
            for name in ("date", "close")
        ],
        *[
            lag(expr(rule), 1, False).over(ticker_window).alias(name)
            for name, rule in STRATEGIES.items()
        ],
    )
    price_ratio = col("close") / col("previous_close")
    curves = []
    for name in STRATEGIES:
        is_held = col(name)
        equity = col(f"{name}_equity")
        signals = signals.withColumns(
            {
                f"{name}_equity": product(when(is_held, price_ratio).otherwise(1)).over(
                    cumulative_window
                ),
                f"{name}_enters": is_held & ~lag(is_held, 1, False).over(ticker_window),
            }
        )
        curve = struct(
            lit(name).alias("strategy"),
            is_held.alias("held"),
            when(is_held, count_if(f"{name}_enters").over(cumulative_window)).alias(
                "trade"
            ),
            equity.alias("equity"),
            (1 - equity / F.max(equity).over(cumulative_window)).alias("drawdown"),
        )
        curves.append(curve)
    base_cols = ["ticker", "date", "close", "previous_date", "previous_close"]
    return signals.withColumn("curves", array(*curves)).select(
        *base_cols, inline("curves")
    )


def extract_trades(curves: DataFrame) -> DataFrame:
    """Return the entry and exit of each trade. Open trades exit at the last close."""
    return (
        curves.filter("held")
        .groupBy("ticker", "strategy", "trade")
        .agg(
            F.min("previous_date").alias("entry_date"),
            min_by("previous_close", "date").alias("entry_close"),
            F.max("date").alias("exit_date"),
            max_by("close", "date").alias("exit_close"),
        )
    )


def summarize_strategies(curves: DataFrame, trades: DataFrame) -> DataFrame:
    """Return periods held, trades, wins, final equity and max drawdown per ticker and strategy."""
    key_cols = ["ticker", "strategy"]
    win_counts = trades.filter("exit_close > entry_close").groupBy(*key_cols).count()
    totals = curves.groupBy(*key_cols).agg(
        count_if("held").alias("held_steps"),
        zeroifnull(F.max("trade")).alias("trades"),
        max_by("equity", "date").alias("final_equity"),
        F.max("drawdown").alias("max_drawdown"),
    )
    winning_trades = zeroifnull("count").alias("winning_trades")
    joined = totals.join(win_counts, key_cols, "left")
    return joined.select(
        *key_cols,
        "held_steps",
        "trades",
        winning_trades,
        "final_equity",
        "max_drawdown",
    )


def compute_watchlist_performance(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Evaluate each ``list_id`` as an equal-weight portfolio of its ``entries``, rebalanced daily.

    For each date, ``members`` counts the entries with a close-to-close price ratio, ``growth`` is
    their mean ratio, and ``index_level`` compounds it from a base of 100. ``leader`` is the best
    performer, with ties broken alphabetically by ticker.
    """
    previous_close = lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    closes = daily.deduplicate_closes(bars.filter("close > 0"))
    ratios = closes.withColumn("ratio", col("close") / previous_close).filter(
        "ratio IS NOT NULL"
    )
    ticker_ratios = ratios.groupBy("ticker").agg(
        collect_list(struct("date", "ratio")).alias("days")
    )
    members = watchlists.select("list_id", explode("entries").alias("ticker"))
    holdings = lookup_join_salted(
        members, materialize(ticker_ratios, "ratios"), "ticker", spread_by="list_id"
    )
    daily_growth = (
        holdings.select("list_id", "ticker", inline("days"))
        .groupBy("list_id", "date")
        .agg(
            count("*").alias("members"),
            avg("ratio").alias("growth"),
            expr("min(struct(-ratio, ticker)).ticker AS leader"),
        )
    )
    cumulative_window = cumulative_frame(Window.partitionBy("list_id").orderBy("date"))
    index_level = (100 * product("growth").over(cumulative_window)).alias("index_level")
    return daily_growth.select(
        "list_id", "date", "members", "growth", index_level, "leader"
    )
