"""Patterns that depend on a ticker's full history: streaks, crossovers, drawdowns and smoothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lag,
    least,
    struct,
    when,
    zeroifnull,
)

from candlewick.functions.numeric import to_ticks
from candlewick.operators import daily, stored
from candlewick.operators.lookup import lookup_join_materialized
from candlewick.operators.recurrence import LinearRecurrence
from candlewick.workspace import materialize

EMA_SPANS = (7, 30)
RSI_ATR_PERIOD = 14


def find_trend_streaks(bars: DataFrame) -> DataFrame:
    """Group each ticker's stored bars into streaks of consecutive bars with one trend label."""
    series = stored.build_stored_series(bars)
    runs = series.runs(
        bars, stored.with_indicators, stored.LOOKBACK_ROWS, "trend_label", ["close"]
    )
    return runs.selectExpr(
        "ticker",
        "first_date_time AS start_time",
        "last_date_time AS end_time",
        "trend_label",
        "length AS bars",
        "first_close AS start_close",
        "last_close AS end_close",
    )


def find_ma_crossovers(bars: DataFrame) -> DataFrame:
    """Return the daily bars where the short moving average crosses the long one.

    Bars with equal averages have no direction and are skipped, however many occur in a row.
    """

    def with_direction(df: DataFrame, window: WindowSpec) -> DataFrame:
        directional_bars = daily.with_indicators(df, window).filter("ma_7 != ma_30")
        return directional_bars.withColumn(
            "direction", F.expr("if(ma_7 > ma_30, 'above', 'below')")
        )

    value_cols = ("close", "ma_7", "ma_30")
    series = daily.daily_series(bars)
    runs = series.runs(
        daily.filter_valid_bars(bars),
        with_direction,
        daily.PRECEDING_ROWS,
        "direction",
        value_cols,
    )
    return runs.filter("follows_another").selectExpr(
        "first_bar_id AS bar_id",
        "ticker",
        "first_date AS date",
        "direction",
        *[f"first_{name} AS {name}" for name in value_cols],
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and when its close first recovered to the peak."""
    closes = bars.filter("close > 0").select("ticker", "date_time", "close")
    # Break ties between equal closes in favour of the earliest.
    peak_candidate = F.expr("struct(close, -unix_micros(date_time) AS earliness)")
    with_peak = stored.build_stored_series(closes).running_max(
        closes, "_peak", peak_candidate
    )
    # Divide integer ticks so that equal drawdowns tie exactly and the earliest is selected.
    drawdown = struct(
        (to_ticks(col("close")) / to_ticks(col("_peak.close"))).alias("kept_share"),
        col("date_time").alias("trough_time"),
        col("close").alias("trough_close"),
        F.expr("timestamp_micros(-_peak.earliness) AS peak_time"),
        col("_peak.close").alias("peak_close"),
    )
    max_drawdowns = (
        with_peak.groupBy("ticker")
        .agg(F.min(drawdown).alias("fall"))
        .select("ticker", "fall.*")
    )
    max_drawdowns = materialize(max_drawdowns, "falls")
    recoveries = (
        lookup_join_materialized(
            closes,
            max_drawdowns.filter("kept_share < 1"),
            "ticker",
            spread_by="date_time",
        )
        .filter("date_time > trough_time AND close >= peak_close")
        .groupBy("ticker")
        .agg(F.min("date_time").alias("recovery_time"))
    )
    return max_drawdowns.join(recoveries, "ticker", "left").selectExpr(
        "ticker",
        "1 - kept_share AS max_drawdown",
        "peak_time",
        "peak_close",
        "trough_time",
        "trough_close",
        "recovery_time",
    )


def add_emas(bars: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Add ``ema_<span>`` columns with smoothing factor ``2 / (span + 1)``. Spans must exceed 1.

    Each EMA is seeded with the ticker's first close and forward-filled over null closes.
    """
    series = stored.build_stored_series(bars)
    close = col("close").cast("double")
    with_running_stats = series.running(
        bars,
        sums={"_closes": stored.has_close().cast("int")},
        maxima={"_most": close, "_negated_least": -close},
    )
    recurrences = {}
    for span in spans:
        weight = (
            when(close.isNull(), 0)
            .when(col("_closes") == 1, 1)
            .otherwise(2 / (span + 1))
        )
        recurrences[f"ema_{span}"] = LinearRecurrence(
            1 - weight, weight * zeroifnull(close)
        )
    # Clamp so that rounding error cannot push an EMA outside the range of its input closes.
    clamped = {
        name: least(greatest(name, -col("_negated_least")), "_most")
        for name in recurrences
    }
    ema_cols = [
        when(col("_closes") > 0, value).alias(name) for name, value in clamped.items()
    ]
    return series.recurrences(with_running_stats, recurrences).select(
        *bars.columns, *ema_cols
    )


def compute_rsi_and_atr(bars: DataFrame, period: int = RSI_ATR_PERIOD) -> DataFrame:
    """Compute the relative strength index and average true range for bars with high, low and close.

    Gain, loss and true range against the previous close use Wilder's smoothing: seeded with the
    mean of the first ``period`` values, then weighting each new value by ``1 / period``.
    """
    complete_bars = bars.select("ticker", "date_time", "high", "low", "close").dropna()
    series = stored.build_stored_series(complete_bars)
    with_previous_close = series.rolling(
        complete_bars,
        lambda df, window: df.withColumn("_last", lag("close").over(window)),
        reach=1,
    )
    with_move_count = series.running_sum(
        with_previous_close, "_moves", isnotnull("_last").cast("int")
    )
    measure_exprs = {
        "_gain": "greatest(close - _last, 0)",
        "_loss": "greatest(_last - close, 0)",
        "_range": "if(_last IS NULL, 0, greatest(high, low, _last) - least(high, low, _last))",
    }
    decay = when(col("_moves") > period, (period - 1) / period).otherwise(1)
    recurrences = {
        name: LinearRecurrence(decay, F.expr(f"double({expr})") / period)
        for name, expr in measure_exprs.items()
    }
    return series.recurrences(with_move_count, recurrences).selectExpr(
        "ticker",
        "date_time",
        "close",
        f"if(_moves < {period:d}, NULL, 100 * try_divide(_gain, _gain + _loss)) AS rsi_{period:d}",
        f"if(_moves < {period:d}, NULL, _range) AS atr_{period:d}",
    )
