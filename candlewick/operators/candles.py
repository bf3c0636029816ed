"""Resample bars into coarser candles and compare the one-minute feed with stored bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from candlewick.functions.numeric import finite_or_null, is_finite
from candlewick.functions.times import utc_date
from candlewick.operators.conform import with_finite_prices
from candlewick.operators.series import Series
from candlewick.schemas import OHLCV_COLUMNS

PERIODS = ("week", "month")


def build_period_candles(
    bars: DataFrame, periods: tuple[str, ...] = PERIODS
) -> DataFrame:
    """Aggregate bars into one candle per ticker and UTC calendar period. Weeks start on Monday."""
    stack_args = ", ".join(
        f"'{period}', trunc(_date, '{period}')" for period in periods
    )
    return (
        bars.withColumn("_date", utc_date("date_time"))
        .selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
        )
        .groupBy("ticker", "period", "period_start")
        .agg(*_candle_aggregates("date_time"), count("*").alias("bars"))
    )


def deduplicate_minutes(minute_bars: DataFrame) -> DataFrame:
    """Keep the most recently polled bar for each symbol and minute."""
    latest_values = [
        expr(f"max_by({name}, polled_at) AS {name}") for name in OHLCV_COLUMNS
    ]
    return minute_bars.groupBy("symbol", "bar_time").agg(*latest_values)


def build_daily_candles(minute_bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated minute bars by symbol and UTC date, ignoring non-finite prices."""
    return (
        with_finite_prices(deduplicate_minutes(minute_bars))
        .groupBy("symbol", utc_date("bar_time").alias("date"))
        .agg(*_candle_aggregates("bar_time"), count("*").alias("minutes"))
    )


def get_latest_ticks(minute_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar time and close (``price``) from batch or streaming input."""
    latest = minute_bars.groupBy("symbol").agg(
        F.max(struct("bar_time", "polled_at", "close")).alias("newest")
    )
    price = finite_or_null(col("newest.close"))
    return latest.select("symbol", "newest.bar_time", price.alias("price"))


def intraday_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute cumulative volume and VWAP per symbol and UTC day for each deduplicated minute bar.

    Bars with positive volume and a finite high, low and close contribute the mean of those prices.
    """
    partition_key = struct("symbol", utc_date("bar_time").alias("date"))
    is_valid = (
        is_finite("high") & is_finite("low") & is_finite("close") & (col("volume") > 0)
    )
    sums = {
        "_volume": when(is_valid, col("volume")).otherwise(0).cast("decimal(26,0)"),
        "_paid": when(is_valid, expr("(high + low + close) / 3 * volume")),
    }
    series = Series.of(
        minute_bars.withColumn("_day", partition_key), "_day", ["bar_time"]
    )
    return series.running(
        deduplicate_minutes(minute_bars).withColumn("_day", partition_key),
        sums,
        maxima={},
    ).select(
        "symbol",
        "bar_time",
        finite_or_null(col("close")).alias("close"),
        col("_volume").try_cast("bigint").alias("day_volume"),
        try_divide("_paid", "_volume").alias("vwap"),
    )


def intraday_change(minute_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each deduplicated minute close with the latest stored close available at that time.

    This as-of join uses a union to avoid generating row pairs: stored bars are ordered by when they
    became available, minute bars by start time, and a running maximum forward-fills the latest bar.
    Bars available before the first minute are reduced to one per symbol before the shuffle.
    """

    def to_quotes(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "symbol", "bar_time AS _at", "true AS _is_quote", "close AS price"
        )

    time_range = minute_bars.agg(
        unix_micros(F.min("bar_time")), unix_micros(F.max("bar_time"))
    ).first()
    start, end = (timestamp_micros(lit(micros).cast("long")) for micros in time_range)
    available_at = greatest("date_time", "created_at", start)
    reference_bars = (
        stored.filter(
            isnotnull("close") & (col("date_time") <= end) & (available_at <= end)
        )
        .groupBy(col("ticker").alias("symbol"), available_at.alias("_at"))
        .agg(F.max(struct("date_time", "close")).alias("_bar"))
        .withColumn("_is_quote", lit(False))
    )
    quotes = to_quotes(deduplicate_minutes(minute_bars).filter(is_finite("close")))
    series = Series.of(
        reference_bars.unionByName(to_quotes(minute_bars), True),
        "symbol",
        ["_at", "_is_quote"],
    )
    timeline = reference_bars.unionByName(quotes, allowMissingColumns=True)
    return (
        series.running_max(timeline, "_newest", col("_bar"))
        .filter("_is_quote")
        .selectExpr(
            "symbol",
            "_at AS bar_time",
            "price",
            "_newest.date_time AS ref_time",
            "_newest.close AS ref_close",
            "try_divide(price, _newest.close) AS price_ratio",
        )
    )


def _candle_aggregates(time_col: str) -> list[Column]:
    return [
        expr(f"min_by(open, if(open IS NULL, NULL, {time_col})) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr(f"max_by(close, if(close IS NULL, NULL, {time_col})) AS close"),
        expr("try_cast(sum(CAST(volume AS DECIMAL(26,0))) AS BIGINT) AS volume"),
    ]
