"""Indicators for the batch report, computed on daily bars with double-precision prices.

Bars without a close are dropped first, and duplicate dates are kept. Returns and volatility are in
percent. Indicators are rounded half away from zero to four decimal places, and the trend uses the
rounded average. The live store follows different rules; see :mod:`candlewick.operators.stored`.
"""

from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    min_by,
    rint,
    stddev_samp,
    try_divide,
)

from candlewick.functions.numeric import is_finite, nan_to_null, round_half_away
from candlewick.operators.frames import (
    LONG_AVERAGE_ROWS,
    SHORT_AVERAGE_ROWS,
    TREND_BAND,
    VOLATILITY_ROWS,
    trailing_frame,
    trend_label,
)
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.series import Series

DECIMAL_PLACES = 4
PRECEDING_ROWS = LONG_AVERAGE_ROWS - 1


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite close and replace NaN with null in the other price columns."""
    cleaned_prices = {name: nan_to_null(name) for name in ("open", "high", "low")}
    return bars.filter(is_finite("close")).withColumns(cleaned_prices)


def daily_series(bars: DataFrame, sequence: str = "bar_id") -> Series:
    """Build a per-ticker series ordered by date, breaking ties by the load order in ``sequence``."""
    return Series.of(bars, "ticker", ["date", sequence])


def with_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add moving averages, daily return, volatility and trend label to valid bars."""
    unrounded = (
        bars.withColumns(
            {
                "_previous": lag("close").over(window),
                "ma_7": avg("close").over(trailing_frame(window, SHORT_AVERAGE_ROWS)),
                "ma_30": avg("close").over(trailing_frame(window, LONG_AVERAGE_ROWS)),
            }
        )
        .withColumn("daily_return_pct", percent_change(col("_previous"), col("close")))
        .withColumn(
            "volatility_7d",
            stddev_samp("daily_return_pct").over(
                trailing_frame(window, VOLATILITY_ROWS)
            ),
        )
    )
    rounded = unrounded.drop("_previous").withColumns(_rounded_indicators())
    return rounded.withColumn("trend_label", _trend())


def enrich(bars: DataFrame, sequence: str = "bar_id") -> DataFrame:
    """Return all valid bars with indicators. Indicators the caller does not select are pruned."""
    return daily_series(bars, sequence).rolling(
        filter_valid_bars(bars), with_indicators, PRECEDING_ROWS
    )


def get_latest_bars(bars: DataFrame, n: int, rank_col: str | None = None) -> DataFrame:
    """Return the latest ``n`` bars for each ticker."""
    return top_n_per_group(
        bars, ["ticker"], [desc("date"), desc("bar_id")], n, rank_col
    )


def enrich_latest(bars: DataFrame, n: int) -> DataFrame:
    """Return each ticker's latest ``n`` valid bars with indicators and a recency rank, ``place``.

    Bars older than the required lookback are dropped before the shuffle.
    """
    recent_bars = get_latest_bars(filter_valid_bars(bars), n + PRECEDING_ROWS, "place")
    window = Window.partitionBy("ticker").orderBy("date", "bar_id")
    return with_indicators(recent_bars, window).filter(col("place") <= n)


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from ``before`` to ``after``; null if ``before`` is null or 0."""
    return try_divide((after - before) * 100, before)


def deduplicate_closes(bars: DataFrame) -> DataFrame:
    """Keep the first-loaded finite ``close`` for each ``ticker`` and ``date``."""
    grouped = bars.filter(is_finite("close")).groupBy("ticker", "date")
    return grouped.agg(min_by("close", "bar_id").alias("close"))


def clean_returns(bars: DataFrame) -> DataFrame:
    """Compute unrounded fractional returns between each ticker's consecutive positive closes.

    Output columns are ``ticker``, ``date``, ``previous_date`` and ``change``. Closes are
    deduplicated first, so window partition size is bounded by the number of dates, not bars.
    """
    window = Window.partitionBy("ticker").orderBy("date")
    return (
        deduplicate_closes(bars.filter("close > 0"))
        .select(
            "ticker",
            "date",
            lag("date").over(window).alias("previous_date"),
            (col("close") / lag("close").over(window) - 1).alias("change"),
        )
        .filter("change IS NOT NULL")
    )


@cache
def _rounded_indicators() -> dict[str, Column]:
    indicator_cols = ("ma_7", "ma_30", "daily_return_pct", "volatility_7d")
    return {name: round_half_away(col(name), DECIMAL_PLACES) for name in indicator_cols}


@cache
def _trend() -> Column:
    """Label the trend, deriving thresholds from integers so a close exactly on one is NEUTRAL."""
    close = col("close")
    scaled_average = rint(col("ma_7") * 10**DECIMAL_PLACES)

    def threshold(factor: Fraction) -> Column:
        return (
            scaled_average
            * factor.numerator
            / (factor.denominator * 10**DECIMAL_PLACES)
        )

    return trend_label(
        close > threshold(1 + TREND_BAND), close < threshold(1 - TREND_BAND)
    )
