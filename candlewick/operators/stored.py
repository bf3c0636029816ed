"""Indicators for the live store, whose bars have decimal prices and a unique ticker and timestamp.

Bars with a null close are kept and count toward window frames; the close is forward-filled only
for returns. Returns and volatility are fractions. The trend uses the unrounded average.
Half-even rounding is applied last: averages to four decimal places, fractions to six.
"""

import datetime as dt
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    rint,
    size,
    stddev_samp,
    transform,
    try_divide,
)

from candlewick.functions.numeric import (
    divide_half_even,
    from_ticks,
    round_half_even,
    to_ticks,
)
from candlewick.functions.times import utc_midnight, within_dates
from candlewick.operators.frames import (
    LONG_AVERAGE_ROWS,
    SHORT_AVERAGE_ROWS,
    TREND_BAND,
    VOLATILITY_ROWS,
    preceding_frame,
    trailing_frame,
    trend_label,
    rolling_integer_mean,
)
from candlewick.operators.lookup import filter_recent_rows
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.series import Series
from candlewick.schemas import FRACTION

# A bar's indicators need at most the preceding 30 bars with a close and 30 without one.
# Counting them separately keeps the last non-null close in the lookback, however long the gap.
LOOKBACK_ROWS = LONG_AVERAGE_ROWS


def has_close() -> Column:
    return isnotnull("close")


def build_stored_series(bars: DataFrame) -> Series:
    """Build a series of bars keyed by ticker and ordered by time."""
    return Series.of(bars, "ticker", ["date_time"])


def with_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the return, both moving averages, the volatility and the trend label.

    Closes are converted to integer ticks so that sums and rounding ties in the means are exact.
    """
    short_window = trailing_frame(window, SHORT_AVERAGE_ROWS)
    windowed = (
        bars.withColumn("_ticks", to_ticks(col("close")))
        .withColumns(
            {
                "_previous": F.last("_ticks", ignorenulls=True).over(
                    preceding_frame(window)
                ),
                "_short_sum": F.sum("_ticks").over(short_window),
                "_short_count": F.count("_ticks").over(short_window),
                "_long_mean": rolling_integer_mean("_ticks", window, LONG_AVERAGE_ROWS),
            }
        )
        .withColumn("_move", expr("coalesce(_ticks - _previous, 0)"))
        .withColumn("_return", try_divide("_move", "_previous"))
        .withColumn(
            "_spread",
            stddev_samp("_return").over(trailing_frame(window, VOLATILITY_ROWS)),
        )
    )
    return windowed.select(*bars.columns, *_final_indicator_columns())


def enrich(bars: DataFrame, series: Series | None = None) -> DataFrame:
    """Add indicators to every bar. Indicators that the caller does not select are not computed."""
    return (series or build_stored_series(bars)).rolling(
        bars, with_indicators, LOOKBACK_ROWS, [has_close()]
    )


def enrich_date_range(
    bars: DataFrame, first: dt.date | None, last: dt.date | None
) -> DataFrame:
    """Return the bars in an inclusive UTC date range, with indicators over their full history.

    Bars before the range are shuffled only if they fall within the lookback.
    """
    in_range = within_dates(col("date_time"), first, last)
    range_bars = bars.filter(in_range)
    if first is None:
        return enrich(range_bars)
    lookback_bars = _get_trailing_bars(
        bars.filter(col("date_time") < utc_midnight(first)), LOOKBACK_ROWS
    )
    return enrich(
        range_bars.unionByName(lookback_bars), build_stored_series(range_bars)
    ).filter(in_range)


def enrich_latest(
    bars: DataFrame, count: int = 1, last: dt.date | None = None
) -> DataFrame:
    """Return each ticker's latest ``count`` bars on or before the date ``last``, with indicators.

    Bars older than the lookback are dropped before the shuffle.
    """
    recent = _get_trailing_bars(
        bars.filter(within_dates(col("date_time"), None, last)), count + LOOKBACK_ROWS
    )
    enriched = with_indicators(
        recent, Window.partitionBy("ticker").orderBy("date_time")
    )
    return top_n_per_group(enriched, ["ticker"], [desc("date_time")], count)


def enrich_last_known(bars: DataFrame) -> DataFrame:
    """Enrich enough of each ticker's latest bars to include every column's last non-null value.

    These are no older than the second most recent non-zero close, as a non-null return follows it.
    """
    has_nonzero_close = col("close") != 0
    return enrich(
        filter_recent_rows(
            bars,
            "ticker",
            ["date_time"],
            has_nonzero_close,
            2,
            LOOKBACK_ROWS,
            [has_close()],
        )
    )


def trend_label_from_closes(closes: Column) -> Column:
    """Compute a bar's trend from an array of the closes in its short window, current close first."""
    ticks = transform(array_compact(closes), lambda close: to_ticks(close))
    total = aggregate(ticks, lit(0).cast("long"), lambda acc, x: acc + x)
    return _classify_trend(to_ticks(get(closes, 0)), total, size(ticks))


def _classify_trend(ticks: Column, short_sum: Column, short_count: Column) -> Column:
    deviation = try_divide(ticks * short_count - short_sum, short_sum)
    return trend_label(deviation > float(TREND_BAND), deviation < -float(TREND_BAND))


@cache
def _final_indicator_columns() -> tuple[Column, ...]:
    scale = 10**FRACTION.scale
    scaled_return = divide_half_even(col("_move") * scale, col("_previous"))
    return (
        (scaled_return / scale).alias("daily_return"),
        from_ticks(rint(try_divide("_short_sum", "_short_count"))).alias("ma_7"),
        from_ticks(rint("_long_mean")).alias("ma_30"),
        round_half_even(col("_spread"), FRACTION.scale).alias("volatility"),
        _classify_trend(*map(col, ("_ticks", "_short_sum", "_short_count"))).alias(
            "trend_label"
        ),
    )


def _get_trailing_bars(bars: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(bars, ["ticker", has_close()], [desc("date_time")], count)
