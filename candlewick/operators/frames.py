"""Window frames and trend labels shared by the daily and stored indicators."""

from fractions import Fraction

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, try_divide, when, zeroifnull

# Frames count rows, not days. They include the current row and are shorter at the start of a series.
SHORT_AVERAGE_ROWS = 7
LONG_AVERAGE_ROWS = 30
VOLATILITY_ROWS = 7

# A close within this fraction of its short moving average is NEUTRAL.
TREND_BAND = Fraction("0.005")
TREND_LABELS = ("UP", "DOWN", "NEUTRAL")


def trailing_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame over the last ``num_rows`` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rolling_integer_mean(column: str, window: WindowSpec, num_rows: int) -> Column:
    """Compute the mean of the non-null longs in the last ``num_rows`` rows, in O(1) per row.

    Spark re-aggregates a sliding frame for every row. For integers, subtracting two cumulative sums
    is equally exact. High and low bits are summed separately to avoid overflow.
    """
    through_current_row = cumulative_frame(window)
    before_frame = window.rowsBetween(Window.unboundedPreceding, -num_rows)

    def rolling_total(agg_sql: str) -> Column:
        total = expr(agg_sql)
        return total.over(through_current_row) - zeroifnull(total.over(before_frame))

    high_sum = rolling_total(f"sum({column} >> 20)")
    low_sum = rolling_total(f"sum({column} & {2**20 - 1})")
    return try_divide(high_sum * 2**20 + low_sum, rolling_total(f"count({column})"))


def trend_label(is_up: Column, is_down: Column) -> Column:
    """Return UP, DOWN or NEUTRAL, in that order of precedence. Null conditions count as false."""
    return when(is_up, "UP").when(is_down, "DOWN").otherwise("NEUTRAL")


def label_counts() -> list[Column]:
    """Return the count aggregates ``up_bars``, ``down_bars`` and ``neutral_bars``."""
    return [
        expr(f"count_if(trend_label = '{label}') AS {label.lower()}_bars")
        for label in TREND_LABELS
    ]
