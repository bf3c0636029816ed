"""Compact, locale-independent display formatting. Decimals are rounded half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, lit, when

# Dashboard formatting: the missing-value placeholder, trend badges and large-number abbreviations
# (unit, suffix, decimal places).
MISSING = "–"
TREND_BADGES = {"UP": "🟢 UP", "DOWN": "🔴 DOWN", "NEUTRAL": "🟡 NEUTRAL"}
MAGNITUDES = ((1_000_000_000, "B", 2), (1_000_000, "M", 2), (1_000, "K", 1))


def compact_number(number: Column) -> Column:
    """Format the integer part of ``number``, e.g. ``999``, ``1.5K``, ``2.50M`` or ``-3.00B``."""
    integer = number.try_cast("bigint").cast("decimal(20,0)")
    abbreviated = [
        when(
            F.abs(integer) >= unit,
            concat(_format_fixed_point(integer / unit, places), lit(suffix)),
        )
        for unit, suffix, places in MAGNITUDES
    ]
    return coalesce(*abbreviated, integer.cast("string"), lit(MISSING))


def money_text(amount: Column) -> Column:
    """Format ``amount`` as currency, e.g. ``$1234.50``."""
    return coalesce(concat(lit("$"), _format_fixed_point(amount, 2)), lit(MISSING))


def percent_text(fraction: Column) -> Column:
    """Format ``fraction`` like ``+1.25%``. Negative values that round to zero keep their sign."""
    sign = when(fraction < 0, "-").otherwise("+")
    percent = F.abs(fraction).try_cast("decimal(32,12)") * 100
    return coalesce(
        concat(sign, _format_fixed_point(percent, 2), lit("%")), lit(MISSING)
    )


def trend_badge(label: Column) -> Column:
    """Prefix a trend label with its coloured dot."""
    badges = [when(label == name, badge) for name, badge in TREND_BADGES.items()]
    return coalesce(*badges, lit(MISSING))


def _format_fixed_point(number: Column, places: int) -> Column:
    return bround(number.try_cast("decimal(36,12)"), places).cast("string")
