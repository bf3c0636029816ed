"""Numeric cleaning and rounding expressions.

Price averages often fall exactly on a rounding tie, where floating-point error would decide the
result. These functions round as if the value had been computed with exact arithmetic.
"""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, nullif, rint, signum, when

from candlewick.schemas import PRICE

# Stored prices are integer multiples of the 0.0001 tick size.
TICKS_PER_UNIT = 10**PRICE.scale

# Relative tolerance within which a computed double is treated as a rounding tie.
_TIE_TOLERANCE = 2.0**-49
# Above this scaled magnitude, the tolerance would misclassify non-ties as ties.
_MAX_SCALED = 1e10


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is non-finite or overflows a long."""
    return when(value < 2.0**63, value.try_cast("bigint"))


def round_half_away(value: Column, places: int) -> Column:
    """Round a double with ties away from zero.

    Scaling the value up by the tolerance shifts ties away from zero, so ``rint`` can be used. It
    is several times faster than ``round``, which converts every value to a decimal string.
    """
    scale = 10.0**places
    rounded = rint(value * (scale * (1 + _TIE_TOLERANCE))) / scale + 0.0
    return when(F.abs(value) < _MAX_SCALED / scale, rounded).otherwise(
        F.round(value, places)
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double with ties to even (banker's rounding)."""
    scale = 10.0**places
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    is_near_half = F.abs(scaled - nearest_half) <= F.abs(scaled) * _TIE_TOLERANCE
    return rint(when(is_near_half, nearest_half).otherwise(scaled)) / scale + 0.0


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two longs, rounding half to even. Return a long, or null if the denominator is 0."""
    divisor = nullif(denominator, lit(0))
    quotient = call_function("div", numerator, divisor)
    # Adding 1 for an odd quotient breaks exact ties toward even without affecting other values.
    rounds_away = F.abs(numerator % divisor) * 2 + F.abs(quotient % 2) > F.abs(divisor)
    sign = (signum(numerator) * signum(divisor)).cast("bigint")
    return when(rounds_away, quotient + sign).otherwise(quotient)


def divide_half_away(numerator: Column, denominator: Column) -> Column:
    """Divide two integers of up to 37 digits, rounding ties away from zero.

    Returns a decimal, or null if the denominator is 0. Decimal division is slow, so use this for
    aggregates and the rare rows where double precision is insufficient.
    """
    wide_type = "decimal(38,0)"
    dividend = numerator.cast(wide_type)
    divisor = nullif(denominator, lit(0)).cast(wide_type)
    biased = F.abs(dividend) * 2 + F.abs(divisor)
    modulus = F.abs(divisor) * 2
    magnitude = ((biased - biased % modulus) / modulus).cast(wide_type)
    return when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude)


def to_ticks(price: Column) -> Column:
    """Convert a stored price to ticks as a long, so that sums and differences are exact."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def from_ticks(ticks: Column) -> Column:
    """Convert an integer tick count to the stored price type."""
    return (ticks.cast("bigint") * lit(Decimal(1) / TICKS_PER_UNIT)).cast(
        PRICE.simpleString()
    )
