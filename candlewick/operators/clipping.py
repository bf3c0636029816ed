"""Robust volatility estimation using sigma clipping to remove bad prints."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)


def clipped_volatility(returns: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each ticker's volatility after iteratively sigma-clipping its returns.

    A ticker has at most one return per date, so its returns fit in one sorted array, where the
    retained values form a contiguous slice. All iterations use that array, so the table is scanned
    once. Every iteration but the last drops a return, so one iteration per return guarantees
    convergence. Iterations after convergence are no-ops.
    """
    return_arrays = returns.groupBy("ticker").agg(
        sort_array(collect_list("change")).alias("changes")
    )
    num_returns = F.size("changes")

    def retained_values(state: Column) -> Column:
        return F.slice("changes", state["start"], state["size"])

    def clip(state: Column, values: Column, mean: Column, stddev: Column) -> Column:
        num_below = F.size(
            F.filter(values, lambda value: mean - value > stddev * num_stddevs)
        )
        num_above = F.size(
            F.filter(values, lambda value: value - mean > stddev * num_stddevs)
        )
        size = state["size"]
        return _clipping_state(
            state["start"] + num_below,
            size - num_below - num_above,
            size,
            state["passes"] + 1,
        )

    def step(state: Column, _: Column) -> Column:
        next_state = _with_moments(
            retained_values(state), lambda *moments: clip(state, *moments)
        )
        return when(state["size"] == state["size_before"], state).otherwise(next_state)

    def volatility(values: Column) -> Column:
        return _with_moments(values, lambda _values, _mean, stddev: stddev)

    # Start the pass count at -1 to exclude the final pass, which removes nothing.
    initial_state = _clipping_state(lit(1), num_returns, lit(-1), lit(-1))
    final_state = col("final")
    return (
        return_arrays.filter(num_returns >= 2)
        .withColumn("final", aggregate("changes", initial_state, step))
        .select(
            "ticker",
            final_state["passes"].alias("rounds"),
            final_state["size"].cast("bigint").alias("kept"),
            (num_returns - final_state["size"]).cast("bigint").alias("discarded"),
            volatility(retained_values(final_state)).alias("volatility"),
            volatility(col("changes")).alias("raw_volatility"),
        )
    )


def _clipping_state(
    start: Column, size: Column, previous_size: Column, passes: Column
) -> Column:
    return struct(
        start.alias("start"),
        size.alias("size"),
        previous_size.alias("size_before"),
        passes.alias("passes"),
    )


def _with_moments(
    values: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return ``func(values, mean, sample_stddev)``, evaluating each argument only once."""

    def array_mean(items: Column) -> Column:
        # Sum offsets from the first value so that the mean of a constant array is exact.
        offset_sum = aggregate(items, lit(0.0), lambda acc, x: acc + (x - items[0]))
        return items[0] + offset_sum / F.size(items)

    def array_stddev(items: Column, mean: Column) -> Column:
        sum_of_squares = aggregate(
            items, lit(0.0), lambda acc, x: acc + (x - mean) ** 2
        )
        return sqrt(try_divide(sum_of_squares, F.size(items) - 1))

    return _let(
        values,
        lambda items: _let(
            array_mean(items),
            lambda mean: _let(
                array_stddev(items, mean), lambda stddev: func(items, mean, stddev)
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark does not re-evaluate it at every reference."""
    return transform(array(value), body)[0]
