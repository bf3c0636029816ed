"""Exact order statistics of groups too large to hold in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from candlewick.operators.lookup import salted_join
from candlewick.operators.series import Series


def compute_daily_median(
    df: DataFrame, value_col: str, accuracy: int = 2_000
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` for each ``date``, ignoring nulls.

    Spark's built-in ``median`` collects a group's values in one task. Instead, a quantile sketch
    first finds lower and upper bounds on each date's median. A second pass counts the values
    outside the bounds and sorts only the few inside. The bounds have one row per date, so they are
    small enough to broadcast.
    """
    values = df.filter(isnotnull(value_col)).select(
        "date", col(value_col).alias("value")
    )
    # A sketch of the negated values gives the upper bound, so both middle values are within bounds.
    bound_template = f"percentile_approx({{}}, {0.5 - 2 / accuracy}D, {accuracy:d})"
    bounds = values.groupBy("date").agg(
        expr(f"{bound_template.format('value')} AS low"),
        expr(f"-{bound_template.format('-value')} AS high"),
    )
    clamped = expr("least(greatest(value, low), high) AS value")
    value_counts = (
        values.join(broadcast(bounds), "date").groupBy("date", clamped).count()
    )
    date_window = Window.partitionBy("date")
    cumulative_counts = value_counts.withColumns(
        {
            "through": F.sum("count").over(date_window.orderBy("value")),
            "total": F.sum("count").over(date_window),
        }
    )
    middle_values = cumulative_counts.filter(
        "2 * through >= total AND 2 * (through - count) <= total"
    )
    return middle_values.groupBy("date").agg(avg("value").alias("median"))


def with_percent_ranks(
    df: DataFrame, key_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_share``, the fraction of rows with a smaller value, for each measure.

    ``key_col`` must uniquely identify each row.
    """
    row_count = df.count()
    unpivoted = df.unpivot(key_col, list(measure_cols), "measure", "value")
    series = Series.of(unpivoted, "measure", ["value"])
    value_counts = unpivoted.groupBy("measure", "value").count()
    join_key = struct("measure", "value").alias("cell")
    percent_ranks = series.running_sum(value_counts, "through", col("count")).select(
        join_key, try_divide(expr("through - count"), lit(row_count)).alias("share")
    )
    key_counts = value_counts.select(join_key, "count")
    ranked = salted_join(
        unpivoted.select(key_col, "measure", join_key),
        percent_ranks,
        "cell",
        key_col,
        sizes=key_counts,
    )
    pivot_exprs = [
        expr(f"max(if(measure = '{m}', share, NULL)) AS {m}_share")
        for m in measure_cols
    ]
    return df.join(ranked.groupBy(key_col).agg(*pivot_exprs), key_col)
