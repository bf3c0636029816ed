"""Fast summaries of large price and message datasets, using mergeable sketches and aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from candlewick.functions.times import utc_date
from candlewick.workspace import materialize

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(
    processed: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each ticker's tail and median returns within relative rank error ``rank_error``."""
    probabilities = list(RETURN_QUANTILES.values())
    by_ticker = processed.filter("daily_return IS NOT NULL").groupBy("ticker")
    by_ticker = by_ticker.agg(
        count("*").alias("return_count"),
        percentile_approx("daily_return", probabilities, round(1 / rank_error)).alias(
            "found"
        ),
    )
    quantile_exprs = [
        f"found[{index}] AS {name}" for index, name in enumerate(RETURN_QUANTILES)
    ]
    return by_ticker.selectExpr("ticker", "return_count", *quantile_exprs)


def estimate_replay_factor(landed_bars: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate messages per distinct bar, with daily and cumulative counts by UTC arrival date.

    Distinct bars are estimated with one HyperLogLog sketch of ``2 ** precision`` buckets per day
    (about 1% error by default). The cumulative estimate merges the sketches up to each day.
    """
    daily_stats = (
        landed_bars.filter("ticker IS NOT NULL AND date_time IS NOT NULL")
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("ticker", "date_time"), precision).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("day")
    return daily_stats.select(
        "day",
        "messages",
        F.sum("messages").over(cumulative_window).alias("messages_to_date"),
        hll_sketch_estimate("sketch").alias("bars"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "bars_to_date"
        ),
    ).withColumn("replay_factor", expr("messages_to_date / bars_to_date"))


def find_busiest_tickers(tickers: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the tickers with at least ``min_share`` of all rows, with their message counts.

    Each task shuffles only one partial count per ticker. That cost is negligible compared with
    parsing the messages, so a sketch would save nothing and the counts are exact.
    """
    counts = tickers.groupBy("ticker").agg(count("*").alias("messages"))
    counts = materialize(counts, "ticker-counts")
    total = counts.agg(F.sum("messages")).scalar()
    return counts.filter(col("messages") >= total * min_share)
