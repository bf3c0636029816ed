"""Anomaly scoring for bars that pass validation but are likely to be wrong.

Each bar is described by a few features that are independent of price level. Per-ticker baselines
are estimated from stored bars using the median and interdecile range, which are robust to errors
in the history. A bar's anomaly score is the largest absolute robust z-score among its features.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    last,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from candlewick.functions.times import SECONDS_PER_DAY
from candlewick.operators.frames import preceding_frame
from candlewick.operators.lookup import lookup_join
from candlewick.operators.series import Series
from candlewick.schemas import BAR_KEY, OHLCV_COLUMNS
from candlewick.workspace import materialize

SUSPECT_THRESHOLD = 10.0
# Tickers with fewer stored bars fall back to the market-wide baseline.
MIN_HISTORY = 20
# Each close is compared with the nearest in value of this many preceding stored closes, so the bar
# after a bad print is not flagged as well.
RECENT_CLOSES = 3
# Minimum spread per feature, which avoids division by zero for tickers that never move.
MIN_SPREADS = {"jump": 0.005, "body": 0.005, "range": 0.005, "volume": 0.25}
# Score for bars with high < low or negative volume, which are invalid regardless of history.
IMPOSSIBLE_SCORE = 1000.0
# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563


def score_bars(
    landed: DataFrame, stored: DataFrame, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Return a ``score``, ``reason`` and ``is_suspect`` flag for each accepted landed bar."""
    features = materialize(_compute_features(landed, stored), "traits")
    history = features.filter("landed_id IS NULL")
    ticker_stats = history.groupBy("ticker").agg(
        count("*").alias("bars"), *_decile_aggregates()
    )
    market_stats = history.agg(*_decile_aggregates()).first()
    landed_with_stats = lookup_join(
        features.filter("landed_id IS NOT NULL"),
        ticker_stats.filter(col("bars") >= MIN_HISTORY),
        "ticker",
        spread_by="landed_id",
        how="left",
    )

    def score_feature(feature: str) -> Column:
        market_deciles = lit(market_stats[f"{feature}_deciles"]).cast("array<double>")
        deciles = coalesce(f"{feature}_deciles", market_deciles)
        spread = greatest(
            (deciles[2] - deciles[0]) / _DECILE_SPAN, lit(MIN_SPREADS[feature])
        )
        return _score_with_reason(
            F.abs(col(f"{feature}_trait") - deciles[1]) / spread, feature
        )

    impossible_score = _score_with_reason(
        when(col("is_impossible"), IMPOSSIBLE_SCORE), "impossible"
    )
    max_score = greatest(
        _score_with_reason(lit(0.0), "none"),
        impossible_score,
        *map(score_feature, MIN_SPREADS),
    )
    scored = landed_with_stats.withColumn("oddest", max_score)
    return scored.select(
        "landed_id", *BAR_KEY, "close", "volume", "oddest.*"
    ).withColumn("is_suspect", col("score") >= threshold)


def _compute_features(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute features for stored and landed bars, using only stored closes as reference prices."""
    columns = [*BAR_KEY, *OHLCV_COLUMNS]
    bars = stored.selectExpr(*columns, "true AS is_stored").unionByName(
        landed.selectExpr(*columns, "false AS is_stored", "landed_id"),
        allowMissingColumns=True,
    )
    series = Series.of(bars, "ticker", ["date_time", "is_stored", "landed_id"])
    is_reference = expr("(is_stored AND close > 0) IS TRUE")
    log_close_cols = [f"level_{lag}" for lag in range(RECENT_CLOSES + 1)]

    def with_recent_closes(df: DataFrame, window: WindowSpec) -> DataFrame:
        def last_reference_value(column: str) -> Column:
            return last(when(is_reference, col(column)), True).over(
                preceding_frame(window)
            )

        df = df.withColumns(
            {
                log_close_cols[0]: _log_price("close"),
                "anchored": last_reference_value("date_time"),
            }
        )
        for source_col, lagged_col in pairwise(log_close_cols):
            df = df.withColumn(lagged_col, last_reference_value(source_col))
        return df

    min_jump = least(
        *[expr(f"abs({log_close_cols[0]} - {name})") for name in log_close_cols[1:]]
    )
    elapsed_days = (
        unix_seconds("date_time") - unix_seconds("anchored")
    ) / SECONDS_PER_DAY
    return series.rolling(
        bars, with_recent_closes, RECENT_CLOSES, [is_reference]
    ).select(
        "landed_id",
        *BAR_KEY,
        "close",
        "volume",
        expr("high < low OR volume < 0").alias("is_impossible"),
        # Volatility scales with the square root of time.
        (min_jump / sqrt(greatest(elapsed_days, lit(1.0)))).alias("jump_trait"),
        (_log_price("close") - _log_price("open")).alias("body_trait"),
        (_log_price("high") - _log_price("low")).alias("range_trait"),
        log1p("volume").alias("volume_trait"),
    )


def _log_price(price_col: str) -> Column:
    """Return the log price, adding a sub-tick epsilon to keep it finite at 0."""
    return expr(f"ln({price_col} + 1e-6)")


def _decile_aggregates() -> list[Column]:
    return [
        expr(
            f"percentile_approx({feature}_trait, array(0.1, 0.5, 0.9), 200) AS {feature}_deciles"
        )
        for feature in MIN_SPREADS
    ]


def _score_with_reason(score: Column, reason: str) -> Column:
    return struct(score.alias("score"), lit(reason).alias("reason"))
