"""Batch report tables, built from valid or enriched daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, rint, when, zeroifnull

from candlewick.functions.numeric import divide_half_away, round_half_away
from candlewick.operators import daily
from candlewick.operators.lookup import lookup_join, filter_recent_rows
from candlewick.operators.ranking import top_n_overall, top_n_per_group

MILLION = 1_000_000
SPIKE_RATIO = 2.0


def summary_stats(bars: DataFrame) -> DataFrame:
    """Compute each ticker's day count, min, max and mean close, and mean volume in millions."""
    totals = bars.groupBy("ticker").agg(
        F.count("*").alias("total_days"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        avg("close").alias("avg_close"),
        *_volume_agg_exprs(),
    )
    close_cols = ("min_close", "max_close", "avg_close")
    return totals.select(
        "ticker",
        "total_days",
        *[round_half_away(col(name), 2).alias(name) for name in close_cols],
        _mean_in_millions(col("volume_sum"), col("volume_count")).alias("avg_volume_m"),
    ).orderBy("ticker")


def trend_share(enriched: DataFrame) -> DataFrame:
    """Count the days per ticker and trend label, with their percentage of the ticker's total."""
    day_counts = enriched.groupBy("ticker", "trend_label").agg(
        F.count("*").alias("days")
    )
    day_counts = day_counts.withColumn(
        "_all_days", F.sum("days").over(Window.partitionBy("ticker"))
    )
    per_mille = divide_half_away(col("days") * 1000, col("_all_days"))
    return day_counts.withColumn("pct_of_ticker", per_mille.cast("double") / 10).drop(
        "_all_days"
    )


def return_vs_volatility(enriched: DataFrame) -> DataFrame:
    """Compute each ticker's mean return, peak volatility and mean absolute return.

    Results are sorted by mean return, descending. The rounded returns are summed as decimals, so
    the means do not depend on row order. Returns that overflow the decimal type are aggregated
    separately as doubles and added to the result.
    """
    scale = 10**daily.DECIMAL_PLACES
    returns = enriched.filter("daily_return_pct IS NOT NULL").withColumn(
        "_move", rint(col("daily_return_pct") * scale).try_cast("decimal(27,0)")
    )
    overflow_return = expr("if(_move IS NULL, daily_return_pct, 0)")
    totals = returns.groupBy("ticker").agg(
        F.sum("_move").alias("_net"),
        F.sum(F.abs("_move")).alias("_gross"),
        avg(overflow_return).alias("_net_of_huge"),
        avg(F.abs(overflow_return)).alias("_gross_of_huge"),
        F.count("*").alias("_days"),
        F.max("volatility_7d").alias("max_volatility_7d"),
    )

    def compute_mean(sum_col: str) -> Column:
        scaled_mean = divide_half_away(zeroifnull(sum_col), col("_days"))
        return scaled_mean.cast("double") / scale + col(f"{sum_col}_of_huge")

    return totals.select(
        "ticker",
        compute_mean("_net").alias("avg_daily_return_pct"),
        "max_volatility_7d",
        compute_mean("_gross").alias("avg_abs_move"),
    ).orderBy(desc("avg_daily_return_pct"), "ticker")


def get_best_and_worst_days(
    enriched: DataFrame, n: int = 5, sequence: str = "bar_id"
) -> DataFrame:
    """Return the ``n`` highest and ``n`` lowest single-day returns across all tickers."""
    ranked = _rank_extreme_returns(enriched, [], ["ticker", "date", sequence], n)
    close = F.round("close", 2).alias("close")
    return ranked.select("side", "place", "ticker", "date", close, "return_pct")


def get_daily_top_movers(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` highest and ``n`` lowest returns for each date."""
    ranked = _rank_extreme_returns(enriched, ["date"], ["ticker", "bar_id"], n)
    return ranked.select("date", "side", "place", "ticker", "bar_id", "return_pct")


def get_recent_averages(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return each ticker's latest ``n`` closes with their moving averages."""
    return daily.enrich_latest(bars, n).select(
        "ticker", "place", "date", F.round("close", 2).alias("close"), "ma_7", "ma_30"
    )


def get_recent_returns(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return each ticker's latest ``n`` non-null returns with their volatility."""
    # A bar has a return only if the previous close is non-zero.
    valid_bars = daily.filter_valid_bars(bars)
    order_cols = ["date", "bar_id"]
    recent_bars = filter_recent_rows(
        valid_bars, "ticker", order_cols, col("close") != 0, n + 1, daily.PRECEDING_ROWS
    )
    enriched = daily.enrich(recent_bars)
    return daily.get_latest_bars(
        enriched.filter("daily_return_pct IS NOT NULL"), n, "place"
    ).select(
        "ticker",
        "place",
        "date",
        F.round("close", 2).alias("close"),
        col("daily_return_pct").alias("return_pct"),
        "volatility_7d",
    )


def compute_volume_totals(bars: DataFrame) -> DataFrame:
    """Compute each ticker's exact ``volume_sum`` and ``volume_count``, and its ``volume_mean``."""
    totals = bars.groupBy("ticker").agg(*_volume_agg_exprs())
    return totals.withColumn(
        "volume_mean", expr("try_divide(double(volume_sum), volume_count)")
    )


def ratio_to_mean_volume() -> Column:
    """Divide ``volume`` by the mean from :func:`compute_volume_totals`, exactly rounded to two places.

    Uses doubles, falling back to slower decimal arithmetic for values near a rounding tie.
    """
    hundredths = expr("try_divide(100D * volume, volume_mean)")
    rounded = rint(hundredths)
    is_unambiguous = F.abs(hundredths - rounded) < 0.5 - F.abs(hundredths) * 1e-14
    exact = divide_half_away(
        expr("CAST(volume AS DECIMAL(19,0)) * volume_count * 100"), col("volume_sum")
    )
    return when(is_unambiguous, rounded).otherwise(exact.cast("double")) / 100 + 0.0


def with_volume_ratio(bars: DataFrame, sequence: str = "bar_id") -> DataFrame:
    """Add ``avg_volume``, the ticker's mean over its whole history, and ``volume_ratio``."""
    avg_volume = divide_half_away(col("volume_sum"), col("volume_count")).cast("bigint")
    totals = compute_volume_totals(bars).withColumn("avg_volume", avg_volume)
    return lookup_join(bars, totals, "ticker", spread_by=sequence).select(
        *bars.columns, "avg_volume", ratio_to_mean_volume().alias("volume_ratio")
    )


def volume_spikes(
    bars: DataFrame,
    n: int = 10,
    threshold: float = SPIKE_RATIO,
    sequence: str = "bar_id",
) -> DataFrame:
    """Return the top ``n`` bars by rounded volume ratio above ``threshold``, across all tickers."""
    spikes = with_volume_ratio(bars, sequence).filter(col("volume_ratio") > threshold)
    return top_n_overall(
        spikes, [desc("volume_ratio"), "ticker", "date", sequence], n
    ).select(
        "place",
        "ticker",
        "date",
        "volume",
        _mean_in_millions(col("avg_volume"), lit(1)).alias("avg_volume_m"),
        "volume_ratio",
    )


def _rank_extreme_returns(
    enriched: DataFrame, group_cols: list[str], tiebreak_cols: list[str], n: int
) -> DataFrame:
    """Rank the ``n`` ``best`` and ``worst`` returns of each group in one pass over the bars."""
    exploded = enriched.filter("daily_return_pct IS NOT NULL").selectExpr(
        "*", "explode(array('best', 'worst')) AS side", "daily_return_pct AS return_pct"
    )
    sort_key = expr("if(side = 'best', -return_pct, return_pct)")
    return top_n_per_group(
        exploded, [*group_cols, "side"], [sort_key, *tiebreak_cols], n, "place"
    )


def _volume_agg_exprs() -> list[Column]:
    # Sum as decimal because a heavily traded ticker's total volume can overflow a long.
    return [
        expr("sum(CAST(volume AS DECIMAL(26,0))) AS volume_sum"),
        expr("count(volume) AS volume_count"),
    ]


def _mean_in_millions(total: Column, count: Column) -> Column:
    return divide_half_away(total, count * (MILLION // 100)).cast("double") / 100
