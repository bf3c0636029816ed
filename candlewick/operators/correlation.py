"""Return correlations and co-movement groups for tickers that share a watchlist."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    unix_date,
)

from candlewick.operators.graph import connected_components
from candlewick.operators.lookup import lookup_join, lookup_join_salted
from candlewick.operators.market import MIN_RETURNS
from candlewick.planning import estimate_task_count
from candlewick.workspace import materialize

# Pickle by value so executors can run the Arrow helper without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_CORRELATION = 0.5
# Each watchlist's pair matrix is split into tiles of at most this many entries per side.
TILE_ENTRIES = 256


def compute_pairwise_correlations(
    watchlists: DataFrame, returns: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ticker pair's returns over their common ``days``.

    Returns one row per ``ticker_a < ticker_b`` pair that shares an ``entries`` array. These pairs
    are the required output, so they cannot be pruned. A ticker's returns are shuffled once to each
    of its tiles, and pairs are generated only within tiles. Tickers with too few returns are
    filtered out first.
    """
    collected_returns = collect_list(
        struct(unix_date("date").alias("day"), "change")
    ).alias("moves")
    return_arrays = (
        returns.groupBy("ticker")
        .agg(collected_returns)
        .where(F.size("moves") >= min_days)
    )
    return_arrays = materialize(
        return_arrays.select("ticker", "moves.day", "moves.change"), "return-arrays"
    )
    tiled_returns = lookup_join_salted(
        _assign_tiles(watchlists), return_arrays, "ticker", spread_by="tile"
    )
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    tiles = tiled_returns.repartition(estimate_task_count(returns), "tile").groupBy(
        "tile"
    )
    schema = "ticker_a STRING, ticker_b STRING, days BIGINT, correlation DOUBLE"
    pairs = tiles.applyInArrow(lambda tile: _correlate_tile(tile, min_days), schema)
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.max("days").alias("days"), F.max("correlation").alias("correlation")
    )


def find_comovement_groups(
    tickers: DataFrame,
    correlations: DataFrame,
    min_correlation: float = LINK_CORRELATION,
) -> DataFrame:
    """Assign each distinct ticker to its connected component in the graph of strong correlations."""
    edges = correlations.where(col("correlation") >= min_correlation).select(
        "ticker_a", "ticker_b"
    )
    components = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = components.groupBy("group_ticker").agg(
        expr("count(*) + 1 AS group_size")
    )
    members = tickers.join(components, "ticker", "left")
    members = members.withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    return lookup_join(
        members, group_sizes, "group_ticker", spread_by="ticker", how="left"
    ).selectExpr("ticker", "group_ticker", "coalesce(group_size, 1) AS group_size")


def _assign_tiles(watchlists: DataFrame) -> DataFrame:
    """Return one row per distinct ``tile`` and ticker, flagging which sides the ticker is on."""
    size = TILE_ENTRIES
    return (
        watchlists.where("size(entries) > 1")
        .select(sort_array("entries").alias("entries"))
        .selectExpr("entries", f"explode(sequence(1, size(entries), {size})) AS i")
        .selectExpr("entries", "i", f"explode(sequence(i, size(entries), {size})) AS j")
        .selectExpr(
            f"slice(entries, i, {size}) AS lows", f"slice(entries, j, {size}) AS highs"
        )
        .distinct()
        .selectExpr("*", "unhex(md5(to_json(array(lows, highs)))) AS tile")
        .selectExpr("*", "explode(array_union(lows, highs)) AS ticker")
        .selectExpr(
            "tile",
            "ticker",
            "ticker <= element_at(lows, -1) AS low",
            "ticker >= highs[0] AS high",
        )
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    [batch] = tile.sort_by("ticker").combine_chunks().to_batches()
    days, col_indices = np.unique(batch["day"].flatten(), return_inverse=True)
    row_indices = np.repeat(np.arange(len(batch)), batch["day"].value_lengths())
    returns = np.zeros((len(batch), len(days)))
    has_return = np.zeros((len(batch), len(days)), bool)
    returns[row_indices, col_indices], has_return[row_indices, col_indices] = (
        batch["change"].flatten(),
        True,
    )
    common_days = (has_return @ has_return.T.astype(float)).astype(np.int64)
    pair_mask = np.triu(np.outer(batch["low"], batch["high"]), 1) & (
        common_days >= min_days
    )

    def demean(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Subtract the masked mean, shifting by the first value so constant series are exactly 0."""
        first = np.take_along_axis(values, mask.argmax(axis=1, keepdims=True), axis=1)
        shifted = np.where(mask, values - first, 0)
        return (shifted - shifted.mean(axis=1, where=mask, keepdims=True)) * mask

    correlations = np.full(pair_mask.shape, np.nan)
    for i, row_mask in enumerate(pair_mask):
        overlap_mask = has_return[i] & has_return[row_mask]
        x = demean(returns[[i]], overlap_mask)
        y = demean(returns[row_mask], overlap_mask)
        with np.errstate(all="ignore"):
            norm_products = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
            correlations[i, row_mask] = (x * y).sum(axis=1) / norm_products
    a_indices, b_indices = np.nonzero(pair_mask)
    return pa.table(
        {
            "ticker_a": batch["ticker"].take(a_indices),
            "ticker_b": batch["ticker"].take(b_indices),
            "days": common_days[pair_mask],
            "correlation": pa.array(
                correlations[pair_mask].clip(-1, 1), from_pandas=True
            ),
        }
    )
