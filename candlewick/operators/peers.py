"""Approximate nearest-neighbour search for each ticker's closest peer, without a cross join.

Random-hyperplane locality-sensitive hashing (LSH) gives each return vector a bit signature, and
similar vectors tend to share a prefix (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Sorting by signature places them close together, so each is compared only with
its neighbours, over several independent sort orders. There are no hash buckets to become skewed: a
cluster of near-duplicates forms one contiguous range that can be split across any number of tasks
and still produce matches.

Only tickers and compact bit sketches are carried through the sort. Full vectors are joined at the
end, for the few candidates whose sketches agree best.
"""

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, desc, expr, lit, struct

from candlewick.functions.times import within_lookback
from candlewick.operators.lookup import lookup_join_salted
from candlewick.operators.market import MIN_RETURNS
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.vendor import REPORT_LOOKBACK_DAYS
from candlewick.tuning import SHUFFLE_PARTITIONS
from candlewick.workspace import materialize

# Pickle by value so that executors can run the Arrow helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns are clamped to this magnitude so that one bad price cannot dominate a similarity.
RETURN_LIMIT = 0.1
SIGNATURE_BITS = 62
MIN_SORT_ORDERS = 2
SKETCH_BITS = 1024
# Candidates kept per ticker from each sliding window, and in total.
NEARBY_CANDIDATES = 3
CANDIDATES = 6


def find_nearest_peers(
    returns: DataFrame,
    as_of: dt.date,
    lookback_days: int = REPORT_LOOKBACK_DAYS,
    target_similarity: float = 0.7,
    recall: float = 0.97,
    neighbours: int = 1024,
) -> DataFrame:
    """Return the best ``peer`` found per ticker and their returns' exact cosine ``similarity``.

    Uses enough sort orders to find a peer at ``target_similarity`` with a probability of about
    ``recall``; recall is higher for closer peers. A larger ``neighbours`` means fewer sort orders
    but more comparisons in each.
    """
    vectors = materialize(
        _build_unit_vectors(returns, as_of, lookback_days), "return-vectors"
    )
    num_tickers = vectors.count()
    num_orders = _estimate_num_sort_orders(
        num_tickers, neighbours, target_similarity, recall
    )
    # Neighbours are not compared across partition boundaries, so partitions must not be too small.
    num_partitions = min(
        SHUFFLE_PARTITIONS.of(vectors), num_tickers * num_orders // (8 * neighbours) + 1
    )
    signatures = vectors.mapInArrow(
        lambda batches: _compute_signatures(batches, lookback_days, num_orders),
        "ticker STRING, sketch BINARY, signatures ARRAY<BIGINT>",
    )
    signatures = materialize(signatures, "signatures")
    exploded = signatures.selectExpr(
        "ticker", "sketch", "posexplode(signatures) AS (n, bits)"
    )
    order_cols = ("n", "bits", "ticker")
    sorted_sketches = exploded.repartitionByRange(
        num_partitions, *order_cols
    ).sortWithinPartitions(*order_cols)
    candidates = sorted_sketches.mapInArrow(
        lambda batches: _find_candidate_neighbours(batches, neighbours),
        "ticker STRING, peer STRING, agreement FLOAT",
    )
    candidates = top_n_per_group(
        candidates.distinct(), ["ticker"], [desc("agreement"), "peer"], CANDIDATES
    )
    peer_vectors = vectors.toDF("peer", "peer_days", "peer_weights")
    pairs = lookup_join_salted(
        materialize(candidates, "candidates"), peer_vectors, "peer", spread_by="ticker"
    )
    cosine_expr = """aggregate(
        map_values(map_zip_with(map_from_arrays(days, weights),
            map_from_arrays(peer_days, peer_weights), (day, x, y) -> coalesce(x * y, 0D))),
        0D, (total, product) -> total + product, total -> least(greatest(total, -1D), 1D))"""
    scored = vectors.join(pairs, "ticker", "left").withColumn(
        "similarity", expr(cosine_expr)
    )
    best_peers = scored.groupBy("ticker").agg(
        F.max(struct("similarity", "peer")).alias("best")
    )
    return best_peers.select("ticker", "best.peer", "best.similarity")


def _build_unit_vectors(
    returns: DataFrame, as_of: dt.date, lookback_days: int
) -> DataFrame:
    """Build a sparse, L2-normalized vector of clamped returns per ticker, dropping zero vectors."""
    recent_returns = returns.filter(
        within_lookback(col("date"), as_of, lookback_days)
    ).select(
        "ticker",
        (datediff(lit(as_of), "date") - 1).alias("day"),
        expr(f"greatest(least(change, {RETURN_LIMIT}D), -{RETURN_LIMIT}D) AS change"),
    )
    return (
        recent_returns.groupBy("ticker")
        .agg(
            collect_list(struct("day", "change")).alias("moves"),
            expr("sqrt(sum(change * change)) AS length"),
        )
        .filter(f"size(moves) >= {MIN_RETURNS} AND length > 0")
        .withColumn("weights", expr("transform(moves, move -> move.change / length)"))
        .selectExpr("ticker", "moves.day AS days", "weights")
    )


def _estimate_num_sort_orders(
    num_tickers: int, neighbours: int, similarity: float, recall: float
) -> int:
    """Estimate the number of sort orders needed to reach ``recall`` at the given ``similarity``.

    Two vectors are compared if their common signature prefix narrows a sort order to
    ``neighbours`` rows.
    """
    prefix_bits = math.log2(max(num_tickers / neighbours, 1)) + 1
    collision_prob = (1 - math.acos(similarity) / math.pi) ** prefix_bits
    return max(math.ceil(math.log(1 - recall, 1 - collision_prob)), MIN_SORT_ORDERS)


def _to_dense_matrix(batch: pa.RecordBatch, num_days: int) -> np.ndarray:
    matrix = np.zeros((batch.num_rows, num_days))
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["days"].value_lengths().to_numpy()
    )
    matrix[row_indices, batch["days"].flatten().to_numpy()] = (
        batch["weights"].flatten().to_numpy()
    )
    return matrix


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], num_days: int, num_orders: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ticker's sketch and one signature per sort order.

    The fixed seed ensures that all tasks use the same hyperplanes.
    """
    rng = np.random.default_rng(0)
    planes = rng.standard_normal((num_orders, num_days, SIGNATURE_BITS))
    sketch_planes = rng.standard_normal((num_days, SKETCH_BITS))
    bit_values = 1 << np.arange(SIGNATURE_BITS, dtype=np.int64)
    for batch in batches:
        matrix = _to_dense_matrix(batch, num_days)
        sketches = np.packbits(matrix @ sketch_planes > 0, axis=1)
        signatures = np.stack(
            [(matrix @ normals > 0) @ bit_values for normals in planes], axis=1
        )
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * num_orders
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "sketch": pa.array(map(bytes, sketches), pa.binary()),
                "signatures": pa.ListArray.from_arrays(offsets, signatures.ravel()),
            }
        )


def _find_candidate_neighbours(
    batches: Iterator[pa.RecordBatch], neighbours: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sketch's closest matches within a sliding window over a sorted partition."""
    window_tickers = np.empty(0, dtype=object)
    signs = np.empty((0, SKETCH_BITS), np.float32)
    for batch in batches:
        for start in range(0, batch.num_rows, neighbours):
            chunk = batch.slice(start, neighbours)
            tickers = chunk["ticker"].to_numpy(zero_copy_only=False)
            bits = np.unpackbits(
                np.frombuffer(b"".join(chunk["sketch"].to_pylist()), np.uint8)
            )
            window_tickers = np.concatenate([window_tickers[-neighbours:], tickers])
            signs = np.vstack(
                [signs[-neighbours:], bits.reshape(len(chunk), -1) - np.float32(0.5)]
            )
            scores = signs @ signs.T
            # Mask self-matches by ticker, which can appear twice if the window spans two sort orders.
            ticker_ids = np.unique(window_tickers, return_inverse=True)[1]
            scores[ticker_ids[:, None] == ticker_ids] = -np.inf
            for _ in range(NEARBY_CANDIDATES):
                query_indices = np.flatnonzero(scores.max(axis=1) > -np.inf)
                peer_indices = scores.argmax(axis=1)[query_indices]
                yield pa.record_batch(
                    {
                        "ticker": pa.array(window_tickers[query_indices], pa.string()),
                        "peer": pa.array(window_tickers[peer_indices], pa.string()),
                        "agreement": scores[query_indices, peer_indices],
                    }
                )
                scores[query_indices, peer_indices] = -np.inf
