"""Approximate nearest neighbours by inner product, over sharded multi-probe hash tables.

Vectors are dealt to shards by id, so no bucket can grow hot however many vectors are alike. Each
shard indexes all its rows in its own tables. Blocks of queries visit every shard, merge the
candidates of all tables, score them exactly, and return the best; those are merged over the shards.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    desc,
    explode,
    hypot,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from candlewick.llm.arrays import flatten_to_numpy
from candlewick.llm.multiprobe import HashFamily, HashTables, tune_hash_family
from candlewick.operators.ranking import top_n_per_group
from candlewick.workspace import materialize

_QUERIES_PER_PROBE_BATCH = 256


def find_approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    tuning_queries: int = 200,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Each query's ``count`` nearest vectors found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, and ties go to the smaller id. A query never finds its own id. It gets ``count``
    rows, or all vectors if there are fewer.

    Slot width and number of probes are tuned until the share ``recall`` of the true neighbours of a
    sample is found. The sample is at most ``tuning_queries`` queries, against all vectors.

    A row takes no part if its id is null, or its vector is null or zero, holds a null or non-finite
    number, or has not the commonest length. Of the other rows with one id, the least vector stands
    for all. Other columns are ignored. ``block_bytes`` is the size of a shard and of a query block.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    search = _ShardedSearch(vectors, count, block_bytes)
    queries = search.fitting(_prepare_vectors(queries))
    sample = materialize(
        queries.orderBy(xxhash64("vec_id")).limit(tuning_queries), "sample"
    )
    truth = search.run(sample, family=None).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = (
        search.vectors.join(broadcast(truth), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    if not len(pairs):
        return search.run(queries, family=None)
    asked, found = (
        flatten_to_numpy(column).reshape(len(pairs), -1) for column in pairs.columns
    )
    return search.run(queries, tune_hash_family(asked, found, search.max_norm, recall))


def find_exact_neighbours(
    queries: DataFrame, vectors: DataFrame, count: int = 20, block_bytes: int = 4 << 20
) -> DataFrame:
    """What :func:`nearest` approximates, by brute force, to measure its recall against."""
    search = _ShardedSearch(vectors, count, block_bytes)
    return search.run(search.fitting(_prepare_vectors(queries)), family=None)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS x"
    )
    # NaN is greater than any number, and so fails the first test as infinity does.
    finite = "array_max(x) < double('inf') AND array_min(x) > double('-inf')"
    whole = "array_size(array_compact(x)) = array_size(x)"
    nonzero = "(array_max(x) > 0 OR array_min(x) < 0)"
    valid = typed.filter(f"vec_id IS NOT NULL AND {finite} AND {whole} AND {nonzero}")
    return materialize(
        valid.groupBy("vec_id").agg(F.min("x").alias("embedding")), "vectors"
    )


class _ShardedSearch:
    """The usable vectors of a table, and what has to be known of them to search them in shards."""

    def __init__(self, vectors: DataFrame, count: int, block_bytes: int):
        usable = _prepare_vectors(vectors)
        lengths = usable.groupBy(array_size("embedding").alias("dimensions")).agg(
            F.count("*").alias("rows"), F.max(aggregate("embedding", lit(0.0), hypot))
        )
        commonest = lengths.orderBy(desc("rows"), "dimensions").first()
        self._dimensions, rows, self.max_norm = commonest or (1, 0, 1.0)
        self._count = count
        self._block_rows = max(block_bytes // (8 * self._dimensions), 8 * count + 64)
        self._shards = max(math.ceil(rows / self._block_rows), 1)
        self.vectors = self.fitting(usable)

    def fitting(self, rows: DataFrame) -> DataFrame:
        return rows.filter(array_size("embedding") == self._dimensions)

    def run(self, queries: DataFrame, family: HashFamily | None) -> DataFrame:
        """Search with the tables of ``family``, or without one score every vector."""
        cores = queries.sparkSession.sparkContext.defaultParallelism
        count = self._count
        blocks = math.ceil(
            max(queries.count() / self._block_rows, cores / self._shards)
        )

        def tiled(
            rows: DataFrame, own: str, parts: int, other: str, copies: int
        ) -> DataFrame:
            part = pmod(F.hash("vec_id"), parts).alias(own)
            copy = explode(sequence(lit(0), lit(copies - 1))).alias(other)
            return rows.select(part, copy, "*").groupBy("shard", "block")

        asking = tiled(queries, "block", blocks, "shard", self._shards)
        tiles = asking.cogroup(
            tiled(self.vectors, "shard", self._shards, "block", blocks)
        )
        found = tiles.applyInArrow(
            lambda block, shard: _search_tile(block, shard, family, count),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
        best = top_n_per_group(
            found, ["query_id"], [desc("score"), "vec_id"], count, "rank"
        )
        return best.select("query_id", "rank", "vec_id", "score")


def _search_tile(
    block: pa.Table, shard: pa.Table, family: HashFamily | None, count: int
) -> pa.Table:
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(block) and len(shard):
        queries, vectors = (
            flatten_to_numpy(own["embedding"]).reshape(len(own), -1)
            for own in (block, shard)
        )
        ids = flatten_to_numpy(shard["vec_id"])
        probed = _probe_candidates(family, queries, vectors) if family else repeat(True)
        # Where the probes find too few, the first shard is scanned to fill the result.
        fewest = count if shard["shard"][0].as_py() == 0 else 0
        for query_id, query, candidate in zip(
            flatten_to_numpy(block["vec_id"]), queries, probed
        ):
            rows = np.flatnonzero(candidate & (ids != query_id))
            if len(rows) < fewest:
                rows = np.flatnonzero(ids != query_id)
            # Unlike a matrix product, this rounds alike in every row, so equal vectors tie.
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            best = _top_k_indices(scores, ids[rows], count)
            found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return pa.table(
        list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
    )


def _probe_candidates(
    family: HashFamily, queries: np.ndarray, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    tables = HashTables(family, vectors)
    for first in range(0, len(queries), _QUERIES_PER_PROBE_BATCH):
        some = queries[first : first + _QUERIES_PER_PROBE_BATCH]
        yield from map(tables.candidates, family.probe_keys(some))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    contenders = np.flatnonzero(scores >= least)
    return contenders[np.lexsort((ids[contenders], -scores[contenders]))[:count]]
