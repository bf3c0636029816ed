"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Link documents with identical shingle sets and keep one representative of each set.
2. Merge buckets that have the same first member, since near duplicates collide in most bands, and
   compare every member with it. This links large clusters with a few comparisons per document.
3. Prune members that have too many unique shingles to match any other document. This empties the
   large buckets of documents that only share boilerplate.
4. Exhaustively search buckets that still span several components, in tiles of bounded size. Pairs
   within a component are skipped, and a tile emits only edges that merge components.

Bucket sizes are not capped, and all-pairs comparisons are never materialized as rows. Candidates
are screened by sketch before their text is sent to a tile, and every edge is verified on the full
shingle sets.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from candlewick.llm.arrays import (
    as_lists,
    find_equal_runs,
    flatten_to_numpy,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_group,
)
from candlewick.llm.minhash import (
    SIGNATURE_SCHEMA,
    SKETCH_WORDS,
    SimilarityConfig,
    compute_shingle_sets,
    sign,
)
from candlewick.llm.texts import TextBatch, map_texts, row_key, row_as_struct
from candlewick.operators.graph import connected_components
from candlewick.operators.lookup import salted_join
from candlewick.workspace import materialize, materialize_and_release

# Fixed overhead of each member in a tile, added to its shingle count.
_MEMBER_LOAD = 256
_SLICE_BYTES = 1 << 20


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_load: int = 1 << 16,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    percent. The false negative rate is 1 in 100,000 at the threshold and far lower above it.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component and are kept. Rows that share an id count as one document with the edges of
    all their texts. Other columns are ignored. Each side of a tile holds about ``block_load``
    shingles.
    """
    similarity = SimilarityConfig.of(shingle_words, percent)
    signatures = _compute_signatures(docs, similarity)
    roots = _find_components(docs, signatures, similarity, block_load).toDF(
        "doc_id", "root"
    )
    with_roots = signatures.filter("doc_id IS NOT NULL").join(roots, "doc_id", "left")
    rows = with_roots.unionByName(
        signatures.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_load: int = 1 << 16,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_duplicate_groups` keeps, unchanged.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    as JSON.
    """
    similarity = SimilarityConfig.of(shingle_words, percent)
    signatures = _compute_signatures(docs, similarity)
    roots = _find_components(docs, signatures, similarity, block_load).toDF(
        "doc_id", "root"
    )
    duplicates = signatures.join(roots, "doc_id").select(
        "key", struct("doc_id").alias("id")
    )
    rows = docs.select(
        row_as_struct(), row_key().alias("key"), struct(_doc_id_as_long()).alias("id")
    )
    retained = rows.join(duplicates.hint("shuffle_hash"), ["key", "id"], "left_anti")
    window = Window.partitionBy("key", "id").orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        retained.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .select("row.*")
    )


def _doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature = map_texts(partial(sign, similarity=similarity), SIGNATURE_SCHEMA).alias(
        "signature"
    )
    signatures = docs.select(_doc_id_as_long(), row_key().alias("key"), signature)
    return materialize(signatures.select("doc_id", "key", "signature.*"), "signatures")


def _find_components(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_load: int,
) -> DataFrame:
    """Return the component ``root`` of each document (``node``) connected to a smaller id."""
    exact_edges, nodes = _collapse_exact_duplicates(signatures)
    members = _bucket_members(nodes)
    candidate_nodes = nodes.drop("bands").join(members, "node", "left_semi")
    texts = docs.select(row_key().alias("key"), _doc_id_as_long().alias("node"), "text")
    candidates = texts.join(candidate_nodes.hint("shuffle_hash"), ["key", "node"])
    candidates = candidates.dropDuplicates(["key", "node"]).drop("key")
    candidates = materialize_and_release(candidates, "candidates")

    star_tiles = _star_seats(members, candidates, similarity, block_load)
    roots = connected_components(
        exact_edges.union(_find_verified_edges(star_tiles, candidates, similarity))
    )
    unresolved = _find_candidate_members(
        members, roots, candidates, similarity, block_load
    )
    if unresolved.isEmpty():
        return roots
    extra_edges = _find_verified_edges(
        _tile_seats(unresolved, block_load), candidates, similarity
    )
    return connected_components(roots.union(extra_edges))


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse documents with identical shingle sets into the one with the smallest id.

    Return the edges from duplicates to their representatives, and the representatives' signatures.
    """
    valid = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    valid = valid.withColumnRenamed("doc_id", "node")
    duplicates = _members(valid.select("digest", "node", "key"), "digest").filter(
        "node != first"
    )
    duplicates = materialize(duplicates.select("node", "key", "first"), "copies")
    nodes = valid.drop("digest").join(duplicates, ["key", "node"], "left_anti")
    return duplicates.select("node", "first"), nodes.dropDuplicates(["key", "node"])


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``first`` of its buckets, with their maximum ``size``."""
    by_band = _members(nodes.select("node", explode("bands").alias("band")), "band")
    merged = by_band.groupBy("first", "node").agg(F.max("size").alias("size"))
    return materialize_and_release(merged, "members")


def _members(df: DataFrame, group_col: str) -> DataFrame:
    """Add each group's ``size`` and smallest node (``first``), dropping single-row groups."""
    groups = df.groupBy(group_col).agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    groups = materialize_and_release(groups.filter("size > 1"), "groups")
    return salted_join(
        df, groups, group_col, "node", sizes=groups.select(group_col, "size")
    )


def _star_seats(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_load: int,
) -> DataFrame:
    """Assign tiles that compare each bucket's first member with members with a similar sketch."""
    representatives = candidates.selectExpr(
        "node AS first", "sketch AS other", "n_shingles"
    )
    pairs = members.filter("node != first").join(
        candidates.select("node", "sketch"), "node"
    )
    sizes = members.filter("node = first").select("first", "size")
    pairs = salted_join(pairs, representatives, "first", spread_by="node", sizes=sizes)
    distance = " + ".join(
        f"bit_count(sketch[{i}] ^ other[{i}])" for i in range(SKETCH_WORDS)
    )
    similar = pairs.filter(expr(distance) <= similarity.max_sketch_distance)
    n_blocks = ceil(col("size") * (col("n_shingles") + _MEMBER_LOAD) / block_load)
    tile = xxhash64("first", n_blocks, pmod(xxhash64("node"), n_blocks)).alias("tile")
    assignments = similar.select(
        tile, expr("stack(2, first, true, node, false) AS (member, asks)")
    )
    return assignments.distinct().selectExpr(
        "tile", "member AS node", "member AS component", "asks", "NOT asks AS answers"
    )


def _find_candidate_members(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_load: int,
) -> DataFrame:
    """Return members that may match another component in their bucket, excluding its first."""
    unresolved = members.filter("size > 2 AND node != first")
    isolated = _find_isolated_nodes(
        candidates.join(unresolved.select("node").distinct(), "node"), similarity
    )
    bucketed = unresolved.join(isolated, "node", "left_anti").join(
        roots, "node", "left"
    )
    bucketed = bucketed.selectExpr(
        "first AS bucket", "node", "coalesce(root, node) AS component"
    )
    bucketed = materialize_and_release(
        bucketed.withColumn("load", lit(_MEMBER_LOAD)), "placed"
    )

    assignments = _tile_seats(bucketed, block_load)
    screen = partial(_screen_candidates, similarity=similarity)
    schema = "bucket BIGINT, node BIGINT, component BIGINT, n_shingles BIGINT"
    similar = _apply_per_tile(
        assignments, candidates.drop("text"), screen, schema
    ).distinct()
    with_load = similar.withColumn("load", col("n_shingles") + _MEMBER_LOAD).drop(
        "n_shingles"
    )
    return materialize_and_release(with_load, "suspects")


def _find_isolated_nodes(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share too few shingles with all other ``candidates`` combined to match."""

    def extract_shingles(texts: TextBatch) -> dict[str, pa.Array]:
        shingles, sizes = compute_shingle_sets(texts, similarity.shingle_words)
        return {"shingles": as_lists(shingles.view(np.int64), sizes)}

    sets = candidates.select(
        "node", map_texts(extract_shingles, "shingles ARRAY<BIGINT>").alias("set")
    )
    by_shingle = sets.select("node", explode("set.shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).filter("n = 1")
    # If a node has several texts, the smallest one could contain all of its shared shingles.
    unique_limit = F.sum("n_shingles") * 100 - F.min("n_shingles") * similarity.percent
    limits = candidates.groupBy("node").agg(unique_limit.alias("spare"))
    return (
        unique_shingles.groupBy("node")
        .count()
        .join(limits, "node")
        .filter("count * 100 > spare")
    )


def _tile_seats(placed: DataFrame, block_load: int) -> DataFrame:
    """Assign tiles that compare members outside a bucket's largest component with all the others.

    These outer members are hashed into the first blocks and the largest component into the rest.
    Each outer block forms one tile with itself and one with every later block.
    """
    component_stats = placed.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("outer"),
        ceil(F.max("load") / block_load).alias("inner"),
        F.sum("size").alias("size"),
    )
    buckets = materialize(buckets.filter("`outer` > 0"), "buckets")
    rows = salted_join(
        placed, buckets, "bucket", "node", sizes=buckets.select("bucket", "size")
    )
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    n_outer, n_inner = col("outer"), col("inner")
    block = when(in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assignments = rows.withColumn("own", block).withColumn(
        "other", explode(paired_blocks)
    )
    return assignments.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "bucket",
        "node",
        "component",
        "own <= other AS asks",
        "own >= other AS answers",
    )


def _find_verified_edges(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    verify = partial(_verify_candidates, similarity=similarity)
    return _apply_per_tile(seats, candidates, verify, "node BIGINT, root BIGINT")


def _apply_per_tile(
    seats: DataFrame,
    candidates: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join ``candidates`` to the tile assignments in ``seats`` and apply ``func`` to whole tiles.

    The join is salted because one candidate may belong to a very large number of tiles.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile", _SLICE_BYTES):
            yield from func(tiles).to_batches()

    joined = salted_join(seats, candidates, "node", spread_by="tile")
    return (
        joined.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_similar_members(
    seats: pa.Table, components: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield each probe row's tile, its index, and its likely matches in other components.

    Within a tile, probe rows (``asks``) are compared with target rows (``answers``). The caller may
    merge ``components`` in place while iterating to skip later comparisons.
    """
    is_probe, is_target, sizes = (
        flatten_to_numpy(seats[name]) for name in ("asks", "answers", "n_shingles")
    )
    sketches = (
        flatten_to_numpy(seats["sketch"]).view(np.uint64).reshape(-1, SKETCH_WORDS)
    )
    for start, count in zip(*find_equal_runs(flatten_to_numpy(seats["tile"]))):
        tile = slice(start, start + count)
        targets = start + np.flatnonzero(is_target[tile])
        for probe in start + np.flatnonzero(is_probe[tile]):
            matches = targets[targets > probe] if is_target[probe] else targets
            matches = matches[components[matches] != components[probe]]
            distances = np.bitwise_count(sketches[matches] ^ sketches[probe]).sum(
                axis=1
            )
            matches = matches[distances <= similarity.max_sketch_distance]
            if len(matches):
                smaller = np.minimum(sizes[matches], sizes[probe])
                larger = np.maximum(sizes[matches], sizes[probe])
                yield tile, probe, matches[100 * smaller >= similarity.percent * larger]


def _screen_candidates(seats: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return members whose sketch is similar to that of a member of another component."""
    is_candidate = np.zeros(len(seats), bool)
    for _, probe, matches in _iter_similar_members(
        seats, flatten_to_numpy(seats["component"]), similarity
    ):
        is_candidate[matches] = True
        is_candidate[probe] |= len(matches) > 0
    return seats.select(["bucket", "node", "component", "n_shingles"]).filter(
        is_candidate
    )


def _verify_candidates(seats: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that merge components within each tile, verified by exact Jaccard similarity."""
    shingles, sizes = compute_shingle_sets(
        TextBatch(seats["text"]), similarity.shingle_words
    )
    shingles = flatten_to_numpy(pa.array(shingles).dictionary_encode().indices)
    offsets = lengths_to_offsets(sizes)
    nodes = flatten_to_numpy(seats["node"])
    components = flatten_to_numpy(seats["component"]).copy()
    in_probe = np.zeros(len(shingles), bool)
    edges = []
    for tile, probe, matches in _iter_similar_members(seats, components, similarity):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[shingles[expand_ranges(offsets[matches], sizes[matches])]]
        in_probe[probe_shingles] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[matches])[:-1], dtype=np.int64
        )
        union = sizes[matches] + sizes[probe] - intersection
        for target in matches[100 * intersection >= similarity.percent * union]:
            if components[target] != components[probe]:
                edges.append((nodes[target], nodes[probe]))
                components[tile][components[tile] == components[target]] = components[
                    probe
                ]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])
