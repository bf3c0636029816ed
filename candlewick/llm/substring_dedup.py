"""Exact substring deduplication across documents using suffix arrays.

Comparing the suffix arrays of all shard pairs would take quadratic time. Instead, text is
partitioned by content so that identical windows (substrings of the given length) are co-located:

1. Documents are hash-partitioned into home shards of a few megabytes. This is the only shuffle of
   the full text.
2. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical windows
   have the same anchor. Each home shard emits its distinct anchors.
3. Windows whose anchor occurs in only one document are pruned. Every other anchor is assigned a
   route, a partition key derived from its first occurrence. Duplicated text keeps the same route
   over long spans, so it is shuffled as whole passages. Routes of frequent anchors are salted to
   split them into several routes of bounded size.
4. Whole routes are packed into shards. A suffix array and its longest common prefix (LCP) array
   identify the windows in a shard that also occur in a document with a smaller id.
5. The remaining windows on split routes are merged across shards as sorted runs.
6. The duplicate ranges are shuffled back to their home shards and removed from the text.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from candlewick.llm.arrays import (
    as_lists,
    as_structs,
    changes,
    read_uint64_windows,
    find_equal_runs,
    flatten_to_numpy,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_group,
)
from candlewick.llm.suffix_arrays import (
    compute_lcp_array,
    merge_order,
    build_suffix_array,
)
from candlewick.llm.texts import Spans, TextBatch, row_key
from candlewick.tuning import SHUFFLE_PARTITIONS

# Bytes of text covered by one route, and the approximate maximum number of copies per route.
_ROUTE_BYTES = 1024
_ROUTE_COPIES = 256
# Block size for computing anchors, which also bounds the passage length.
_BLOCK_BYTES = 1 << 16
_SUFFIX_SHARD_BYTES = 1 << 18
_ROW_BYTES = 64

# Each row packs many small records for the destination group ``to``, with one array per field.
_ANCHORS_SCHEMA = "to INT, sender INT, key ARRAY<INT>, place ARRAY<SHORT>, load ARRAY<INT>, shared ARRAY<BOOLEAN>"
_ROUTES_SCHEMA = (
    "to INT, sender INT, key ARRAY<INT>, route ARRAY<BIGINT>, splits ARRAY<INT>"
)
_MATCHES_SCHEMA = (
    "to INT, settled BOOLEAN, window ARRAY<BINARY>, doc_id ARRAY<BIGINT>, "
    "home ARRAY<INT>, number ARRAY<INT>, start ARRAY<INT>, end ARRAY<INT>"
)
_PASSAGES_SCHEMA = "route BIGINT, split BOOLEAN, doc_id BIGINT, home INT, number INT, start INT, text BINARY"
_RANGES_SCHEMA = "home INT, number INT, start INT, end INT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


class _DedupConfig(NamedTuple):
    length: int
    shards: int


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` UTF-8 byte ranges and ``kept``
    bytes, which may contain partial characters. Substrings never span documents and are matched
    against the original input. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching and kept intact. Null text is treated as empty.
    Other columns are ignored.

    A task needs about 25 times ``shard_bytes``, or the longest text, in memory. The number of small
    shuffled rows decreases quadratically with ``shard_bytes``, so set it as high as executor memory
    allows.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    size_expr = F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES)
    total_bytes = docs.agg(size_expr).first()[0] or 0
    config = _DedupConfig(
        length, max(math.ceil(total_bytes / shard_bytes), SHUFFLE_PARTITIONS.of(docs))
    )

    def group_by_home_shard() -> GroupedData:
        """Group documents by home shard. Spark reuses one shuffle for all three calls."""
        home = pmod(row_key(), config.shards).cast("int").alias("home")
        return docs.select(home, col("doc_id").cast("long"), "text").groupBy("home")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, "route", _SUFFIX_SHARD_BYTES):
            yield from _search_shard(shard, config).to_batches()

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_shards(batches, config)

    anchors = group_by_home_shard().applyInArrow(
        lambda home: _list_anchors(home, config), _ANCHORS_SCHEMA
    )
    routes = anchors.groupBy("to").applyInArrow(_choose_routes, _ROUTES_SCHEMA)
    docs_with_routes = group_by_home_shard().cogroup(routes.groupBy("to"))
    passages = docs_with_routes.applyInArrow(
        lambda home, assignments: _extract_passages(home, assignments, config),
        _PASSAGES_SCHEMA,
    )
    partitioned = passages.repartition("route").sortWithinPartitions("split", "route")
    duplicate_ranges = (
        partitioned.mapInArrow(search_partition, _MATCHES_SCHEMA)
        .groupBy("to")
        .applyInArrow(merge_matches, _RANGES_SCHEMA)
    )
    return (
        group_by_home_shard()
        .cogroup(duplicate_ranges.groupBy("home"))
        .applyInArrow(_remove_ranges, _RESULT_SCHEMA)
    )


def _list_anchors(home: pa.Table, config: _DedupConfig) -> pa.Table:
    """Aggregate a home shard's anchors into one record per distinct anchor."""
    _, _, runs, anchors = _compute_anchors(home, config)
    order = np.argsort(anchors)
    starts, _ = find_equal_runs(anchors[order])
    first_idx = np.minimum.reduceat(order, starts)
    last_idx = np.maximum.reduceat(order, starts)
    # In periodic text one anchor covers many windows, so weight each run by its length.
    loads = 1 + (runs.end - runs.start) // config.length
    return _group_by_recipient(
        anchors[first_idx] >> 32,
        {"sender": home["home"][0]},
        key=anchors[first_idx].astype(np.int32),
        place=(runs.start[first_idx] // _ROUTE_BYTES).astype(np.int16),
        load=np.add.reduceat(loads[order], starts).astype(np.int32),
        shared=runs.text[first_idx] != runs.text[last_idx],
    )


def _choose_routes(listed: pa.Table) -> pa.Table:
    """Assign routes to anchors found in multiple documents, and group them by home shard."""
    order = np.argsort(flatten_to_numpy(listed["key"]))
    keys = flatten_to_numpy(listed["key"])[order]
    senders = _get_sender_ids(listed)[order]
    starts, counts = find_equal_runs(keys)
    locations = senders << 16 | flatten_to_numpy(listed["place"]).view(np.uint16)[order]
    routes = np.minimum.reduceat(locations, starts)
    loads = np.add.reduceat(
        flatten_to_numpy(listed["load"])[order], starts, dtype=np.int64
    )
    is_shared = (counts > 1) | flatten_to_numpy(listed["shared"])[order[starts]]
    starts, counts, routes, loads = (
        column[is_shared] for column in (starts, counts, routes, loads)
    )
    # Round up to a power of four so that neighbouring anchors get the same number of splits.
    splits = 4 ** np.ceil(np.log2(np.maximum(loads / _ROUTE_COPIES, 1)) / 2).astype(
        np.int32
    )
    shared_idx = expand_ranges(starts, counts)
    return _group_by_recipient(
        senders[shared_idx],
        {"sender": listed["to"][0]},
        key=keys[shared_idx],
        route=np.repeat(routes, counts),
        splits=np.repeat(splits, counts),
    )


def _extract_passages(
    home: pa.Table, assignments: pa.Table, config: _DedupConfig
) -> pa.Table:
    """Extract one passage for each run of consecutive windows assigned to the same route."""
    home, texts, runs, anchors = _compute_anchors(home, config)
    routed_anchors = _get_sender_ids(assignments) << 32 | flatten_to_numpy(
        assignments["key"]
    ).view(np.uint32)
    route_idx = pc.index_in(pa.array(anchors), pa.array(routed_anchors))
    runs = Spans(*(column[flatten_to_numpy(route_idx.is_valid())] for column in runs))
    route_idx = flatten_to_numpy(route_idx.drop_null())
    splits = flatten_to_numpy(assignments["splits"])[route_idx].astype(np.uint64)
    block_ids = runs.start // _BLOCK_BYTES
    home_ids = flatten_to_numpy(home["home"])[runs.text]
    salts = (
        mix64(mix64(home_ids) + mix64(runs.text) + block_ids.astype(np.uint64)) % splits
    )
    routes = mix64(
        mix64(flatten_to_numpy(assignments["route"])[route_idx]) + splits + salts
    ).view(np.int64)

    is_passage_start = changes(routes) | changes(block_ids)
    is_passage_start[1:] |= runs.start[1:] != runs.end[:-1]
    first_idx = np.flatnonzero(is_passage_start)
    last_idx = np.flatnonzero(np.roll(is_passage_start, -1))
    text_idx = runs.text[first_idx]
    starts = runs.start[first_idx]
    ends = runs.end[last_idx] + config.length - 1
    data = texts.data.tobytes()
    passages = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.table(
        {
            "route": routes[first_idx],
            "split": splits[first_idx] > 1,
            "doc_id": home["doc_id"].take(text_idx),
            "home": home_ids[first_idx],
            "number": text_idx.astype(np.int32),
            "start": (starts - texts.offsets[text_idx]).astype(np.int32),
            "text": pa.array(passages, pa.binary()),
        }
    )


def _search_shard(passages: pa.Table, config: _DedupConfig) -> pa.Table:
    """Return a shard's duplicate ranges, plus sorted runs of windows to merge across shards."""
    texts = TextBatch(passages["text"])
    suffix_array = build_suffix_array(texts.data, config.length)
    group_ids = np.cumsum(
        compute_lcp_array(texts.data, suffix_array, config.length) < config.length
    )
    passage_idx = np.repeat(np.arange(len(texts), dtype=np.int32), texts.lengths)[
        suffix_array
    ]
    full_window_idx = np.flatnonzero(
        suffix_array + config.length <= texts.offsets[1:][passage_idx]
    )
    suffix_array = suffix_array[full_window_idx]
    group_ids = group_ids[full_window_idx]
    passage_idx = passage_idx[full_window_idx]
    is_duplicate = _has_smaller_id(
        group_ids, flatten_to_numpy(passages["doc_id"])[passage_idx]
    )

    def build_matches(
        to: np.ndarray, windows: pa.Array | None, spans: Spans
    ) -> pa.Table:
        shift = (
            flatten_to_numpy(passages["start"])[spans.text] - texts.offsets[spans.text]
        )
        return _group_by_recipient(
            to % config.shards,
            {"settled": pa.scalar(windows is None)},
            window=pa.nulls(len(to), pa.binary()) if windows is None else windows,
            **{
                name: flatten_to_numpy(passages[name])[spans.text]
                for name in ("doc_id", "home", "number")
            },
            start=(spans.start + shift).astype(np.int32),
            end=(spans.end + shift + config.length - 1).astype(np.int32),
        )

    is_duplicate_start = np.zeros(len(texts.data), bool)
    is_duplicate_start[suffix_array[is_duplicate]] = True
    duplicate_spans = texts.runs(is_duplicate_start)
    arbitrary_keys = np.full(len(duplicate_spans.text), passages["route"][0].as_py())

    needs_merge = ~is_duplicate & flatten_to_numpy(passages["split"])[passage_idx]
    starts = suffix_array[needs_merge]
    windows = np.lib.stride_tricks.sliding_window_view(texts.data, config.length)[
        starts
    ]
    content_hashes = mix64(windows @ mix64(np.arange(config.length)))
    buffers = [None, pa.py_buffer(windows)]
    windows = pa.Array.from_buffers(pa.binary(config.length), len(starts), buffers)
    candidate_spans = Spans(passage_idx[needs_merge], starts, starts + 1)
    return pa.concat_tables(
        [
            build_matches(arbitrary_keys, None, duplicate_spans),
            build_matches(content_hashes, windows.cast(pa.binary()), candidate_spans),
        ]
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], config: _DedupConfig
) -> Iterator[pa.RecordBatch]:
    """Pass confirmed duplicate ranges through, and merge sorted runs to find cross-shard duplicates.

    Only windows not yet identified as duplicates are kept in memory between batches.
    """
    fields = ["home", "number", "start", "end"]
    retained: list[pa.Table] = []

    def unpack_records(rows: pa.RecordBatch, column_names: list[str]) -> pa.Table:
        return pa.table({name: rows[name].flatten() for name in column_names})

    for batch in batches:
        yield from unpack_records(batch.filter(batch["settled"]), fields).to_batches()
        runs = batch.filter(pc.invert(batch["settled"]))
        run_lengths = [
            *map(len, retained),
            *flatten_to_numpy(runs["window"].value_lengths()),
        ]
        merged = pa.concat_tables(
            [*retained, unpack_records(runs, ["window", "doc_id", *fields])]
        )
        windows = TextBatch(merged["window"]).data.view(f"S{config.length}")
        order = merge_order(windows, lengths_to_offsets(run_lengths))
        is_duplicate = _has_smaller_id(
            windows[order], flatten_to_numpy(merged["doc_id"])[order]
        )
        yield from merged.select(fields).take(order[is_duplicate]).to_batches()
        retained = [merged.take(order[~is_duplicate])]


def _remove_ranges(home: pa.Table, removed: pa.Table) -> pa.Table:
    home = _sort_deterministically(home)
    texts = TextBatch(home["text"])
    shift = texts.offsets[flatten_to_numpy(removed["number"])]
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(coverage_deltas, flatten_to_numpy(removed["start"]) + shift, 1)
    np.add.at(coverage_deltas, flatten_to_numpy(removed["end"]) + shift, -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    spans = texts.runs(is_removed)
    shift = texts.offsets[spans.text]
    bounds = as_structs(start=spans.start - shift, end=spans.end - shift)
    counts = texts.tally(spans.text)
    offsets = (
        texts.offsets
        - lengths_to_offsets(spans.end - spans.start)[lengths_to_offsets(counts)]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~is_removed])]
    deduplicated = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
    return pa.table(
        {
            "doc_id": home["doc_id"],
            "n_bytes": texts.lengths,
            "removed": as_lists(bounds, counts),
            "kept": deduplicated.cast(pa.binary()),
        }
    )


def _sort_deterministically(home: pa.Table) -> pa.Table:
    """Sort a home shard so that its row order is consistent across stages and task retries."""
    return home.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _compute_anchors(
    home: pa.Table, config: _DedupConfig
) -> tuple[pa.Table, TextBatch, Spans, np.ndarray]:
    """Return the sorted shard, its texts, runs of window starts sharing an anchor, and the anchors.

    An anchor's upper 32 bits identify the group that assigns its route. The lower 32 are its key.
    """
    home = _sort_deterministically(home)
    texts = TextBatch(home["text"])
    words = read_uint64_windows(texts.data, beyond=config.length)
    starts = [np.zeros(0, np.int64)]
    min_hashes = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(texts.data), _BLOCK_BYTES):
        block_size = min(_BLOCK_BYTES, len(texts.data) - block_start)
        hashes = _window_min_hashes(
            words[block_start : block_start + block_size + config.length], config.length
        )[:block_size]
        is_run_start = changes(hashes)
        start_idx, end_idx = np.searchsorted(
            texts.offsets, [block_start, block_start + block_size]
        )
        is_run_start[texts.offsets[start_idx:end_idx] - block_start] = True
        local_starts = np.flatnonzero(is_run_start)
        starts.append(block_start + local_starts)
        min_hashes.append(mix64(hashes[local_starts]))
    starts = np.concatenate(starts)
    min_hashes = np.concatenate(min_hashes)
    text_idx = texts.text_at(starts)
    ends = starts + np.diff(starts, append=len(texts.data))
    ends = np.minimum(ends, texts.offsets[1:][text_idx] - config.length + 1)
    is_valid = (starts < ends) & flatten_to_numpy(home["doc_id"].is_valid())[text_idx]
    anchors = (min_hashes >> 32) % config.shards << 32 | min_hashes & 0xFFFFFFFF
    runs = Spans(text_idx[is_valid], starts[is_valid], ends[is_valid])
    return home, texts, runs, anchors[is_valid].view(np.int64)


def _window_min_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of up to two thirds its length."""
    n_words = max(length // 12, 1)
    words = words.copy()
    hashes = np.zeros(len(words) - 8 * n_words + 8, np.uint64)
    for word_idx in range(n_words):
        hashes ^= hashes >> 29
        hashes += words[8 * word_idx :][: len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    n_covered = 1
    n_substrings = length - 8 * n_words + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _has_smaller_id(group_keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that exceed the minimum id in their run of equal ``group_keys``."""
    starts, counts = find_equal_runs(group_keys)
    return ids > np.repeat(np.minimum.reduceat(ids, starts), counts)


def _group_by_recipient(
    to: np.ndarray, header: dict[str, pa.Scalar], **fields: np.ndarray
) -> pa.Table:
    """Pack records into one row per recipient, preserving order and adding the ``header`` columns."""
    to = to.astype(np.int32)
    order = flatten_to_numpy(pc.sort_indices(to))
    starts, counts = find_equal_runs(to[order])
    header_columns = {
        name: pa.repeat(value, len(starts)) for name, value in header.items()
    }
    list_columns = {
        name: as_lists(pa.array(values).take(order), counts)
        for name, values in fields.items()
    }
    return pa.table({"to": to[order[starts]], **header_columns, **list_columns})


def _get_sender_ids(rows: pa.Table) -> np.ndarray:
    """Return the sender id of each record packed in ``rows``."""
    return np.repeat(
        flatten_to_numpy(rows["sender"]).astype(np.int64),
        flatten_to_numpy(pc.list_value_length(rows["key"])),
    )
