"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging for a single shard."""

from collections.abc import Sequence
from itertools import batched

import numpy as np

from candlewick.llm.arrays import changes, read_uint64_windows

# Number of leading bytes of a suffix that fit into a 64-bit sort key alongside its position.
_FIRST_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane, "Faster Suffix Sorting" (2007). A
    suffix's rank is the start index of its group of equal prefixes. Each pass sorts only the groups
    that still have ties, using the rank of the suffix one prefix length ahead, which doubles the
    sorted prefix length.
    """
    n_bytes = len(data)
    prefixes = read_uint64_windows(data)[:n_bytes].byteswap() >> (64 - 8 * _FIRST_BYTES)
    # Include the length in the key to distinguish the end of the data from zero bytes.
    lengths = np.minimum(np.arange(n_bytes, 0, -1, dtype=np.uint64), _FIRST_BYTES)
    keys, suffix_array = _stable_sort_with_indices(prefixes << 3 | lengths)
    # Sentinel ranks past the end are the lowest and descend, so shorter suffixes sort first.
    ranks = np.concatenate(
        [np.empty(n_bytes, np.uint32), np.arange(depth, dtype=np.uint32)[::-1]]
    )
    active_idx = np.arange(n_bytes)
    suffixes = suffix_array
    prefix_length = _FIRST_BYTES
    while True:
        is_group_start = changes(keys)
        group_starts = np.maximum.accumulate(active_idx * is_group_start)
        ranks[suffixes] = group_starts + depth
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if prefix_length >= depth or not len(tied_idx):
            return suffix_array
        step = min(prefix_length, depth - prefix_length)
        active_idx = active_idx[tied_idx]
        suffixes = suffixes[tied_idx]
        rank_pairs = group_starts[tied_idx] * (n_bytes + depth) + ranks[suffixes + step]
        keys, order = _stable_sort_with_indices(rank_pairs.view(np.uint64))
        suffix_array[active_idx] = suffixes = suffixes[order]
        prefix_length += step


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor, capped at ``depth`` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order. When a suffix and its predecessor
    in ``suffix_array`` both advance by one byte, their LCP shrinks by one and needs no comparison.
    These runs are vectorized, and bytes are compared only at the end of each run.
    """
    n_bytes = len(data)
    positions = np.arange(n_bytes)
    predecessors = np.full(n_bytes, n_bytes)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    continues_run = np.zeros(n_bytes, bool)
    continues_run[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    run_ends = np.flatnonzero(~continues_run)
    match_ends = run_ends + _match_lengths(
        data, run_ends, predecessors[run_ends], depth
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - positions, depth
    )[suffix_array]


def merge_order(keys: np.ndarray, run_offsets: Sequence[int]) -> np.ndarray:
    """Return the indices that sort ``keys``, given sorted runs delimited by ``run_offsets``.

    Runs are merged pairwise, using binary search to find each key's insertion point.
    """

    def merge(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
        if right is None:
            return left
        return np.insert(left, np.searchsorted(keys[left], keys[right]), right)

    runs = np.split(np.arange(len(keys)), run_offsets[1:-1])
    while len(runs) > 1:
        runs = [merge(*pair) for pair in batched(runs, 2)]
    return runs[0]


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Equal keys keep their order."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the key, since sorting values is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time up to ``depth``."""
    words = read_uint64_windows(data, beyond=depth)
    lengths = np.zeros(len(left), np.int64)
    active_idx = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = words[left[active_idx] + offset] ^ words[right[active_idx] + offset]
        lengths[active_idx] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active_idx = active_idx[diff_bits == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))
