"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Longer byte ranges are hashed individually, which is faster than more vectorized passes.
_SHORT_RANGE = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits += np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, including ``beyond`` zero-padding bytes."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    lengths = ends - starts
    hashes = mix64(lengths)
    windows = read_uint64_windows(data)
    active_idx = np.flatnonzero(lengths <= _SHORT_RANGE)
    for offset in range(0, _SHORT_RANGE, 8):
        active_idx = active_idx[lengths[active_idx] > offset]
        excess_bits = 8 * np.maximum(offset + 8 - lengths[active_idx], 0).astype(
            np.uint64
        )
        blocks = windows[starts[active_idx] + offset] << excess_bits
        hashes[active_idx] = mix64(hashes[active_idx] ^ blocks)
    long_idx = np.flatnonzero(lengths > _SHORT_RANGE)
    view = memoryview(data)
    bounds = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64
    )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of equal values."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy, flattening any lists. The column must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    """Rebatch a stream of rows already grouped by ``key`` into tables of about ``size`` bytes.

    Groups are never split, so a table may exceed the target size by one group.
    """
    buffered: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0, None
    for batch in filter(len, batches):
        keys = flatten_to_numpy(batch[key])
        slice_start = 0
        byte_offsets = lengths_to_offsets(_row_bytes(batch)).tolist()
        for start, end in pairwise([*find_equal_runs(keys)[0].tolist(), len(keys)]):
            if buffered_bytes >= size and keys[start] != last_key:
                yield pa.Table.from_batches([*buffered, batch[slice_start:start]])
                buffered = []
                buffered_bytes = 0
                slice_start = start
            buffered_bytes += byte_offsets[end] - byte_offsets[start]
            last_key = keys[start]
        buffered.append(batch[slice_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += flatten_to_numpy(pc.binary_length(column).fill_null(0))
    return sizes
