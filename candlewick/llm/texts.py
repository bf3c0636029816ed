"""Text batches backed by byte arrays, and Spark helpers for processing them."""

from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlewick.llm.arrays import find_equal_runs

# Process texts in slices of about this many bytes so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


class Spans(NamedTuple):
    """Sorted byte ranges within a batch, each with the index of the text that contains it."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TextBatch:
    """A batch of texts stored as contiguous UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = column.cast(pa.large_binary()).fill_null(b"")
        self.array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets or bytes(8), np.int64, len(self) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.array)

    def strings(self) -> pa.Array:
        return self.array.view(pa.large_string())

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def tally(self, text_idx: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``text_idx``."""
        return np.bincount(text_idx, minlength=len(self))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            self.text_at(starts), starts, np.flatnonzero(mask & ~continues_run[1:]) + 1
        )

    def between(self, lower: str, upper: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range ``lower`` to ``upper``, inclusive."""
        return self.data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)

    def is_space(self) -> np.ndarray:
        return self.between("\t", "\r") | (self.data == ord(" "))

    def is_continuation(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def words(self) -> Spans:
        return self.runs(~self.is_space())

    def lines(self) -> Spans:
        """Split each text into line spans at newlines. Every text has at least one line."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        text_idx = np.concatenate([np.arange(len(self)), self.text_at(newlines)])
        starts = np.concatenate([self.offsets[:-1], newlines + 1])
        ends = np.concatenate([self.offsets[1:], newlines])
        return Spans(np.sort(text_idx), np.sort(starts), np.sort(ends))


def map_texts(
    func: Callable[[TextBatch], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column and return a struct column with the given ``schema``.

    ``func`` receives whole texts, about ``slice_bytes`` at a time, and returns one array per field.
    Task memory therefore scales with the longest text rather than the partition size.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_slice(column: pa.Array) -> pa.Array:
        result = func(TextBatch(column))
        values = [pa.array(result[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(values, fields=fields)

    def process_batch(column: pa.Array) -> pa.Array:
        starts, _ = find_equal_runs(TextBatch(column).offsets[:-1] // slice_bytes)
        result = pa.concat_arrays(
            process_slice(column[start:end])
            for start, end in pairwise([*starts, len(column)])
        )
        # Workers are reused across tasks and would otherwise hold the memory of their largest batch.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()("text")


def row_key() -> Column:
    """Hash id and text to distribute documents evenly despite skewed ids or duplicate texts."""
    return xxhash64("doc_id", "text")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
