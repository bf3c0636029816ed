"""Bin packing of document pieces into as few fixed-capacity sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned once for the whole corpus from
a histogram of lengths. The sizes of the histogram and the plan are bounded by the capacity, not by
the corpus size. Each piece is then assigned a slot in the plan by its global rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlewick.llm.arrays import as_structs, flatten_to_numpy, lengths_to_offsets
from candlewick.llm.texts import row_as_struct
from candlewick.operators.ranking import with_global_row_number
from candlewick.workspace import materialize

Pattern = tuple[list[int], int]


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within that sequence to every piece.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Sequences are numbered from 0 and filled without gaps. Pieces of equal
    length are assigned slots in order of a hash of id and piece, so the result is deterministic.
    Duplicate rows and rows with a null id each get their own slot.
    """
    piece_hash = xxhash64("doc_id", "piece").alias("draw")
    rows = pieces.drop("sequence_id", "offset").select(
        row_as_struct(), "length", piece_hash
    )
    # A unique tiebreaker lets a large group of identical rows be ranked across many tasks.
    rows = materialize(
        rows.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots, n_sequences = [], 0
    for lengths, repeats in plan_patterns(histogram, capacity):
        slots += [
            (length, n_sequences, repeats, offset)
            for length, offset in zip(lengths, lengths_to_offsets(lengths))
        ]
        n_sequences += repeats
    _, first_sequence_ids, repeats, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    first_ranks = lengths_to_offsets(repeats) + 1

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def lookup_slot(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, flatten_to_numpy(ranks), side="right") - 1
        sequence_ids = (
            first_sequence_ids[slot] + flatten_to_numpy(ranks) - first_ranks[slot]
        )
        return as_structs(sequence_id=sequence_ids, offset=offsets[slot])

    ranked = with_global_row_number(rows, ["length", "draw", "serial"])
    return ranked.select("row", lookup_slot("place").alias("slot")).select(
        "row.*", "slot.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "unhex(array_join(transform(parts.ids, part -> hex(part)), '')) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns as (piece lengths in a sequence, number of such sequences) pairs.

    Each sequence starts with the longest remaining piece. If up to three available pieces fill the
    gap exactly, they complete it. Otherwise the best-fitting piece is added and the search repeats
    on the remaining gap. A pattern is reused until one of its lengths runs short, so there are only
    a few patterns per length.

    When short pieces are scarce, it is better not to use several on a gap that one piece nearly
    fills. The plan is therefore built with and without slack for such near fits, and the one with
    fewer sequences is returned.
    """
    plans = [
        list(_generate_patterns(histogram, capacity, slack))
        for slack in (0, capacity // 80)
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _generate_patterns(
    histogram: Mapping[int, int], capacity: int, slack: int
) -> Iterator[Pattern]:
    inventory = _PieceInventory(histogram, capacity)
    while longest := inventory.best_fit(capacity, []):
        pattern = [longest]
        while best := inventory.best_fit(gap := capacity - sum(pattern), pattern):
            complement = (
                inventory.complement(gap, pattern) if gap - best > slack else None
            )
            pattern += complement or [best]
        yield pattern, inventory.consume(pattern)


class _PieceInventory:
    """Remaining piece counts by length, with subset-sum lookup tables for one to three pieces."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._counts = np.array(
            [histogram.get(n, 0) for n in range(capacity + 1)], np.int64
        )
        self._index()

    def best_fit(self, gap: int, pattern: list[int]) -> int:
        """Return the longest length up to ``gap`` available after reserving ``pattern``, or 0."""
        return int(np.flatnonzero(self._left(pattern)[: gap + 1]).max(initial=0))

    def complement(self, gap: int, pattern: list[int]) -> list[int] | None:
        """Find the fewest pieces (at most three) that sum to ``gap`` after reserving ``pattern``."""
        remaining = self._left(pattern)
        return next(
            filter(None, (self._combination(gap, n, remaining) for n in (1, 2, 3))),
            None,
        )

    def consume(self, pattern: list[int]) -> int:
        """Remove ``pattern`` from the inventory as many times as possible and return that count."""
        repeats = min(
            int(self._counts[length]) // n for length, n in Counter(pattern).items()
        )
        np.subtract.at(self._counts, pattern, repeats)
        if not self._counts[pattern].all():
            self._index()
        return repeats

    def _index(self) -> None:
        singles = (self._counts > 0).astype(float)
        pairs = np.convolve(singles, singles)[: len(singles)]
        self._sums = {1: singles > 0, 2: pairs > 0, 3: np.convolve(pairs, singles) > 0}

    def _left(self, pattern: list[int]) -> np.ndarray:
        return self._counts - np.bincount(
            np.array(pattern, int), minlength=len(self._counts)
        )

    def _combination(
        self, gap: int, n_pieces: int, remaining: np.ndarray
    ) -> list[int] | None:
        """Return ``n_pieces`` available lengths that sum to ``gap``, or ``None``.

        The index ignores counts, so each hit is checked against ``remaining``. The shortest piece
        is chosen to be as long as possible, which saves short pieces for small gaps.
        """
        if not self._sums[n_pieces][gap]:
            return None
        if n_pieces == 1:
            return [gap] if remaining[gap] else None
        shortest = np.flatnonzero(remaining[: gap // n_pieces + 1])[::-1]
        for length in shortest[self._sums[n_pieces - 1][gap - shortest]].tolist():
            remaining[length] -= 1
            rest = self._combination(gap - length, n_pieces - 1, remaining)
            remaining[length] += 1
            if rest:
                return [*rest, length]
        return None
