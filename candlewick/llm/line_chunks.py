"""Corpus-wide deduplication of multi-line chunks using content-defined chunking.

A rolling hash is computed over each pair of consecutive line hashes, and a text is split between
two lines where that hash is a local minimum. A boundary therefore depends only on the four lines
around it, so a block is split the same way wherever it appears. Chunks have at least two lines, and
three on average.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    isnull,
    sort_array,
    struct,
)

from candlewick.llm.arrays import as_lists, as_structs, changes, hash_ranges, mix64
from candlewick.llm.texts import TextBatch, map_texts, row_key, row_as_struct
from candlewick.operators.lookup import salted_join
from candlewick.workspace import materialize, materialize_and_release

_CHUNKS_SCHEMA = "chunks ARRAY<STRUCT<fingerprint: BIGINT, start: BIGINT, end: BIGINT>>"
_DEDUP_RESULT_SCHEMA = "text STRING, n_removed_chunks BIGINT, n_removed_lines BIGINT"


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove all but the first occurrence of each chunk from ``text``, keeping every row.

    Adds ``n_removed_chunks`` and ``n_removed_lines``. Occurrences are ordered by ``doc_id`` (nulls
    last), then by hash for different texts sharing an id, then by position in the text. Duplicate
    rows are treated as one document and get the same result. Chunks with fewer than two lines
    containing a word are always kept, and a null text stays null.

    Fingerprints only identify candidates: a chunk is removed only if its bytes match the first
    occurrence.
    """
    count_cols = ["n_removed_chunks", "n_removed_lines"]
    row = col("row").withField("text", col("cut.text")).dropFields(*count_cols)
    return (
        _deduplicate_chunks(docs)
        .withColumn("row", row)
        .select("row.*", *(f"cut.{c}" for c in count_cols))
    )


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but add no columns and drop rows emptied by removal."""
    is_emptied = (col("cut.n_removed_chunks") > 0) & ~col("cut.text").rlike(r"\S")
    row = col("row").withField("text", col("cut.text")).alias("row")
    return _deduplicate_chunks(docs).filter(~is_emptied).select(row).select("row.*")


def _deduplicate_chunks(docs: DataFrame) -> DataFrame:
    rows = docs.select(row_as_struct(), row_key().alias("key"))
    joined = rows.join(_find_repeated_chunks(docs).hint("shuffle_hash"), "key", "left")
    remove_chunks_udf = arrow_udf(
        _remove_chunks, _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    return joined.select("row", remove_chunks_udf("row.text", "repeats").alias("cut"))


def _find_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Return candidate duplicate ranges per document ``key``, with the first occurrence's bytes."""
    texts = docs.select("doc_id", "text", row_key().alias("key"))
    chunked = texts.select(
        "doc_id", "key", map_texts(find_chunks, _CHUNKS_SCHEMA).alias("found")
    )
    chunks = materialize(
        chunked.select("doc_id", "key", inline("found.chunks")), "chunks"
    )

    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "key", "start", "end"
    )
    first_occurrences = chunks.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    first_occurrences = first_occurrences.filter("n > 1").select(
        "fingerprint", "n", "first.*"
    )
    ranges_by_doc = first_occurrences.groupBy("key").agg(
        _collect_sorted_chunks("start", "end", "fingerprint", "n").alias("wanted")
    )
    source_docs = texts.join(ranges_by_doc.hint("shuffle_hash"), "key")
    content = arrow_udf(_extract_chunk_bytes, "ARRAY<BINARY>")("text", "wanted").alias(
        "content"
    )
    originals = source_docs.select("key", "wanted", content).selectExpr(
        "key AS owner", "inline(arrays_zip(wanted, content))"
    )
    originals = originals.selectExpr(
        "wanted.fingerprint",
        "wanted.n",
        "owner",
        "wanted.start AS first_start",
        "content",
    )
    originals = materialize_and_release(originals.distinct(), "originals")

    fingerprint_counts = originals.select("fingerprint", "n")
    matched = salted_join(
        chunks, originals, "fingerprint", spread_by="key", sizes=fingerprint_counts
    )
    duplicates = matched.filter("key != owner OR start != first_start")
    return duplicates.groupBy("key").agg(
        _collect_sorted_chunks("start", "end", "content").alias("repeats")
    )


def _collect_sorted_chunks(*fields: str) -> Column:
    """Collect a document's distinct chunks into a sorted array, bounded by the document length."""
    return sort_array(collect_set(struct(*fields)))


def find_chunks(texts: TextBatch) -> dict[str, pa.Array]:
    """Return the fingerprint and byte range of each chunk that has words on at least two lines."""
    lines = texts.lines()
    line_hashes = hash_ranges(texts.data, lines.start, lines.end)
    pair_hashes = mix64(mix64(line_hashes[:-1]) + line_hashes[1:])
    is_chunk_start = changes(lines.text)
    is_local_min = (pair_hashes[1:-1] < pair_hashes[:-2]) & (
        pair_hashes[1:-1] < pair_hashes[2:]
    )
    is_chunk_start[2:-1] |= is_local_min & (lines.text[:-3] == lines.text[3:])
    first_line = np.flatnonzero(is_chunk_start)
    last_line = np.append(first_line[1:], len(is_chunk_start)) - 1

    word_starts = texts.words().start
    has_word = np.searchsorted(word_starts, lines.end) > np.searchsorted(
        word_starts, lines.start
    )
    is_multi_line = np.add.reduceat(has_word, first_line, dtype=np.int64) >= 2
    first_line = first_line[is_multi_line]
    last_line = last_line[is_multi_line]
    text_indices = lines.text[first_line]
    start = lines.start[first_line]
    end = lines.end[last_line]
    chunks = as_structs(
        fingerprint=hash_ranges(texts.data, start, end).view(np.int64),
        start=start - texts.offsets[text_indices],
        end=end - texts.offsets[text_indices],
    )
    return {"chunks": as_lists(chunks, texts.tally(text_indices))}


def _extract_chunk_bytes(texts: pa.Array, chunks: pa.Array) -> pa.Array:
    pairs = zip((text.as_py() for text in TextBatch(texts).array), chunks.to_pylist())
    contents = [
        [text[chunk["start"] : chunk["end"]] for chunk in ranges]
        for text, ranges in pairs
    ]
    return pa.array(contents, pa.list_(pa.binary()))


def _remove_chunks(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    has_repeats = repeats.is_valid()
    n_chunks, n_lines = np.zeros((2, len(texts)), np.int64)
    rewritten = []
    for i in np.flatnonzero(has_repeats):
        text = texts[i].as_buffer().to_pybytes() + b"\n"
        segments, position = [], 0
        for repeat in repeats[i].as_py():
            start, end, content = repeat.values()
            if start >= position and text[start:end] == content:
                segments.append(text[position:start])
                position = end + 1
                n_chunks[i] += 1
                n_lines[i] += content.count(b"\n") + 1
        rewritten.append(b"".join([*segments, text[position:]])[:-1])
    replacements = pa.array(rewritten, pa.binary()).view(pa.string()).cast(texts.type)
    result = pc.replace_with_mask(texts, has_repeats, replacements)
    return as_structs(text=result, n_removed_chunks=n_chunks, n_removed_lines=n_lines)
