import random

import numpy as np
import pyarrow as pa

from candlewick.llm import line_chunks
from candlewick.llm.arrays import as_lists, as_structs, flatten_to_numpy
from candlewick.llm.line_chunks import find_chunks
from candlewick.llm.texts import TextBatch
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

TEXT_BLOCK = generate_text("block", 600, "cc")


def get_chunks(text: str) -> list[tuple[int, bytes]]:
    [chunks] = find_chunks(TextBatch(pa.array([text])))["chunks"].to_pylist()
    return [
        (chunk["start"], text.encode()[chunk["start"] : chunk["end"]])
        for chunk in chunks
    ]


def deduplicate_brute_force(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        data, removed_bytes = text.encode() + b"\n", 0
        for start, chunk in get_chunks(text):
            if chunk in seen:
                data = (
                    data[: start - removed_bytes]
                    + data[start - removed_bytes + len(chunk) + 1 :]
                )
                removed_bytes += len(chunk) + 1
            seen.add(chunk)
        results.append(data[:-1].decode())
    return results


def test_chunks_cover_text_and_span_multiple_lines():
    chunks = [chunk for _, chunk in get_chunks(TEXT_BLOCK)]
    assert b"\n".join(chunks).decode() == TEXT_BLOCK
    assert len(chunks) >= 8 and all(b"\n" in chunk for chunk in chunks)
    assert (
        get_chunks("one line") == get_chunks("one line\n \n\n") == get_chunks("") == []
    )


def test_chunk_boundaries_are_shift_invariant():
    inner_chunks = {chunk for _, chunk in get_chunks(TEXT_BLOCK)[1:-1]}
    for shift in range(1, 30):
        text = "\n".join(
            [
                generate_text(shift, shift, line_words=1),
                TEXT_BLOCK,
                generate_text(-shift),
            ]
        )
        assert inner_chunks <= {chunk for _, chunk in get_chunks(text)}


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = random.Random(1)
    shared_blocks = [TEXT_BLOCK, generate_text("footer"), "\n\n", "Menu\nHome\n" * 9]
    texts = [
        "\n".join(
            rng.choice([*shared_blocks, generate_text((n, k), 40)])
            for k in range(rng.randint(1, 4))
        )
        for n in range(400)
    ]
    docs = create_documents_df(spark, rng.sample(list(enumerate(texts)), len(texts)))
    actual = collect_sorted_tuples(
        line_chunks.remove_repeated_chunks(docs).drop("lang", "source")
    )
    assert [text for _, text, _, _ in actual] == deduplicate_brute_force(texts)
    for before, (_, after, n_chunks, n_lines) in zip(texts, actual):
        assert (n_chunks > 0) == (after != before)
        assert not after or n_lines == before.count("\n") - after.count("\n")


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def find_chunks_with_collisions(texts):
        chunk_lists = find_chunks(texts)["chunks"]
        _, start, end = chunk_lists.values.flatten()
        chunks = as_structs(
            fingerprint=np.zeros(len(start), np.int64), start=start, end=end
        )
        return {
            "chunks": as_lists(chunks, flatten_to_numpy(chunk_lists.value_lengths()))
        }

    monkeypatch.setattr(line_chunks, "find_chunks", find_chunks_with_collisions)
    docs = create_documents_df(spark, enumerate(["a\nb", "a\nc", "a\nb"]))
    assert collect_sorted_tuples(
        line_chunks.drop_repeated_chunks(docs).select("doc_id")
    ) == [(0,), (1,)]


def test_drops_only_later_duplicates_from_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    actual = line_chunks.drop_repeated_chunks(docs).toArrow()
    assert actual.column_names == docs.columns
    assert_preserves_conflicting_columns(collect_dicts(actual))
    expected = [
        row
        for row in make_edge_case_rows()
        if row[:2] not in [(9012, generate_text(1)), (None, generate_text(1))]
    ]
    assert collect_sorted_tuples(actual.select(range(4))) == collect_sorted_tuples(
        create_documents_df(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            line_chunks.remove_repeated_chunks(create_documents_df(spark, []))
        )
        == []
    )
