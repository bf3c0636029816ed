import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewick.llm import packing, tokens
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_dicts, settings, collect_sorted_tuples

PIECE_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def get_tokenizer_path(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def assert_contiguous_packing(packed: list[dict], capacity: int) -> Counter:
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def test_piece_token_ids_match_full_text_tokenization(spark):
    rng = random.Random(0)
    fragments = [*"   \n\t\r.'é😀1  \x85\x1c", "'s", "'ll", "the", "Ö", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(1500)]
    rows = [
        *enumerate(texts + [" a" * n for n in (62, 63, 64, 127, 128)]),
        *make_edge_case_rows(),
    ]
    pieces_df = tokens.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), capacity=64
    )
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    expected = [
        (row[0], piece_index, start, len(ids), np.array(ids, "<u4").tobytes())
        for row in rows
        for piece_index, (start, ids) in enumerate(
            brute_force.split_into_pieces(
                [*encode(row[1] or "", add_special_tokens=False).ids, 2], 64
            )
        )
    ]
    assert Counter(collect_sorted_tuples(pieces_df)) == Counter(expected)


def test_rejects_tokenizer_with_unsupported_splitting(spark):
    with pytest.raises(ValueError, match="split bytes"):
        tokens.tokenize_into_pieces(
            create_documents_df(spark, []),
            vocabulary=get_tokenizer_path("word_bpe_49k.json"),
        )


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    lengths = [5, 4, 4, 3, 2, 2]
    assert brute_force.best_fit_decreasing(lengths, 10) == 3
    assert packing.plan_patterns(Counter(lengths), 10) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_three_piece_exact_fit_repeats_as_often_as_counts_allow():
    plan = packing.plan_patterns({55: 10**12, 40: 1, 15: 3 * 10**12 + 2}, 100)
    assert plan == [([55, 15, 15, 15], 10**12), ([40, 15, 15], 1)]


@pytest.mark.parametrize(
    "span", [(1, 1024), (100, 500), (200, 700), (1, 3), (513, 600)]
)
def test_plan_uses_each_piece_once_and_is_no_worse_than_best_fit_decreasing(span):
    rng = random.Random(1)
    lengths = [rng.randint(*span) for _ in range(2000)]
    plan = packing.plan_patterns(Counter(lengths), 1024)
    assert sorted(n for pattern, count in plan for n in pattern * count) == sorted(
        lengths
    )
    assert max(sum(pattern) for pattern, _ in plan) <= 1024
    assert sum(count for _, count in plan) <= brute_force.best_fit_decreasing(
        lengths, 1024
    )


def test_assigns_unique_slot_per_piece_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(2000)] + [(None, 0, 7)] * 1000
    pieces_df = create_df(spark, PIECE_SCHEMA, rows).selectExpr(
        "*", "1 AS place", "2 AS row", "'x' AS offset"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed = packing.pack_pieces(pieces_df.repartition(5), 100).toArrow()
    assert collect_sorted_tuples(packed.select(range(5))) == collect_sorted_tuples(
        pieces_df.drop("offset")
    )
    plan = packing.plan_patterns(Counter(length for _, _, length in rows), 100)
    assert len(assert_contiguous_packing(collect_dicts(packed), 100)) == sum(
        count for _, count in plan
    )
    assert collect_sorted_tuples(
        packing.pack_pieces(pieces_df, 100)
    ) == collect_sorted_tuples(packed)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(60)])
    packed = packing.pack_pieces(tokens.tokenize_into_pieces(docs, capacity=48), 48)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(packed))
    }
    pieces = collect_dicts(packed)
    assert {
        n: len(row["ids"]) // 4 for n, row in sequences.items()
    } == assert_contiguous_packing(pieces, 48)
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(create_df(spark, PIECE_SCHEMA, [(1, 0, length)]))


def test_empty_input_returns_no_sequences(spark):
    packed = packing.pack_pieces(
        tokens.tokenize_into_pieces(create_documents_df(spark, []))
    )
    assert collect_sorted_tuples(packing.assemble_sequences(packed)) == []
