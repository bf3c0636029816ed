import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import suffix_arrays
from candlewick.llm.arrays import lengths_to_offsets
from candlewick.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), min_size=1
).map(b"".join)


def assert_matches_brute_force(
    docs, rows, min_length: int = 50, **options
) -> list[tuple]:
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept"],
        )
        for row in collect_dicts(
            remove_duplicate_substrings(docs, min_length, **options)
        )
    ]
    expected = brute_force.without_repeats([row[:2] for row in rows], min_length)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(repetitive_bytes, st.sampled_from([8, 13, 50, 5000]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    expected_lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert (
        suffix_arrays.compute_lcp_array(data, suffix_array, depth).tolist()
        == expected_lcp
    )


def test_builds_suffix_array_for_shard_too_large_for_packed_keys():
    text = random.Random(0).randbytes(1_200_000) * 2
    suffix_array = suffix_arrays.build_suffix_array(np.frombuffer(text, np.uint8), 10)
    prefixes = [
        text[start : start + 10] for start in suffix_array[:: len(suffix_array) // 5000]
    ]
    assert prefixes == sorted(prefixes) and np.bincount(suffix_array).max() == 1


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_merges_sorted_runs(runs):
    keys = np.array([key for run in runs for key in run], int)
    order = suffix_arrays.merge_order(
        keys, lengths_to_offsets([len(run) for run in runs])
    )
    assert keys[order].tolist() == sorted(keys) and sorted(order) == list(
        range(len(keys))
    )


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(spark):
    shared_text = "".join(map(chr, range(0xC0, 0xC0 + 25)))
    texts = [
        f"<{shared_text}>",
        f"[{shared_text}]",
        f"<{shared_text[:-1]}!",
        shared_text[:12],
        shared_text[12:],
        "q" * 200,
    ]
    rows = list(enumerate(texts))
    results = assert_matches_brute_force(create_documents_df(spark, rows), rows)
    assert [removed_spans for _, _, removed_spans, _ in results] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
        [],
    ]


def test_matches_brute_force_when_frequent_duplicates_cause_hot_key_splitting(spark):
    rng = random.Random(3)
    passage = generate_text("passage", 30, "cc")
    original = generate_text("original", 80, "bb")
    texts = [
        f"{generate_text(n, 12)} {passage} {generate_text(-n, 12)}"
        for n in range(1, 1300)
    ]
    texts += [replace_random_words(original, n, n % 3) for n in range(900)] + [
        generate_text(n, 40) for n in range(300)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    assert_matches_brute_force(
        create_documents_df(spark, rows), rows, shard_bytes=60_000
    )


@pytest.mark.parametrize("length", [8, 21])
def test_handles_overlapping_duplicates_in_two_character_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(400))) for _ in range(600)]
    rows = [(rng.randrange(400), text) for text in texts]
    assert_matches_brute_force(create_documents_df(spark, rows), rows, length)


def test_handles_edge_case_rows_and_very_long_duplicates(spark):
    rows = make_edge_case_rows() + [
        (row[0] + 500, row[1]) for row in make_edge_case_rows()[:11]
    ]
    assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, rows)), rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_corpus_without_text(spark, rows):
    assert_matches_brute_force(create_documents_df(spark, rows), rows)


def test_shuffles_texts_once_and_recomputes_lost_shuffle_output(spark, tmp_path):
    create_documents_df(
        spark, [(1, generate_text(1)), (2, generate_text(1))]
    ).write.parquet(str(tmp_path / "docs"))
    result_df = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
    rows = result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert result_df.collect() == rows
