import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import minhash, near_dedup
from candlewick.llm.arrays import flatten_to_numpy
from candlewick.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def make_numbered_words(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}_{n}" for n in range(start, end))


def assert_matches_brute_force(
    docs, rows, shingle_words: int, **options
) -> dict[int, int]:
    roots = brute_force.find_connected_components(
        [row[:2] for row in rows], shingle_words
    )
    expected = [
        (
            doc_id,
            len(brute_force.get_shingles(text, shingle_words)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text, *_ in rows
    ]
    actual = collect_sorted_tuples(
        near_dedup.find_duplicate_groups(docs, shingle_words, **options)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return roots


@pytest.mark.parametrize(
    ("shared", "error"), [(98, 0.01), (90, 0.025), (80, 0.035), (40, None)]
)
def test_sketches_and_bands_accept_similar_pairs_and_sketches_reject_dissimilar_pairs(
    shared, error
):
    config = minhash.SimilarityConfig.of(shingle_words=1, percent=80)
    texts = [
        make_numbered_words(pair, 0, end)
        for end in (100, shared)
        for pair in range(1000)
    ]
    signatures = minhash.sign(TextBatch(pa.array(texts)), config)
    sketches, bands = (
        flatten_to_numpy(signatures[name]).reshape(2, 1000, -1)
        for name in ("sketch", "bands")
    )
    distances = np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum(
        axis=1
    )
    if error is None:
        assert np.mean(distances > config.max_sketch_distance) > 0.99
    else:
        assert distances.max() <= config.max_sketch_distance
        assert (bands[0] == bands[1]).any(axis=1).all()
        estimation_errors = minhash.estimate_similarity(distances) - shared / 100
        assert np.sqrt(np.mean(estimation_errors**2)) < error


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    rows = [(1, make_numbered_words("a", 0, 103)), (2, make_numbered_words("a", 0, 83))]
    rows += [
        (3, make_numbered_words("b", 0, 103)),
        (4, make_numbered_words("b", 0, 82)),
    ]
    chain_ids = random.Random(0).sample(range(10, 30), 20)
    rows += [
        (doc_id, make_numbered_words("c", 10 * n, 10 * n + 103))
        for n, doc_id in enumerate(chain_ids)
    ]
    rows += [
        (40, "Two  WORDS"),
        (41, "two\nwords"),
        (42, "words two"),
        (43, "É"),
        (44, "é"),
    ]
    roots = assert_matches_brute_force(create_documents_df(spark, rows), rows, 4)
    assert set(roots.values()) == {1, 3, 4, 10, 40, 42, 43, 44}


def test_large_clusters_near_threshold_stay_connected_across_tiles(spark):
    original = generate_text("original", 150)
    template = generate_text("template", 100)
    texts = [replace_random_words(original, n, n % 2) for n in range(300)]
    texts += [
        replace_random_words(generate_text("loose", 100), n, 2 + n % 2)
        for n in range(150)
    ]
    for pair in range(60):
        page = f"{template} {generate_text(pair, 20)}"
        texts += [page, replace_random_words(page, pair, 2)]
    rows = list(zip(random.Random(1).sample(range(5000), len(texts)), texts))
    roots = assert_matches_brute_force(
        create_documents_df(spark, rows), rows, 5, block_load=2000
    )
    assert 100 < len(set(roots.values())) < 211


def test_tile_pass_finds_duplicates_without_star_pass(spark, monkeypatch):
    original_star_seats = near_dedup._star_seats
    monkeypatch.setattr(
        near_dedup, "_star_seats", lambda *args: original_star_seats(*args).limit(0)
    )
    texts = [
        replace_random_words(generate_text("original", 200), n, 1) for n in range(60)
    ]
    groups_df = near_dedup.find_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), block_load=1000
    )
    # The first document in each bucket is only compared in the star pass, which is disabled here.
    assert collect_sorted_tuples(groups_df.filter("kept").select("doc_id")) == [
        (0,),
        (1,),
    ]


def test_pages_sharing_only_a_template_are_pruned_before_tile_pass(spark, monkeypatch):
    tile_seats_spy = mock.Mock(wraps=near_dedup._tile_seats)
    monkeypatch.setattr(near_dedup, "_tile_seats", tile_seats_spy)
    texts = [
        f"{generate_text('template', 150)} {generate_text(n, 50)}" for n in range(500)
    ]
    assert (
        near_dedup.find_duplicate_groups(create_documents_df(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 500
    )
    assert tile_seats_spy.call_args.args[0].isEmpty()


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (9200, make_edge_case_rows()[8][1] + " more"),
        (9201, generate_text(3)),
    ]
    roots = assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, rows)), rows, 4
    )
    duplicate_to_root = {
        doc_id: root for doc_id, root in roots.items() if doc_id != root
    }
    assert duplicate_to_root == {9012: 9011, 9200: 9008, 9201: 9100}


def test_keeps_one_unchanged_row_per_group(spark):
    actual = near_dedup.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).toArrow()
    assert_preserves_conflicting_columns(collect_dicts(actual))
    expected = {row for row in make_edge_case_rows() if row[0] != 9012}
    assert collect_sorted_tuples(actual.select(range(4))) == collect_sorted_tuples(
        create_documents_df(spark, expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_tuples(
            near_dedup.find_duplicate_groups(create_documents_df(spark, []))
        )
        == []
    )
