"""Check the built-in corpus queries on a test dataset against brute force and held-out labels."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlewick.llm import queries, queries_sql, tokens
from candlewick.llm.__main__ import main
from tests.llm import brute_force
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    collect_dicts,
    collect_sorted_tuples,
)


def stored(table_name: str) -> list[dict]:
    return pq.read_table(
        f"{get_dataset_path('sf0.01')}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def docs() -> dict[int, dict]:
    return {row["doc_id"]: row for row in stored("documents")}


def run(spark, query, expected_schema_prefix: str):
    result_df = query(spark, get_dataset_path("sf0.01"))
    assert ", ".join(" ".join(column) for column in result_df.dtypes).startswith(
        expected_schema_prefix
    )
    return result_df.toArrow()


def test_quality_scores_predict_held_out_labels(spark, docs):
    columns = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = collect_dicts(run(spark, queries.quality_scores, columns))
    assert sorted(row["doc_id"] for row in actual) == sorted(docs)
    for row in actual:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    predictions = {row["doc_id"]: row["predicted"] for row in actual if row["held_out"]}
    for quality, min_recall in [(0, 0.8), (1, 0.97)]:
        ids = {row["doc_id"] for row in stored("labels") if row["quality"] == quality}
        assert (
            np.mean(
                [predictions[doc_id] == quality for doc_id in ids & predictions.keys()]
            )
            >= min_recall
        )


def test_source_mix_is_within_half_a_document_of_each_target(spark, docs):
    columns = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = collect_dicts(run(spark, queries.source_mix, columns))
    sizes = Counter()
    for row in actual:
        assert row["size"] == len(brute_force.words(docs[row["doc_id"]]["text"]))
        sizes[row["source"]] += row["size"]
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    for source, target in brute_force.compute_mix_targets(sizes, weights).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_line_dedup_empties_later_duplicates_and_preserves_every_distinct_line(
    spark, docs
):
    actual = collect_sorted_tuples(
        run(spark, queries.line_dedup, "doc_id bigint, text string")
    )
    seen_texts, seen_lines = set(), set()
    for doc_id, text, _, _ in actual:
        original = docs[doc_id]["text"]
        assert set(original.split("\n")) - set(text.split("\n")) <= seen_lines
        assert text == "" or "\n" not in original or original not in seen_texts
        seen_texts.add(original)
        seen_lines.update(text.split("\n"))
    assert len(actual) == len(docs) > len(seen_texts)


def test_secret_spans_match_reference_regexes(spark, docs):
    columns = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    expected = []
    for doc_id, row in sorted(docs.items()):
        spans = brute_force.find_secrets_by_rules(row["text"])
        counts = [
            [kind for kind, _, _ in spans].count(rule)
            for rule in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert (
        collect_sorted_tuples(
            run(spark, queries.secret_spans, f"{columns}, spans string")
        )
        == expected
    )


def test_quality_verdicts_match_quality_labels(spark, docs):
    actual = collect_sorted_tuples(
        run(spark, queries.quality_verdicts, "doc_id bigint, n_words bigint")
    )
    expected = [
        (doc_id, *brute_force.compute_text_statistics(row["text"]))
        for doc_id, row in sorted(docs.items())
    ]
    assert [row[:6] for row in actual] == expected
    verdicts = {
        doc_id: is_kept
        for doc_id, *_, base_failed, is_kept, _ in actual
        if not base_failed
    }
    assert all(
        verdicts.get(row["doc_id"]) in (None, row["quality"])
        for row in stored("labels")
    )


def test_repeated_substrings_match_brute_force(spark, docs):
    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    reference_rows = brute_force.without_repeats(
        (doc_id, row["text"]) for doc_id, row in docs.items()
    )
    assert collect_sorted_tuples(run(spark, queries.repeated_substrings, columns)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in reference_rows
    ]


def test_packed_pieces_contain_all_tokens_with_minimal_padding(spark, docs):
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    columns += ", sequence_id bigint, offset bigint"
    actual = collect_sorted_tuples(run(spark, queries.packed_pieces, columns))
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_VOCABULARY}"
    )
    assert [row[:5] for row in actual] == [
        (doc_id, piece_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, row in sorted(docs.items())
        for piece_index, (start, ids) in enumerate(
            brute_force.split_into_pieces([*tokenizer.encode(row["text"]).ids, 2], 1024)
        )
    ]
    assert sum(row[3] for row in actual) >= 0.995 * 1024 * len(
        {row[5] for row in actual}
    )


def test_predicts_languages_of_held_out_documents(spark, docs):
    columns = "doc_id bigint, held_out boolean, lang_pred string, score double"
    actual = collect_sorted_tuples(run(spark, queries.languages, columns))
    assert [doc_id for doc_id, *_ in actual] == sorted(docs)
    assert (
        np.mean(
            [
                lang == docs[doc_id]["lang"]
                for doc_id, held_out, lang, _ in actual
                if held_out
            ]
        )
        >= 0.98
    )


def test_near_duplicates_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_dataset_path('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(
        queries.near_duplicates(spark, get_dataset_path("sf0.01")), expected
    )


def test_nearest_vectors_meet_recall_target(spark):
    columns = "query_id bigint, rank int, vec_id bigint, score double"
    actual = {
        row[::2]
        for row in collect_sorted_tuples(run(spark, queries.nearest_vectors, columns))
    }
    vectors = {
        row["vec_id"]: np.array(row["embedding"]) for row in stored("embeddings")
    }
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id}, key=lambda n: -vectors[query_id] @ vectors[n]
        )[:20]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_query_runs_from_command_line(spark, tmp_path):
    main(
        [
            "line_dedup",
            f"--data-dir={get_dataset_path('sf0.01')}",
            f"--output={tmp_path / 'result'}",
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(stored("documents"))
