"""Test each corpus pipeline stage on synthetic documents with injected test cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from candlewick.workspace import materialize
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

SINGLE_LINE_TEXT = generate_text("one line", 300, line_words=300)
FOOTER = generate_text("footer", 450)
INJECTED_TEXTS = {
    500: "### ".join(generate_text(500).split()),
    501: generate_text(100, 150),
    502: f"{generate_text(502)}\n{FOOTER}",
    503: f"{generate_text(503)}\n{FOOTER}",
    504: SINGLE_LINE_TEXT,
    505: replace_random_words(SINGLE_LINE_TEXT, 505, 2),
}


@pytest.fixture(scope="module")
def after(spark) -> dict[str, list[dict]]:
    """Return the output rows of each stage, keyed by stage name."""
    clean_rows = [
        (n, generate_text(n, 50 + n), "aa", ("web", "books", "news")[n % 3])
        for n in range(100, 220)
    ]
    docs = create_documents_df(
        spark, [*clean_rows, *INJECTED_TEXTS.items(), *make_edge_case_rows()]
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        results[name] = collect_dicts(docs)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_drops_expected_documents_and_keeps_clean_ones(after):
    filtered_ids, line_dedup_ids, near_dedup_ids = (
        set(ids(rows)) for rows in list(after.values())[:3]
    )
    assert filtered_ids & set(INJECTED_TEXTS) == set(INJECTED_TEXTS) - {500}
    assert filtered_ids - line_dedup_ids == {501, 9012}
    assert line_dedup_ids - near_dedup_ids == {505}
    assert near_dedup_ids >= {*range(100, 220), 9008, 9100, None}


def test_keeps_shared_footer_only_in_first_document(after):
    texts = {row["doc_id"]: row["text"] for row in after["line_dedup"]}
    assert texts[502] == INJECTED_TEXTS[502]
    assert (
        texts[503].startswith(generate_text(503))
        and len(texts[503]) < len(INJECTED_TEXTS[503]) / 2
    )
    assert all(row["n_chars"] == len(row["text"]) for row in after["line_dedup"])


def test_mix_upsamples_documents_and_every_copy_is_packed(after):
    assert_preserves_conflicting_columns(after["source_mix"])
    assert len(after["source_mix"]) > len(after["near_dedup"])
    assert ids([row for row in after["packing"] if row["piece"] == 0]) == ids(
        after["source_mix"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
