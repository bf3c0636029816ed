"""Quality scoring tests. All texts are synthetic; low-quality ones are corrupted generated text."""

import pytest

from candlewick.llm import compression_quality
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def make_document_text(doc_id: int) -> str:
    words = generate_text(doc_id, 60 + doc_id % 300).split()
    corrupted_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return (
        generate_text(doc_id, len(words)) if doc_id % 4 else corrupted_texts[doc_id % 3]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [*((n, make_document_text(n)) for n in range(400)), *make_edge_case_rows()],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(400)] * 2
    labels += [(None, 1), (1, None), (2, 7), (555, 0), (9000, 0), (9100, 0), (9100, 1)]
    return compression_quality.fit(
        with_conflicting_columns(docs),
        create_df(spark, LABEL_SCHEMA, labels),
        sample_docs=150,
    )


def test_classifies_unseen_texts(spark, model):
    docs = create_documents_df(
        spark, [(n, make_document_text(n)) for n in range(1000, 1200)]
    )
    scores = collect_sorted_tuples(
        compression_quality.with_scores(docs, model).select("doc_id", "score")
    )
    assert sum((score >= 0.3) == (doc_id % 4 > 0) for doc_id, score in scores) >= 196
    assert sum(score for _, score in scores) / len(scores) == pytest.approx(
        0.75, abs=0.05
    )


def test_detects_low_quality_at_either_end_of_long_text(spark, model):
    good_text, bad_text = generate_text(0, 3000), "### ".join(
        generate_text(1, 9000).split()
    )
    docs = create_documents_df(
        spark, enumerate([good_text, good_text + bad_text, bad_text + good_text])
    )
    scores = collect_sorted_tuples(
        compression_quality.with_scores(docs, model).select("doc_id", "score")
    )
    assert [score > 0.5 for _, score in scores] == [True, False, False]


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    rows = collect_dicts(compression_quality.with_scores(docs, model))
    assert len(rows) == len(make_edge_case_rows())
    assert_preserves_conflicting_columns(rows, replaced=["score"])
    assert all(0 <= row["score"] <= 1 for row in rows)
    texts = [row["text"] or "" for row in rows]
    assert len({(text, row["score"]) for text, row in zip(texts, rows)}) == len(
        set(texts)
    )
    assert compression_quality.with_scores(
        create_documents_df(spark, []), model
    ).isEmpty()


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = create_documents_df(spark, [(n, make_document_text(n)) for n in range(3)])
    model = compression_quality.fit(docs, create_df(spark, LABEL_SCHEMA, labels))
    scores = [
        row["score"]
        for row in collect_dicts(compression_quality.with_scores(docs, model))
    ]
    assert scores == pytest.approx([share] * 3)
