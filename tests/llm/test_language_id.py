import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import language_id
from tests.llm.corpus import (
    SYLLABLES,
    assert_preserves_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_ordered_by, collect_dicts


def count_phrases_brute_force(text: str, reference: str) -> int:
    num_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in reference)
        text, num_phrases = text[max(match_length, 1) :], num_phrases + 1
    return num_phrases


def get_language_predictions(spark, texts, languages) -> list[tuple]:
    predictions_df = language_id.with_language(
        create_documents_df(spark, enumerate(texts)), languages
    )
    return collect_ordered_by(predictions_df, ["doc_id"], ["lang_pred", "score"])


@pytest.fixture(scope="module")
def languages(spark):
    doc_counts = {"aa": 300, "bb": 30, "cc": 4}
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    docs = create_documents_df(
        spark, [*rows, *make_edge_case_rows(), (1, "123", "digits")]
    )
    return language_id.fit(with_conflicting_columns(docs), reference_bytes=20_000)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=60))
def test_automaton_phrase_count_matches_brute_force(reference, text):
    padded_bytes = np.frombuffer(text.encode().ljust(60, b"\0"), np.uint8)[:, None]
    model = language_id.build_language_model("xx", reference.encode())
    assert language_id.count_phrases(padded_bytes, model).tolist() == [
        count_phrases_brute_force(text, reference)
    ]


def test_reference_size_is_capped(languages):
    assert [language.name for language in languages] == list(SYLLABLES)
    assert max(language.length for language in languages) == 20_000


def test_identifies_short_unseen_texts_ignoring_case_and_punctuation(spark, languages):
    expected_langs = list(SYLLABLES) * 60
    texts = [
        generate_text(f"unseen {n}", 6, lang) for n, lang in enumerate(expected_langs)
    ]
    noisy_texts = ["!! 12 ".join(text.upper().split()) for text in texts]
    predictions = get_language_predictions(spark, texts + noisy_texts, languages)
    assert [lang for lang, _ in predictions] == expected_langs * 2
    assert predictions[: len(texts)] == predictions[len(texts) :]


def test_prediction_uses_full_text(spark, languages):
    [(lang, score)] = get_language_predictions(
        spark, [generate_text(0, 5000) + generate_text(0, 20_000, "bb")], languages
    )
    assert (lang, score) == ("bb", 1)


def test_edge_case_rows_without_letters_are_undetermined(spark, languages):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (1, "😀 ½ —")])
    )
    rows = collect_dicts(language_id.with_language(docs, languages))
    assert len(rows) == docs.count()
    assert_preserves_conflicting_columns(rows, replaced=["score"])
    for row in rows:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert get_language_predictions(spark, [None], languages) == [("und", 0)]
    assert get_language_predictions(spark, [], languages) == []


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    same_text_docs = create_documents_df(
        spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "yy")]
    )
    assert get_language_predictions(
        spark, [generate_text(2)], language_id.fit(same_text_docs)
    ) == [("yy", 0.5)]
    with pytest.raises(ValueError, match="2 languages"):
        language_id.fit(same_text_docs, max_languages=1)


def test_empty_training_set_predicts_undetermined(spark):
    assert get_language_predictions(
        spark, [generate_text(1)], language_id.fit(create_documents_df(spark, []))
    ) == [("und", 0)]
