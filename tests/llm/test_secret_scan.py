"""Secret scanning tests. All credentials are fake and made from random characters."""

import itertools
import random
import string

import pytest

from candlewick.llm import automata, secret_scan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_ordered_by, collect_dicts


def make_fake_key(seed: int) -> str:
    rng = random.Random(seed)
    if seed % 2:
        return "xyz_" + "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    return "-".join(
        "".join(rng.choices("0123456789ABCDEF", k=n)) for n in (8, 4, 4, 12)
    )


def get_secret_spans(row: dict) -> list[tuple]:
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["secrets"]
    ]


@pytest.fixture(scope="module")
def formats(spark):
    benign_templates = [
        "docs.example.com/guide/page_{}.html",
        "get_user_profile_v{}",
        "2024-01-02T10.{}Z",
    ]
    texts = [
        f"{generate_text(n)} {benign_templates[n % 3].format(n)} api_key = '{make_fake_key(n)}'"
        for n in range(600)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    return secret_scan.learn_formats(secret_scan.label_tokens(docs))


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)

    def sample_repeat_count() -> int:
        return next(n for n in itertools.count() if rng.random() < 0.4)

    automaton = automata.infer(
        [b"k" + b"ab" * sample_repeat_count() for _ in range(3000)], alphabet_size=3
    )
    assert len(automaton.moves) == 3
    assert 2 ** automaton.log_likelihood(b"kabab") == pytest.approx(
        0.6 * 0.6 * 0.4, rel=0.1
    )
    assert automaton.log_likelihood(b"k" + b"ab" * 20) > automaton.log_likelihood(
        b"kba"
    )
    sequences = (
        bytes(symbols)
        for n in range(10)
        for symbols in itertools.product(b"kab", repeat=n)
    )
    assert (
        0.9
        < sum(2 ** automaton.log_likelihood(sequence) for sequence in sequences)
        <= 1
    )


def test_formats_learned_from_assignments_detect_standalone_keys(spark, formats):
    keys = [make_fake_key(n) for n in range(1000, 1100)]
    benign_text = "see docs.example.com/guide/page_7.html, get_user_profile_v9 or 1234567890123456"
    texts = [
        f"Ö😀 {key}. {benign_text} {generate_text(key).upper()} {generate_text(key)}"
        for key in keys
    ]
    actual = collect_dicts(
        secret_scan.with_secrets(create_documents_df(spark, enumerate(texts)), formats)
    )
    hits = [
        get_secret_spans(row) == [("learned", 3, 3 + len(keys[row["doc_id"]]))]
        for row in actual
    ]
    assert sum(hits) >= 97
    assert all(hit or not row["secrets"] for hit, row in zip(hits, actual))


def test_rules_report_match_and_value_offsets_in_code_points(spark, formats):
    texts = ["é Token: '" + "0a" * 12 + "'", "token=token:abcdefgh"]
    texts += ["AKIA" + "Z" * 15, "ſecret=abcdefg"]
    result_df = secret_scan.with_secrets(
        create_documents_df(spark, enumerate(texts)), formats, min_bits=1e9
    )
    findings_by_doc = collect_ordered_by(result_df, ["doc_id"], ["secrets"])
    assert [
        [tuple(finding.values())[:4] for finding in findings]
        for (findings,) in findings_by_doc
    ] == [
        [("assign", 2, 10, 34), ("hex", 10, 10, 34)],
        *[[]] * 3,
    ]


def test_rules_match_reference_regexes_on_random_and_edge_case_texts(spark, formats):
    rng = random.Random(2)
    fragments = [
        "password",
        "PassWD",
        "api_key",
        "APIKEY",
        "token",
        "secret",
        "AKIA",
        "A1B2C3D4",
    ]
    fragments += ["0123456789ab", "x.y-z", *"\"'  ==::\né😀K"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(1500)]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate([*texts, "0f" * 50_000]), *make_edge_case_rows()]
        )
    )
    actual = collect_dicts(secret_scan.with_secrets(docs, formats))
    assert len(actual) == docs.count()
    assert_preserves_conflicting_columns(actual, replaced=["secrets"])
    for row in actual:
        rule_spans = [
            span for span in get_secret_spans(row) if span[0] in secret_scan.RULES
        ]
        assert rule_spans == brute_force.find_secrets_by_rules(row["text"])
    assert {kind for row in actual for kind, _, _ in get_secret_spans(row)} >= set(
        secret_scan.RULES
    )


def test_only_rules_detect_secrets_without_training_credentials(spark):
    empty_examples = secret_scan.label_tokens(create_documents_df(spark, []))
    examples = empty_examples.union(
        create_df(spark, "kind STRING, value STRING", [(None, "x"), ("a", None)])
    )
    formats = secret_scan.learn_formats(examples)
    docs = create_documents_df(spark, [(1, f"{make_fake_key(1)} secret=abcdef")])
    assert [
        get_secret_spans(row)
        for row in collect_dicts(secret_scan.with_secrets(docs, formats))
    ] == [[("assign", 37, 50)]]
    assert secret_scan.with_secrets(create_documents_df(spark, []), formats).isEmpty()
