import random
from collections import Counter
from itertools import accumulate

import pytest

from candlewick.llm import mixing
from candlewick.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_INPUT_CONF,
    create_df,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)

# Sorted by code point, nulls last.
DOCS_PER_SOURCE = {"": 3, "B": 400, "a": 900, "b": 40, "￿": 200, "😀": 1, None: 300}


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (n, "w " * rng.randrange(60), "aa", source) for n, source in enumerate(sources)
    ]
    return materialize(
        mixing.with_sizes(create_documents_df(spark, rows)).drop("text"), "test"
    )


def run_mixing(sized_df, weights=None, **options) -> list[dict]:
    plan = mixing.plan_mix(
        sized_df, weights or mixing.assign_cyclic_weights(sized_df), **options
    )
    return sorted(
        collect_dicts(mixing.with_copies(sized_df, plan)), key=lambda row: row["draw"]
    )


def test_sampling_threshold_minimizes_target_error_per_source(sized):
    rows = run_mixing(sized)
    rows_by_source = {
        name: [row for row in rows if row["source"] == name] for name in DOCS_PER_SOURCE
    }
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(DOCS_PER_SOURCE, [3, 1, 2] * 3))
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for name, source_rows in rows_by_source.items():
        size, target = sizes[name], targets[name]
        assert all(
            (r["source_size"], r["target"]) == (size, pytest.approx(target))
            for r in source_rows
        )
        cumulative_sizes = accumulate(
            (row["size"] for row in source_rows * 2), initial=0
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) == pytest.approx(
            min(abs(n - target) for n in cumulative_sizes)
        )
        assert max(row["copies"] for row in source_rows) <= 2


def test_mix_is_independent_of_buckets_and_query_plan_and_monotonic_in_budget(
    spark, sized
):
    baseline = run_mixing(sized)
    with settings(spark, LARGE_INPUT_CONF):
        assert run_mixing(sized.repartition(3), buckets=16) == baseline
    smaller_mix = run_mixing(sized, budget=0.4)
    assert smaller_mix != baseline and all(
        a["copies"] <= b["copies"] for a, b in zip(smaller_mix, baseline)
    )


def test_excludes_unweighted_sources_even_with_remaining_budget(spark, sized):
    weights = create_df(
        spark, "source STRING, weight INT", [("b", 1), ("a", 0), ("B", None), ("?", 5)]
    )
    sampled = {
        (row["source"], row["copies"])
        for row in run_mixing(sized, weights)
        if row["copies"]
    }
    assert sampled == {("b", 2)}


def test_edge_case_rows_are_sampled_unchanged_once_or_twice(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    actual = collect_dicts(mixing.mix(docs, mixing.assign_cyclic_weights(docs)))
    assert_preserves_conflicting_columns(actual)
    sampled_counts = Counter(tuple(row.values())[:4] for row in actual)
    nonblank_counts = Counter(
        row for row in make_edge_case_rows() if brute_force.words(row[1])
    )
    assert sampled_counts.keys() == nonblank_counts.keys()
    assert {sampled_counts[row] / count for row, count in nonblank_counts.items()} == {
        1,
        2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = create_documents_df(spark, rows)
    assert (
        collect_sorted_tuples(mixing.mix(docs, mixing.assign_cyclic_weights(docs)))
        == []
    )
