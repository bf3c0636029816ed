"""Synthetic test documents: generated text and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the and ing er on st ou ble wh ly an in".split(),
    "bb": "sch ung ei ge ver keit ü ach en ie be er".split(),
    "cc": "ción ña que ll os mente í ado es do ra ci".split(),
}

# Names that the operators use for intermediate or output columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "row key id group x found size draw cut repeats kept distance n_words estimate copies target "
    "plan nth node root place score secrets ratios length _salt a.b"
).split()


def generate_text(
    seed: object, num_words: int = 120, lang: str = "aa", line_words: int = 15
) -> str:
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    lines = (
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique ones."""
    words = text.split(" ")
    for i in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty or huge texts, and duplicate rows, ids and texts."""
    texts = [None, "", " \t\r\n\x0b\x0c", "\n\n\n", "x", "\0", "12 34", "😀 Ö ß İ\x1c"]
    texts += [
        generate_text("long", 120_000),
        "z" * 200_000,
        "ha " * 30_000,
        generate_text(1),
        generate_text(1),
    ]
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts, 9000)]
    rows += [(9100, generate_text(2), "aa", "web")] * 2 + [
        (9100, generate_text(3), "aa", "web")
    ]
    rows += [
        (None, generate_text(1), "aa", "web"),
        (None, generate_text(4), "aa", "web"),
        (None,) * 4,
    ]
    return [
        *rows,
        (-(2**63), generate_text(5), None, "web"),
        (2**63 - 1, generate_text(6), "aa", None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, ...)`` rows, filling in missing lang and source."""
    return create_df(spark, DOCUMENT_SCHEMA, [(*row, "aa", "web")[:4] for row in rows])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_preserves_conflicting_columns(
    rows: list[dict], replaced: Iterable[str] = ()
) -> None:
    expected = {name: f"my {name}" for name in set(CONFLICTING_COLUMNS) - set(replaced)}
    assert rows and all(row.items() >= expected.items() for row in rows)
