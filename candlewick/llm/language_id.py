"""Language identification by cross-parsing.

A text is split greedily into the longest phrases that occur in a language's reference text.
Following Ziv and Merhav (1993), the phrase count times the logarithm of the reference length
estimates the text's cross-entropy with that language, and the language with the lowest estimate is
predicted. A suffix automaton of the reference finds each longest match in one lookup per byte.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from candlewick.llm.arrays import flatten_to_numpy, lengths_to_offsets, expand_ranges
from candlewick.llm.sampling import sample_per_label
from candlewick.llm.texts import TextBatch, map_texts, row_as_struct
from candlewick.workspace import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Reference texts are built from passages of this many characters.
_PASSAGE_CHARS = 128
# Parsing is vectorized across lanes of this many bytes. Phrases never cross a lane boundary.
LANE_BYTES = 256
_SLICE_BYTES = 8 << 20
_PADDING = 0
_EDGES_SCHEMA = (
    "lang STRING, length INT, source ARRAY<INT>, symbol ARRAY<SHORT>, target ARRAY<INT>"
)


class LanguageModel(NamedTuple):
    """A language's suffix automaton as an edge list, and the length of its reference text."""

    name: str
    length: int
    source: np.ndarray
    symbol: np.ndarray
    target: np.ndarray


def fit(
    labelled: DataFrame, reference_bytes: int = 1 << 16, max_languages: int = 256
) -> list[LanguageModel]:
    """Build an automaton for each ``lang`` from at most ``reference_bytes`` of its ``text``.

    The reference is a deterministic sample of passages from any position in many distinct texts.
    Rows with no language or no letters are ignored, and duplicates count once. The model uses about
    25 bytes per reference byte. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    texts = valid_docs.select("lang", xxhash64("text").alias("key"), "text")
    n_passages = 2 * reference_bytes // _PASSAGE_CHARS
    sampled_keys = materialize(
        sample_per_label(texts.drop("text"), "lang", n_passages), "references"
    )
    if (n_languages := sampled_keys.select("lang").distinct().count()) > max_languages:
        raise ValueError(f"{n_languages} languages are more than max_languages")

    passages_col = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = texts.join(broadcast(sampled_keys), ["lang", "key"], "left_semi")
    passages = passages.select("lang", explode(passages_col).alias("text"))
    passages = sample_per_label(
        passages.filter(col("text").rlike(_LETTER)), "lang", n_passages
    )
    by_language = passages.withColumn("key", xxhash64("text")).groupBy("lang")
    models_df = by_language.applyInArrow(
        lambda group: _build_model_table(group, reference_bytes), _EDGES_SCHEMA
    )
    return [
        LanguageModel(
            name.as_py(),
            length.as_py(),
            *(flatten_to_numpy(column.values) for column in edges),
        )
        for name, length, *edges in zip(*models_df.toArrow().sort_by("lang").columns)
    ]


def with_language(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 for each row's whole text.

    Predictions depend only on the text and ignore case, ASCII digits and ASCII punctuation. The
    score is the predicted language's normalized probability, where each extra phrase halves a
    language's odds. Ties go to the name that sorts first. Null texts and texts without letters get
    ``und`` with a score of 0, as do all texts if ``languages`` is empty.
    """
    identify = partial(_identify_languages, languages=languages)
    prediction = map_texts(
        identify, "lang_pred STRING, score DOUBLE", _SLICE_BYTES
    ).alias("found")
    return (
        docs.drop("lang_pred", "score")
        .select(row_as_struct(), prediction)
        .select("row.*", "found.*")
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions in the minimal suffix automaton. The initial state is 0."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            links[last] = links[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions


def build_language_model(name: str, reference: bytes) -> LanguageModel:
    transitions = build_suffix_automaton(reference)
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    source, symbol, target = np.array(edges, np.int32).reshape(-1, 3).T
    return LanguageModel(name, len(reference), source, symbol.astype(np.int16), target)


def count_phrases(lanes: np.ndarray, language: LanguageModel) -> np.ndarray:
    """Count the longest-match phrases in each column of bytes. An unknown byte is one phrase."""
    symbols = np.unique(language.symbol)
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[_PADDING], byte_to_column[symbols] = 0, np.arange(len(symbols)) + 2
    # Each table entry is twice the next state's row offset, plus 1 if it starts a new phrase.
    width = len(symbols) + 2
    dead_state = int(language.target.max(initial=0)) + 1
    entries = 2 * width * language.target
    from_root = language.source == 0
    restart_row = np.full(width, 2 * width * dead_state + 1, np.int32)
    restart_row[byte_to_column[language.symbol[from_root]]] = entries[from_root] + 1
    restart_row[byte_to_column[_PADDING]] -= 1
    transition_table = np.tile(restart_row, dead_state + 1)
    transition_table[language.source * width + byte_to_column[language.symbol]] = (
        entries
    )

    phrase_counts = np.zeros(lanes.shape[1], np.int32)
    entry = np.full(lanes.shape[1], 2 * width * dead_state, np.int32)
    for current_bytes in lanes:
        entry = transition_table.take((entry >> 1) + byte_to_column.take(current_bytes))
        phrase_counts += entry & 1
    return phrase_counts


def _build_model_table(passages: pa.Table, reference_bytes: int) -> pa.Table:
    data, _ = _normalize_texts(TextBatch(passages.sort_by("key")["text"]))
    name, length, *edges = build_language_model(
        passages["lang"][0].as_py(), bytes(data[:reference_bytes])
    )
    columns = [
        [name],
        pa.array([length], pa.int32()),
        *([array.copy()] for array in edges),
    ]
    return pa.table(columns, ["lang", "length", "source", "symbol", "target"])


def _normalize_texts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and text lengths, collapsing ASCII non-letter runs to one space."""
    lower = TextBatch(pc.utf8_lower(texts.strings()))
    is_letter = lower.between("a", "z") | (lower.data >= 0x80)
    follows_letter = np.append(False, is_letter)
    follows_letter[lower.offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    normalized = np.where(is_letter, lower.data, np.uint8(ord(" ")))
    return normalized[keep_mask], lower.lengths - lower.count(~keep_mask)


def _identify_languages(
    texts: TextBatch, languages: list[LanguageModel]
) -> dict[str, np.ndarray]:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    data, lengths = _normalize_texts(texts)
    offsets = lengths_to_offsets(lengths)
    lane_counts = -(-lengths // LANE_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), lane_counts)
    starts = (
        offsets[text_indices]
        + expand_ranges(np.zeros_like(lane_counts), lane_counts) * LANE_BYTES
    )
    lanes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, LANE_BYTES)), LANE_BYTES
    )
    lanes = lanes[starts]
    lanes[np.arange(LANE_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]] = (
        _PADDING
    )
    lanes = np.ascontiguousarray(lanes.T)

    phrase_counts = [
        np.bincount(text_indices, count_phrases(lanes, model), len(texts))
        for model in languages
    ]
    phrase_bits = np.log2([model.length + 1 for model in languages])
    costs = np.array(phrase_counts) * (phrase_bits / phrase_bits.max())[:, None]
    predictions = np.array([model.name for model in languages])[costs.argmin(axis=0)]
    scores = 1 / np.exp2(costs.min(axis=0) - costs).sum(axis=0)
    has_letter = flatten_to_numpy(pc.match_substring_regex(texts.strings(), _LETTER))
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": scores * has_letter,
    }
