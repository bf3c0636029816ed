"""Secret detection using regex rules and formats learned from labelled credentials.

A format is a probabilistic automaton over token shapes, where a shape replaces each character with
its character class. A token is reported if it is much more likely under a credential format than
under the automaton for the corpus's ordinary tokens. A key type seen after ``token =`` can therefore
also be detected outside an assignment.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, length

from candlewick.llm.automata import Automaton, infer
from candlewick.llm.sampling import sample_per_label
from candlewick.llm.texts import TextBatch, map_texts

# Each rule is a regex whose only capture group is the secret, and the secret's minimum length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
ORDINARY = "ordinary"

MIN_TOKEN_CHARS = 16
_PUNCTUATION = b"+/_.-"
# Character classes used in token shapes. All other characters map to themselves.
_CHAR_CLASSES = {
    "9": string.digits,
    "f": string.ascii_lowercase[:6],
    "z": string.ascii_lowercase[6:],
    "F": string.ascii_uppercase[:6],
    "Z": string.ascii_uppercase[6:],
}
_CHAR_CLASS_TABLE = bytes.maketrans(
    "".join(_CHAR_CLASSES.values()).encode(),
    "".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()).encode(),
)
_WORD_OR_NUMBER = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_SECRETS_SCHEMA = """secrets ARRAY<
    STRUCT<kind: STRING, start: BIGINT, value_start: BIGINT, end: BIGINT, bits: DOUBLE>>"""


class _SecretMatch(NamedTuple):
    """The byte range of a match within a batch. The secret spans ``value_start`` to ``end``."""

    kind: str
    start: int
    value_start: int
    end: int


class TokenFormats(NamedTuple):
    """One automaton per kind of credential, and one for ordinary tokens."""

    credentials: dict[str, Automaton]
    ordinary: Automaton

    def evidence(self, token: bytes) -> float:
        """Return the log-likelihood ratio in bits of the best format versus the ordinary model."""
        shape = token.translate(_CHAR_CLASS_TABLE)
        log_likelihoods = [
            automaton.log_likelihood(shape) for automaton in self.credentials.values()
        ]
        return max(log_likelihoods, default=-np.inf) - self.ordinary.log_likelihood(
            shape
        )


def label_tokens(docs: DataFrame) -> DataFrame:
    """Return ``kind`` and ``value`` for each rule match, plus other long tokens as ``ordinary``."""
    extracted = map_texts(
        _extract_labelled_tokens, "tokens ARRAY<STRUCT<kind: STRING, value: STRING>>"
    )
    return docs.select(extracted.alias("found")).select(inline("found.tokens"))


def learn_formats(
    examples: DataFrame,
    sample_size: int = 1000,
    max_chars: int = 256,
    max_kinds: int = 100,
) -> TokenFormats:
    """Infer a format for each ``kind`` of example from its ``value`` column.

    Rows of kind ``ordinary`` are the negative examples. Uses at most ``sample_size`` distinct values
    per kind, each up to ``max_chars`` characters long. Rows with a null kind or value are ignored.
    Raises ``ValueError`` if there are more than ``max_kinds`` kinds.
    """
    valid_examples = examples.select("kind", "value").filter(
        length("value").between(1, max_chars)
    )
    sample = sample_per_label(valid_examples, "kind", sample_size)
    shapes_by_kind = defaultdict(list)
    for row in sample.limit(max_kinds * sample_size + 1).collect():
        shapes_by_kind[row.kind].append(row.value.encode().translate(_CHAR_CLASS_TABLE))
    if len(shapes_by_kind) > max_kinds:
        raise ValueError(f"the examples are of more than {max_kinds} kinds")
    alphabet_size = len(_CHAR_CLASSES) + len(_PUNCTUATION)
    ordinary = infer(shapes_by_kind.pop(ORDINARY, []), alphabet_size)
    return TokenFormats(
        {kind: infer(shapes, alphabet_size) for kind, shapes in shapes_by_kind.items()},
        ordinary,
    )


def with_secrets(
    docs: DataFrame, formats: TokenFormats, min_bits: float = 6
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start``, ``end`` and score in ``bits``.

    Offsets are in code points and ``end`` is exclusive. For an assignment, ``start`` points to the
    name and ``value_start`` to the secret. Matches are sorted by start, then by kind in ``RULES``
    order. Each rule reports its leftmost non-overlapping matches regardless of their score.

    The other candidates are tokens of 16 or more letters, digits and ``+/_.-``, excluding plain
    words, numbers and tokens fully covered by rule matches. Those scoring at least ``min_bits`` are
    reported as ``learned``. Only ``text`` is scanned, and a null or empty text has no matches.
    """
    scan = partial(_scan, formats=formats, min_bits=min_bits)
    return docs.withColumn("secrets", map_texts(scan, _SECRETS_SCHEMA)["secrets"])


def _find_rule_matches(texts: TextBatch) -> list[list[_SecretMatch]]:
    """Return the rule matches for each text."""
    matches_by_text = [[] for _ in range(len(texts))]
    view = memoryview(texts.data)
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern.encode())
        # Prefilter with Arrow, which finds matching texts quickly but does not return offsets.
        for text_idx in np.flatnonzero(pc.match_substring_regex(texts.array, pattern)):
            matches = regex.finditer(
                view, texts.offsets[text_idx], texts.offsets[text_idx + 1]
            )
            valid_matches = (match for match in matches if len(match[1]) >= min_length)
            matches_by_text[text_idx] += [
                _SecretMatch(kind, match.start(), *match.span(1))
                for match in valid_matches
            ]
    return matches_by_text


def _iter_unmatched_tokens(
    texts: TextBatch, matches_by_text: list[list[_SecretMatch]]
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (text index, start offset, bytes) for long tokens not fully covered by rule matches."""
    is_token_char = (
        texts.between("a", "z") | texts.between("A", "Z") | texts.between("0", "9")
    )
    for character in _PUNCTUATION:
        is_token_char |= texts.data == character
    match_mask = bytearray(len(texts.data))
    for _, start, _, end in (match for matches in matches_by_text for match in matches):
        match_mask[start:end] = b"\1" * (end - start)
    runs = texts.runs(is_token_char)
    data = texts.data.tobytes()
    is_long_enough = runs.end - runs.start >= MIN_TOKEN_CHARS
    for text_idx, start, end in zip(
        *(column[is_long_enough].tolist() for column in runs)
    ):
        token = data[start:end].lstrip(b".")
        start = end - len(token)
        token = token.rstrip(b".")
        if (
            len(token) >= MIN_TOKEN_CHARS
            and match_mask.find(0, start, start + len(token)) >= 0
        ):
            yield text_idx, start, token


def _extract_labelled_tokens(texts: TextBatch) -> dict[str, list]:
    matches_by_text = _find_rule_matches(texts)
    data = texts.data.tobytes()
    tokens = [
        [(kind, data[start:end]) for kind, _, start, end in matches]
        for matches in matches_by_text
    ]
    for text_idx, _, token in _iter_unmatched_tokens(texts, matches_by_text):
        tokens[text_idx].append((ORDINARY, token))
    return {"tokens": tokens}


def _scan(texts: TextBatch, formats: TokenFormats, min_bits: float) -> dict[str, list]:
    matches_by_text = _find_rule_matches(texts)
    data = texts.data.tobytes()
    continuations = np.flatnonzero(texts.is_continuation())
    secrets = [[] for _ in range(len(texts))]

    def record_match(text_idx: int, match: _SecretMatch, bits: float) -> None:
        """Record a match with its byte offsets converted to code point offsets.

        Matches are ASCII, so the same shift applies to all offsets of a match.
        """
        text_start = texts.offsets[text_idx]
        shift = (
            text_start
            + continuations.searchsorted(match.start)
            - continuations.searchsorted(text_start)
        )
        secrets[text_idx].append(
            (match.kind, *(position - shift for position in match[1:]), bits)
        )

    for text_idx, matches in enumerate(matches_by_text):
        for match in matches:
            record_match(
                text_idx, match, formats.evidence(data[match.value_start : match.end])
            )
    for text_idx, start, token in _iter_unmatched_tokens(texts, matches_by_text):
        if (
            not _WORD_OR_NUMBER.fullmatch(token)
            and (bits := formats.evidence(token)) >= min_bits
        ):
            record_match(
                text_idx, _SecretMatch(LEARNED, start, start, start + len(token)), bits
            )
    return {
        "secrets": [
            sorted(text_secrets, key=lambda secret: secret[1])
            for text_secrets in secrets
        ]
    }
