"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

Document = tuple[int | None, str | None]

_SECRET_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def compute_text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in duplicate 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    duplicate_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def find_secrets_by_rules(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def without_repeats(docs: Iterable[Document], window_size: int = 50) -> list[tuple]:
    """Deduplicate substrings across documents.

    Returns each document's id, size, removed ranges and remaining bytes, ordered by id.
    """
    results, seen_windows = [], set()
    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))
    for doc_id, rows in groupby(sorted_docs, lambda doc: doc[0]):
        doc_windows = set()
        for _, text in rows:
            data = (text or "").encode()
            windows = [
                data[i : i + window_size] for i in range(len(data) - window_size + 1)
            ]
            duplicate_mask = bytearray(len(data))
            for i, window in enumerate(windows if doc_id is not None else []):
                if window in seen_windows:
                    duplicate_mask[i : i + window_size] = b"\1" * window_size
            doc_windows.update(windows)
            removed_ranges = [
                match.span() for match in re.finditer(b"\1+", duplicate_mask)
            ]
            remaining_bytes = b"".join(
                data[slice(*match.span())]
                for match in re.finditer(b"\0+", duplicate_mask)
            )
            results.append((doc_id, len(data), removed_ranges, remaining_bytes))
        seen_windows |= doc_windows
    return results


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(
    docs: Sequence[Document], width: int, min_jaccard_pct: int = 80
) -> dict[int, int]:
    """Map each id to the smallest id in its component. Only pairs sharing a shingle can link."""
    doc_shingles = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in docs
        if doc_id is not None
    ]
    parents = {doc_id: doc_id for doc_id, _ in doc_shingles}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_index, (doc_id, shingles) in enumerate(doc_shingles):
        for other_index, overlap in Counter(
            i for shingle in shingles for i in inverted_index[shingle]
        ).items():
            other_id, other_shingles = doc_shingles[other_index]
            if 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(other_shingles) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    return {doc_id: find_root(doc_id) for doc_id in parents}


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget_ratio: float = 1.5, max_epochs: float = 2
) -> dict:
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while pending_sources := sizes.keys() - targets.keys():
        total_weight = sum(weights[source] for source in pending_sources)
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in pending_sources
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending_sources
            if allocations[s] > max_epochs * sizes[s]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


def split_into_pieces(
    token_ids: Sequence[int], capacity: int
) -> list[tuple[int, list[int]]]:
    """Return each piece's offset and tokens. Splits from the end so only the first can be short."""
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (max(end - capacity, 0), list(token_ids[max(end - capacity, 0) : end]))
        for end in ends
    ]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)
