"""Shingle sets, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
shared by two texts cancel when their sketches are XORed, so the remaining bits estimate how many
samples differ. The estimate is most precise when few differ, which suits near-duplicate detection.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from candlewick.llm.arrays import (
    as_lists,
    as_structs,
    changes,
    hash_ranges,
    mix64,
    lengths_to_offsets,
)
from candlewick.llm.texts import TextBatch

SAMPLES = 256
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64
SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, digest STRUCT<high: BIGINT, low: BIGINT>, "
    "sketch ARRAY<BIGINT>, bands ARRAY<BIGINT>"
)


class SimilarityConfig(NamedTuple):
    """The near-duplicate threshold and the parameters for generating and filtering candidates."""

    shingle_words: int
    percent: int
    bands: int
    band_samples: int
    max_sketch_distance: int

    @classmethod
    def of(cls, shingle_words: int, percent: int, miss_rate: float = 1e-5) -> Self:
        """Choose the longest bands with a false negative rate <= ``miss_rate`` at the threshold."""
        if shingle_words < 1 or not 10 <= percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity 10 to 100 percent"
            )
        threshold = min(percent, 99) / 100
        required_bands = {
            n: math.ceil(math.log(miss_rate) / math.log1p(-(threshold**n)))
            for n in range(1, 33)
        }
        band_samples = max(
            n for n, bands in required_bands.items() if n * bands <= SAMPLES
        )
        # Seven standard deviations of sampling error are about five once bit collisions are added.
        max_mismatches = SAMPLES * (1 - threshold) + 7 * math.sqrt(
            SAMPLES * threshold * (1 - threshold)
        )
        distance = SKETCH_BITS / 2 * -math.expm1(-4 * max_mismatches / SKETCH_BITS)
        return cls(
            shingle_words,
            percent,
            required_bands[band_samples],
            band_samples,
            math.ceil(distance),
        )


def estimate_similarity(sketch_distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * sketch_distance / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias), 0)


def compute_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = texts.words()
    lower = texts.data | texts.between("A", "Z").view(np.uint8) << 5
    word_hashes = hash_ranges(lower, words.start, words.end)
    remaining_words = lengths_to_offsets(texts.tally(words.text))[1:][
        words.text
    ] - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for shift in range(1, width):
        shingles = mix64(shingles)
        shingles[:-shift] += word_hashes[shift:] * (remaining_words[:-shift] > shift)
    is_shingle_start = (remaining_words >= width) | changes(words.text)
    shingles = mix64(shingles[is_shingle_start])
    text_indices = words.text[is_shingle_start]
    keys = shingles + mix64(np.arange(len(texts)))[text_indices]
    order = np.argsort(keys)
    distinct_mask = np.empty(len(keys), bool)
    distinct_mask[order] = changes(keys[order])
    return shingles[distinct_mask], texts.tally(text_indices[distinct_mask])


def sign(texts: TextBatch, similarity: SimilarityConfig) -> dict[str, object]:
    """Compute the ``SIGNATURE_SCHEMA`` fields per text. Equal sets have equal 128-bit digests."""
    shingles, sizes = compute_shingle_sets(texts, similarity.shingle_words)
    has_shingles = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][has_shingles]
    digests = np.zeros((2, len(texts)), np.uint64)
    digests[:, has_shingles] = np.add.reduceat(
        [shingles, mix64(shingles)], starts, axis=1
    )

    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = np.zeros((SAMPLES, len(texts)), np.uint64)
    multipliers, shifts = mix64(np.arange(2 * SAMPLES)).astype(np.uint32).reshape(2, -1)
    for i, (multiplier, shift) in enumerate(zip(multipliers | 1, shifts)):
        np.multiply(values, multiplier, out=permuted)
        permuted += shift
        min_hashes[i, has_shingles] = np.minimum.reduceat(permuted, starts)
    samples = mix64(min_hashes.T * SAMPLES + np.arange(SAMPLES, dtype=np.uint64))

    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(texts)
    )[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(texts)) & 1
    banded_samples = samples[:, : similarity.bands * similarity.band_samples]
    band_hashes = banded_samples.reshape(-1, similarity.band_samples).sum(axis=1)
    return {
        "n_shingles": sizes,
        "digest": as_structs(
            high=digests[0].view(np.int64), low=digests[1].view(np.int64)
        ),
        "sketch": as_lists(
            np.packbits(parity).view(np.int64), np.full(len(texts), SKETCH_WORDS)
        ),
        "bands": as_lists(
            band_hashes.view(np.int64), np.full(len(texts), similarity.bands)
        ),
    }
