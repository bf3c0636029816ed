"""A quality classifier that compares how well two Zstandard dictionaries compress a text.

The log odds that a text is good are a weighted difference of its two compression ratios. The
weights are calibrated separately, because highly repetitive text compresses to almost nothing with
either dictionary, which makes the unweighted difference uninformative.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from candlewick.llm.sampling import sample_per_label
from candlewick.llm.texts import TextBatch, map_texts, row_as_struct
from candlewick.workspace import materialize

# Texts are compressed in passages of this size. In longer passages, back-references to the text
# itself would outweigh dictionary matches.
PASSAGE_SIZE = 512
FOLDS = 3
_LEVEL = 3
# Per-frame overhead, subtracted because it would otherwise dominate very short texts.
_FRAME_BYTES = 9
# Ratios are smoothed with this many bytes of typical text, since short texts give noisy estimates.
_PRIOR_BYTES = 128
_MIN_TRAINING_BYTES = 1 << 14
# Short segments make the dictionaries capture style rather than whole blocks of boilerplate.
_SEGMENT_BYTES = 16

# The dictionaries trained on bad and good text, in that order.
Dictionaries = tuple[bytes, bytes]


class QualityModel(NamedTuple):
    """Two dictionaries and the logistic model that maps compression ratios to a probability."""

    dictionaries: Dictionaries
    typical_ratios: tuple[float, float]
    bad_weight: float
    good_weight: float
    intercept: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 2000,
    sample_passages: int = 4000,
    dictionary_bytes: int = 1 << 14,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample_docs`` documents are sampled per class, and each class's dictionary is trained
    on at most ``sample_passages`` of their passages. The logistic model is fitted on out-of-fold
    compression ratios of whole texts, reweighted to the original class proportions.

    Other labels and null ids are ignored, duplicate labels count once, and a document with both
    labels counts in both classes. Unless both classes occur, all texts get the same score: the
    smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    sampled_labels = sample_per_label(
        valid_labels.join(docs, "doc_id", "left_semi"), "quality", sample_docs
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        *sampled_labels.columns
    )
    examples = examples.agg(F.max("text").alias("text"))
    # Assign folds by text hash so that duplicates cannot leak between training and held-out data.
    examples = materialize(
        examples.withColumn("fold", pmod(xxhash64("text"), FOLDS)), "texts"
    )

    passages_col = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_SIZE}}}"), 0)
    passages = examples.select(
        "quality", "fold", explode(passages_col).alias("passage")
    )
    passages = sample_per_label(passages, "quality", sample_passages)
    passages = sorted(passages.select(xxhash64("passage"), *passages.columns).collect())

    def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
        train_rows = [row for row in passages if row.fold != held_out_fold]
        bad, good = (
            [row.passage.encode() for row in train_rows if row.quality == q]
            for q in (0, 1)
        )
        return _train_dictionary(bad, dictionary_bytes), _train_dictionary(
            good, dictionary_bytes
        )

    scored_rows = []
    for fold in range(FOLDS):
        held_out = examples.filter(col("fold") == fold)
        sizes_df = held_out.select(
            _compressed_sizes(train_dictionaries(fold)), "quality", "population"
        )
        scored_rows += sizes_df.select("sizes.*", "quality", "population").collect()
    *sizes, lengths, qualities, populations = np.reshape(sorted(scored_rows), (-1, 5)).T
    typical_ratios = (
        np.median(sizes / np.maximum(lengths, 1), axis=1).tolist()
        if scored_rows
        else [0.0, 0.0]
    )
    coefs = _calibrate(
        *_compression_ratios(sizes, lengths, typical_ratios), qualities, populations
    )
    return QualityModel(train_dictionaries(None), tuple(typical_ratios), *coefs)


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that each row's whole text is good.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    is scored using the median compression ratios of the labelled texts.
    """
    *sizes, length = (col("sizes")[name] for name in ("bad", "good", "length"))
    bad_ratio, good_ratio = _compression_ratios(sizes, length, model.typical_ratios)
    log_odds = (
        model.bad_weight * bad_ratio - model.good_weight * good_ratio + model.intercept
    )
    sizes_df = docs.drop("score").select(
        row_as_struct(), _compressed_sizes(model.dictionaries)
    )
    return sizes_df.select("row.*", (1 / (1 + exp(-log_odds))).alias("score"))


def _compression_ratios[T: (Column, np.ndarray)](
    sizes: Sequence[T], length: T, priors: Sequence
) -> list[T]:
    """Return compressed bytes per input byte, smoothed towards the prior ratios."""
    smoothed_length = length + _PRIOR_BYTES
    return [
        (size + _PRIOR_BYTES * prior) / smoothed_length
        for size, prior in zip(sizes, priors)
    ]


def _compressed_sizes(dictionaries: Dictionaries) -> Column:
    """Return a struct of the text's compressed sizes (``bad``, ``good``) and byte ``length``."""
    compress = partial(_compress, dictionaries=dictionaries)
    return map_texts(compress, "bad DOUBLE, good DOUBLE, length BIGINT").alias("sizes")


def _compress(texts: TextBatch, dictionaries: Dictionaries) -> dict[str, np.ndarray]:
    view = memoryview(texts.data)
    bounds = list(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()))

    def compute_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            _LEVEL, zstd_dict, write_dict_id=False
        ).compress
        totals = np.zeros(len(texts))
        for i, (start, end) in enumerate(bounds):
            offsets = range(start, end, PASSAGE_SIZE)
            totals[i] = sum(
                len(compress(view[pos : min(pos + PASSAGE_SIZE, end)]))
                for pos in offsets
            )
        return totals - _FRAME_BYTES * np.ceil(texts.lengths / PASSAGE_SIZE)

    bad_sizes, good_sizes = map(compute_sizes, dictionaries)
    return {"bad": bad_sizes, "good": good_sizes, "length": texts.lengths}


def _train_dictionary(passages: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw passages if there is too little data."""
    if sum(map(len, passages)) < _MIN_TRAINING_BYTES:
        return b"".join(passages)[:size]
    dictionary = zstandard.train_dictionary(
        size, passages, k=_SEGMENT_BYTES, d=6, level=_LEVEL
    )
    return dictionary.as_bytes()


def _calibrate(
    bad_ratios: np.ndarray,
    good_ratios: np.ndarray,
    labels: np.ndarray,
    populations: np.ndarray,
) -> list[float]:
    """Fit the weights and intercept by Platt scaling, whose smoothed targets keep them finite."""
    is_good = labels == 1
    class_sizes = np.where(is_good, is_good.sum(), (~is_good).sum())
    if is_good.all() or not is_good.any():
        return [0.0, 0.0, float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))]
    targets = np.where(is_good, class_sizes + 1, 1) / (class_sizes + 2)
    sample_weights = populations / class_sizes
    features = np.column_stack([bad_ratios, -good_ratios, np.ones(len(labels))])

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(3)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        step = (
            np.linalg.pinv(hessian) @ features.T @ (sample_weights * (targets - probs))
        )
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return coefs.tolist()
