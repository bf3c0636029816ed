"""Quality filtering with two fixed rules and robust outlier detection per language and source."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt, struct

from candlewick.llm.arrays import changes, find_equal_runs, hash_ranges, mix64
from candlewick.llm.robust import (
    ConcentrationConfig,
    chi_square_quantile,
    run_concentration_steps,
    median_estimates,
    squared_distance,
)
from candlewick.llm.texts import Spans, TextBatch, map_texts, row_as_struct
from candlewick.operators.lookup import lookup_join_salted
from candlewick.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_stutters",
)

# Maps each feature expression to its resolution, the smallest meaningful difference. The log and
# arcsine square root transforms stabilize the variance of each statistic.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "asin(sqrt(n_symbols / word_chars))": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_letterless_words / n_words))": 0.12,
    "asin(sqrt(n_stutters / n_words))": 0.1,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
}
CONCENTRATION_CONFIG = ConcentrationConfig(resolution=tuple(FEATURES.values()))


def filter_by_quality(docs: DataFrame, confidence: float = 0.9999) -> DataFrame:
    """Return the rows of ``docs`` that :func:`with_verdicts` keeps, unchanged.

    Statistics are recomputed for scoring, which is cheaper than shuffling the texts.
    """
    stats = with_statistics(docs.select(row_as_struct(), "text", "lang", "source"))
    baselines = fit_norms(materialize(stats.drop("row", "text"), "statistics"))
    return with_verdicts(stats, baselines, confidence).filter("kept").select("row.*")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each row's full text. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS`` and
    ``n_capitals`` the letters A to Z. ``n_lines`` counts lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in any
    eight-word window that occurs more than once, ``n_stutters`` words equal to the previous word,
    and ``n_letterless_words`` words made up only of ASCII digits and symbols.
    """
    stats = map_texts(measure, ", ".join(f"{name} BIGINT" for name in STATISTICS))
    rows = docs.drop(*STATISTICS).select(row_as_struct(), stats.alias("found"))
    return rows.select("row.*", "found.*")


def fit_norms(
    stats: DataFrame, config: ConcentrationConfig = CONCENTRATION_CONFIG
) -> DataFrame:
    """Estimate the robust centre and covariance of the ``FEATURES`` per language and source.

    ``stats`` should be a materialized table of statistics. All rows that pass the fixed rules are
    used, including duplicates. A null language or source is treated like any other value. Each
    source is initialized from the estimate for its whole language, so a handful of documents cannot
    define their own baseline.
    """
    features = stats.filter(~_fails_base_rules()).select(
        _group_key(), _feature_vector()
    )
    lang_key = struct("group.lang")
    pooled = features.withColumn("group", lang_key)
    lang_estimates = run_concentration_steps(
        pooled, median_estimates(pooled, config.resolution), config
    )
    groups = features.select("group", lang_key.alias("language")).distinct()
    initial_estimates = lookup_join_salted(
        groups, lang_estimates.toDF("language", "estimate"), "language", "group"
    )
    return run_concentration_steps(
        features, materialize(initial_estimates.drop("language"), "estimates"), config
    )


def with_verdicts(
    stats: DataFrame, baselines: DataFrame, confidence: float = 0.9999
) -> DataFrame:
    """Add ``base_failed``, the Mahalanobis ``distance`` from the row's baseline, and ``kept``.

    A text fails the fixed rules if it has fewer than 20 words (including null or empty text) or if
    more than 30% of its words are in repeated windows. Such rows have no distance. Other rows are
    kept unless they fall outside the ``confidence`` ellipsoid of the fitted normal distribution.
    Each row is evaluated independently, and is kept if ``baselines`` has no entry for its language
    and source.
    """
    output_cols = ("base_failed", "distance", "kept")
    rows = stats.drop(*output_cols).select(
        row_as_struct(), _group_key(), _feature_vector(), _fails_base_rules()
    )
    joined = lookup_join_salted(rows, baselines, "group", spread_by="x", how="left")
    scored = joined.withColumn("distance", sqrt(squared_distance(len(FEATURES))))
    max_distance = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    should_keep = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return scored.withColumn("kept", should_keep).select("row.*", *output_cols)


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed")


def _feature_vector() -> Column:
    return expr(f"if(n_words > 0, array({', '.join(FEATURES)}), NULL)").alias("x")


def measure(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a batch. Words and lines are compared by 64-bit hashes."""
    words, lines = texts.words(), texts.lines()
    has_words = np.searchsorted(words.start, lines.end) > np.searchsorted(
        words.start, lines.start
    )
    lines = Spans(*(column[has_words] for column in lines))
    word_keys, line_keys = (
        hash_ranges(texts.data, spans.start, spans.end) + mix64(spans.text)
        for spans in (words, lines)
    )
    line_order = np.argsort(line_keys)
    is_letter = texts.between("a", "z") | texts.between("A", "Z") | (texts.data >= 0x80)
    has_letter = np.logical_or.reduceat(is_letter, words.start)
    return {
        "n_words": texts.tally(words.text),
        "word_chars": texts.lengths
        - texts.count(texts.is_space() | texts.is_continuation()),
        "n_symbols": texts.count(
            np.any([texts.data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": texts.tally(
            lines.text[line_order[~changes(line_keys[line_order])]]
        ),
        "n_repeat_words": texts.tally(
            words.text[_in_repeated_window(word_keys, words.text)]
        ),
        "n_lines": texts.tally(lines.text),
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_letterless_words": texts.tally(words.text[~has_letter]),
        "n_stutters": texts.tally(words.text[~changes(word_keys)]),
    }


def _in_repeated_window(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any repeated window. ``keys`` must differ between texts."""
    n_windows = max(len(keys) - REPEAT_WINDOW + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift, factor in enumerate(mix64(np.arange(REPEAT_WINDOW)) | 1):
        window_hashes += keys[shift : shift + n_windows] * factor
    valid_starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[REPEAT_WINDOW - 1 :]
    )
    sorted_starts = valid_starts[np.argsort(window_hashes[valid_starts])]
    _, counts = find_equal_runs(window_hashes[sorted_starts])
    repeated_starts = sorted_starts[np.repeat(counts > 1, counts)]
    is_repeated = np.zeros(len(keys), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
