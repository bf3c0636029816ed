"""Predefined queries that take ``(spark, data_dir)`` and run a corpus operator on a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from candlewick.llm import (
    compression_quality,
    language_id,
    line_chunks,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    substring_dedup,
    tokens,
)
from candlewick.llm.tables import read_documents, read_embeddings, read_labels
from candlewick.workspace import materialize


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality based on which dictionary compresses it better."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = compression_quality.fit(
        docs, read_labels(spark, data_dir).filter(~held_out())
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = compression_quality.with_scores(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    doc_sizes = materialize(mixing.with_sizes(docs).drop("text"), "sizes")
    mixed = mixing.with_copies(
        doc_sizes, mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus from each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using the rules and formats learned from their matches."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    formats = secret_scan.learn_formats(secret_scan.label_tokens(docs))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secret_scan.with_secrets(docs, formats).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_secrets(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers within its language and source."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    stats = materialize(quality_rules.with_statistics(docs).drop("text"), "statistics")
    scored = quality_rules.with_verdicts(stats, quality_rules.fit_norms(stats))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap of 50 bytes or more with earlier ones, and hash the rest."""
    return substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 1024-token sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokens.tokenize_into_pieces(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by which reference text parses it into the fewest phrases."""
    docs = read_documents(spark, data_dir)
    model = language_id.fit(docs.filter(~held_out()))
    predictions = language_id.with_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return near_dedup.find_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for each embedding with an id divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return neighbours.find_approximate_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors
    )
