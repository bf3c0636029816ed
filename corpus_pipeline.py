"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from candlewick.llm import line_chunks, mixing, near_dedup, quality_rules
from candlewick.llm.queries import build_packing_manifest
from candlewick.llm.tables import read_documents
from candlewick.session import create_session
from candlewick.workspace import materialize_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows
    are treated identically.
    """
    return quality_rules.filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen multi-line chunks and drop documents left empty as a result.

    ``n_chars`` is recomputed if present. Texts that were already null or empty are kept, null ids
    sort last, and duplicate rows are treated identically.
    """
    deduped_df = line_chunks.drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80% of their five-word shingles.

    Rows with a null id or no words are kept without clustering. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to build a larger corpus that matches the source weights.

    A document sampled twice yields two identical rows. A null source forms its own group, texts
    with no words are dropped, and duplicate rows are treated identically.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates and null ids, into 1024-token sequences.

    A null or empty text yields one piece containing only the end-of-document token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(create_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )
