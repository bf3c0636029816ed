"""Readers for the corpus tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` (text length)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings: ``vec_id`` and ``embedding`` (a numeric array)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
