"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer prunes from query plans."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
