"""Read and write CSV exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.sources.folders import Folder
from candlewick.sources.tables import empty_table

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Unquoted empty fields always read as null; a non-empty nullValue preserves quoted empty strings.
_READ_OPTIONS = {"multiLine": "true", "nullValue": "\0"}


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as a directory of CSV files with headers; ``mode`` is Spark's save mode."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with ``schema``, or return an empty DataFrame if the path is missing."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **_READ_OPTIONS).csv(path)
