"""Read and write relational tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from candlewick.planning import fence
from candlewick.schemas import TIMESTAMP, STORED_BAR

_PROPERTY_PREFIX = "spark.candlewick.jdbc."
_KEY_TYPE = "VARCHAR(1000)"


@dataclass(frozen=True)
class Database:
    """A JDBC database at ``url``, which must be reachable from every executor.

    ``properties`` are JDBC settings such as ``user`` and ``password``. ``connections`` limits
    concurrent connections. Set ``instants_as_micros`` if the database has no time-zone-aware
    timestamp type: timestamps are then stored as epoch microseconds to avoid time zone conversion.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    instants_as_micros: bool = False

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> Database:
        """Create an instance for ``url`` with the session's ``spark.candlewick.jdbc.*`` properties."""
        properties = {
            name.removeprefix(_PROPERTY_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_PROPERTY_PREFIX)
        }
        return cls(
            spark, url, properties, instants_as_micros=url.startswith("jdbc:derby:")
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database in the Spark JVM. Only works in local mode."""
        java_system = spark._jvm.java.lang.System
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls.at(
            spark, f"jdbc:derby:memory:candlewick{uuid.uuid4().hex};create=true"
        )

    def append(self, df: DataFrame, table: str, text_keys: Sequence[str] = ()) -> None:
        """Bulk insert ``df``, creating the table if it does not exist.

        Each task commits its rows in one transaction, so a failed task leaves no partial writes.
        ``text_keys`` are non-null string columns used in filters; they are created as VARCHAR
        because some databases do not support comparisons on their unbounded text type.
        """
        if self.instants_as_micros:
            df = df.withColumns(
                {name: unix_micros(name) for name in _get_timestamp_columns(df.schema)}
            )
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if text_keys:
            column_types = ", ".join(f"{name} {_KEY_TYPE}" for name in text_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def read(
        self, table: str, schema: StructType, split_by: str | None = None
    ) -> DataFrame:
        """Read the columns in ``schema``, in parallel range partitions on ``split_by`` if given.

        Filters on the result are pushed down to the database, with their values safely quoted.
        """
        reader = self.spark.read.options(
            fetchsize=10_000, **self._ranges(table, split_by)
        )
        df = reader.jdbc(self.url, table, properties=dict(self.properties))
        if self.instants_as_micros:
            df = df.withColumns(
                {
                    name: timestamp_micros(name)
                    for name in _get_timestamp_columns(schema)
                }
            )
        return df.select(*schema.names)

    def ticker_history(self, table: str, ticker: str) -> DataFrame:
        """Return one ticker's stored bars, oldest first, pushing the filter down to the database."""
        ticker_filter = col("ticker") == ticker
        bars_df = self.read(table, STORED_BAR, split_by="date_time").filter(
            ticker_filter
        )
        # Some databases ignore trailing spaces in comparisons, so reapply the filter in Spark.
        return fence(bars_df).filter(ticker_filter).orderBy("date_time")

    def _ranges(self, table: str, partition_column: str | None) -> dict[str, str]:
        if partition_column is None:
            return {}
        bounds_query = f'(SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {table}) span'
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        )
        lower_bound, upper_bound = bounds_df.selectExpr(
            "CAST(lo AS STRING)", "CAST(hi AS STRING)"
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.connections),
        }


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if column.dataType == TIMESTAMP]
