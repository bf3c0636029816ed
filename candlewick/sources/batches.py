"""Parquet tables written in numbered batches, so that jobs can safely restart at any point.

Each write attempt goes to a new directory, which is committed once Spark writes ``_SUCCESS``.
Writes are idempotent: committed batches are skipped, and nothing is overwritten or deleted. A job
that retries batch N can therefore read the snapshot from before N and produce the same result.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from candlewick.functions.times import utc_month
from candlewick.operators.ranking import top_n_per_group
from candlewick.schemas import TIMESTAMP, INT, LONG, MONTH_COLUMN, STRING, build_schema
from candlewick.sources.folders import Folder
from candlewick.sources.tables import empty_table

# Batch ID for a table's initial load; streaming batch IDs start at 0.
SEED_BATCH = -1
# Tiered compaction merges this many batches into one directory, then this many of those, and so on.
FOLD_WIDTH = 16

_PART_NAME = re.compile(r"batch_(-?\d+)_(-?\d+)_[0-9a-f]+")

# Filters stored rows on their key columns, and on the month partition column if there is one.
Transform = Callable[[DataFrame], DataFrame]


class _BatchPart(NamedTuple):
    first: int
    last: int
    name: str


class BatchTable:
    """An append-only table with a single writer. It need not exist before its first batch.

    If ``series`` names an identifier and a timestamp column, each batch is partitioned by UTC month
    and sorted by both columns, so that scans filtered by identifier and date can skip other data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        series: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._series = list(series)
        self._file_schema = schema
        self._folder = Folder(spark, path)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with a copy of ``df``, unless the table already exists."""
        if not self.exists():
            self.write(df, SEED_BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. All earlier batches must be final."""
        if not self.has(batch_id):
            self._fold_before(batch_id)
            self._write_part(self._for_storage(df, batch_id), batch_id, batch_id)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._parts(before))

    def has(self, batch_id: int) -> bool:
        return any(part.first <= batch_id <= part.last for part in self._parts())

    def next_batch_id(self) -> int:
        return max((part.last + 1 for part in self._parts()), default=0)

    def read(
        self, before: int | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``; ``only`` filters the scan."""
        return self._current(self._parts(before), only).select(*self.schema.names)

    def read_by_month(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include the month column, if any, to allow partition pruning."""
        columns = (
            [*self.schema.names, MONTH_COLUMN] if self._series else self.schema.names
        )
        return self._current(self._parts(before)).select(*columns)

    def verify(self) -> None:
        """Read every stored value to fail fast on corrupt files."""
        self._scan(self._parts()).write.format("noop").mode("overwrite").save()

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        parts = self._parts(before=batch_id + 1, since=batch_id)
        return self._current(parts).select(*self.schema.names)

    def folded_folders(self) -> list[str]:
        """List the superseded directories, such as compacted ones, that a retention job may delete."""
        active_parts = self._parts()
        return [
            f"{self.path}/{part.name}"
            for part in self._attempts()
            if part not in active_parts
            and any(p.first <= part.first and part.last <= p.last for p in active_parts)
        ]

    def _for_storage(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    def _combined(self, parts: Sequence[_BatchPart]) -> DataFrame:
        """Return the rows to retain when compacting ``parts``."""
        return self._scan(parts)

    def _current(
        self, parts: Sequence[_BatchPart], only: Transform | None = None
    ) -> DataFrame:
        return only(self._scan(parts)) if only else self._scan(parts)

    def _scan(self, parts: Sequence[_BatchPart]) -> DataFrame:
        schema = (
            build_schema(self._file_schema, **{MONTH_COLUMN: INT})
            if self._series
            else self._file_schema
        )
        if not parts:
            return empty_table(self.spark, schema)
        # Spark would otherwise require all month partitions to share the same base path.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*[f"{self.path}/{part.name}" for part in parts])

    def _attempts(self) -> list[_BatchPart]:
        matches = filter(None, map(_PART_NAME.fullmatch, self._folder.names()))
        return [_BatchPart(int(match[1]), int(match[2]), match[0]) for match in matches]

    def _parts(
        self, before: int | None = None, since: int = SEED_BATCH
    ) -> list[_BatchPart]:
        """Return the fewest committed parts that cover each batch in the range once, in order."""
        selected_parts: list[_BatchPart] = []
        for part in sorted(
            self._attempts(), key=lambda part: (part.first, -part.last, part.name)
        ):
            in_range = part.first >= since and (before is None or part.last < before)
            if in_range and self._folder.holds(f"{part.name}/_SUCCESS"):
                selected_parts.append(part)
                since = part.last + 1
        return selected_parts

    def _write_part(
        self, df: DataFrame, first_batch_id: int, last_batch_id: int
    ) -> None:
        cast_exprs = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
            for f in self._file_schema
        ]
        writer = self._writer(df.selectExpr(*cast_exprs))
        writer.parquet(
            f"{self.path}/batch_{first_batch_id}_{last_batch_id}_{uuid.uuid4().hex[:12]}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._series:
            return df.write
        # Rebalancing splits large month partitions across tasks and writes one file per small one.
        rebalanced_df = df.withColumn(MONTH_COLUMN, utc_month(self._series[-1])).hint(
            "rebalance", MONTH_COLUMN
        )
        return rebalanced_df.sortWithinPartitions(
            MONTH_COLUMN, *self._series
        ).write.partitionBy(MONTH_COLUMN)

    def _fold_before(self, batch_id: int) -> None:
        """Compact earlier batches so that reading n batches opens O(log n) directories."""
        num_batches = 1
        while batch_id > 0 and batch_id % (num_batches * FOLD_WIDTH) == 0:
            num_batches *= FOLD_WIDTH
        parts = (
            self._parts(before=batch_id, since=batch_id - num_batches)
            if num_batches > 1
            else []
        )
        if len(parts) > 1:
            self._write_part(
                self._combined(parts).hint("rebalance"),
                batch_id - num_batches,
                batch_id - 1,
            )


class UpsertTable(BatchTable):
    """A merge-on-read table that returns one row per ``key``, from the latest batch to write it.

    A batch contains only changed rows, one per key, so upsert cost scales with the batch size.
    An optional ``action`` column records the change type; ``deleted`` is a tombstone for the key.
    If the last key column is a timestamp, the key is also used as the table's ``series``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(
            spark, path, schema, key if schema[key[-1]].dataType == TIMESTAMP else ()
        )
        self.key = list(key)
        self._file_schema = build_schema(schema, action=STRING, batch_id=LONG)

    def read_with_actions(self, batch_id: int) -> DataFrame:
        """Read the snapshot after a batch with its ``action`` on each row, or ``kept`` if none."""
        return self._current(self._parts(before=batch_id + 1)).selectExpr(
            *self.schema.names, f"if(batch_id = {batch_id:d}, action, 'kept') AS action"
        )

    def _for_storage(self, df: DataFrame, batch_id: int) -> DataFrame:
        action_expr = "action" if "action" in df.columns else "'written' AS action"
        return df.selectExpr(
            *self.schema.names, action_expr, f"{batch_id:d} AS batch_id"
        )

    def _combined(self, parts: Sequence[_BatchPart]) -> DataFrame:
        # The oldest part holds most of the data, so use an anti-join to avoid ranking its rows.
        base_df = self._scan(parts[:1])
        if len(parts) < 2:
            return base_df
        updates_df = self._scan(parts[1:])
        latest_df = (
            updates_df
            if len(parts) == 2
            else top_n_per_group(updates_df, self.key, [desc("batch_id")])
        )
        return base_df.join(updates_df, self.key, "left_anti").unionByName(latest_df)

    def _current(
        self, parts: Sequence[_BatchPart], only: Transform | None = None
    ) -> DataFrame:
        if only is None:
            df = self._combined(parts)
        else:
            df = only(self._scan(parts))
            if len(parts) > 1:
                df = top_n_per_group(df, self.key, [desc("batch_id")])
        return df.filter("action != 'deleted'")
