"""Helpers for building small inputs and comparing results."""

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick import tuning
from candlewick.schemas import INPUT_TABLES

# Force the large-input code paths on small tables: split series into blocks and disable
# size-based broadcasts.
LARGE_INPUT_CONF = {
    tuning.SMALL_INPUT_BYTES.name: "0",
    tuning.BLOCK_ROWS.name: "23",
    tuning.BROADCAST_BYTES.name: "0",
    tuning.NARROWING_RATIO.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_dataset_path(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def to_price(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. IDs default to the row index, other columns to null."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    first_col = schema.names[0]
    records = [
        {first_col: n, **row} if first_col.endswith("_id") else row
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_TABLES[name])


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return _to_arrow(data).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted((tuple(row.values()) for row in collect_dicts(data)), key=_sort_key)


def collect_ordered_by(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the ``order_by`` columns."""
    sorted_rows = sorted(
        collect_dicts(df), key=lambda row: [row[name] for name in order_by]
    )
    return [tuple(row[name] for name in columns) for row in sorted_rows]


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, inputs: Sequence
) -> list:
    """Evaluate ``expression`` for each input. Pass tuples for a multi-column schema."""
    rows = [
        (n, *row) if isinstance(row, tuple) else (n, row)
        for n, row in enumerate(inputs)
    ]
    result_df = create_df(spark, f"n INT, {schema}", rows).withColumn(
        "result", expression
    )
    return [result for (result,) in collect_ordered_by(result_df, ["n"], ["result"])]


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, allowing for floating-point error from summation order."""
    assert len(actual) == len(expected)
    for index, (row, expected_row) in enumerate(zip(actual, expected)):
        assert len(row) == len(expected_row)
        assert all(
            map(_values_match, row, expected_row)
        ), f"row {index}:\n{row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Patch ``DataFrame.write`` in all threads to call ``watch`` before each write."""
    original_write = ClassicDataFrame.write

    def patched_write(df: DataFrame) -> DataFrameWriter:
        watch(df)
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(patched_write)):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert columns(actual_table) == columns(expected_table)
    assert_close(
        collect_sorted_tuples(actual_table), collect_sorted_tuples(expected_table)
    )


def columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in arrow_table.schema]


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares doubles last, so rounding error does not drive the order."""
    exact = [
        (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
    ]
    doubles = [(1, v) if v == v else (2, 0) for v in row if isinstance(v, float)]
    return exact, [value is not None for value in row], doubles


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
