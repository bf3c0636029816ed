"""Size estimates for choosing a query plan, a repartitioning helper and an optimization barrier."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from candlewick.tuning import NARROWING_RATIO, SHUFFLE_PARTITIONS, SMALL_INPUT_BYTES

PARSE_BYTES_PER_TASK = 192 << 10
STORED_BYTES_PER_ROW = 24


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the files and caches that ``rows`` is computed from."""
    leaves = _get_optimized_plan(rows).collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` fits in a single task, making skew irrelevant."""
    return estimate_input_bytes(rows) < SMALL_INPUT_BYTES.of(rows)


def should_prefilter(table: DataFrame, batch: DataFrame) -> bool:
    """Return whether ``table`` is large enough relative to ``batch`` to be worth prefiltering."""
    if is_small(table):
        return False
    table_bytes = estimate_input_bytes(table)
    batch_bytes = _estimate_plan_bytes(_get_optimized_plan(batch))
    if batch_bytes > table_bytes:
        # The optimizer assumes a worst-case size for sources without statistics, such as Kafka.
        batch_bytes = batch.count() * STORED_BYTES_PER_ROW
    return table_bytes >= NARROWING_RATIO.of(table) * batch_bytes


def estimate_task_count(rows: DataFrame) -> int:
    """Choose a task count for work that is much more expensive than its input size suggests."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores if is_small(rows) else max(cores, SHUFFLE_PARTITIONS.of(rows))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize costly parsing; large inputs are already split."""
    if rows.isStreaming or not is_small(rows):
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, estimate_input_bytes(rows) // PARSE_BYTES_PER_TASK)
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def fence(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier so that every column is computed exactly once.

    The optimizer inlines a column's expression into each filter that uses it, and compiles a long
    chain of projections into one method too large for the JIT. It does neither across a generator.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def _get_optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan: JavaObject) -> int:
    """Return the optimizer's size estimate, which the PySpark API does not expose."""
    return int(str(plan.stats().sizeInBytes()))
