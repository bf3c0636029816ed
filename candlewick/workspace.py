"""Utilities for storing intermediate results and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.folders import TemporaryFolder

_scratch_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset and fall back to the temporary folder.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder inside the shared folder and return its path.

    It is removed when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    path = f"{get_shared_folder(spark)}/candlewick-{label}-{uuid.uuid4().hex}"
    folder = TemporaryFolder(spark, path)
    if (scope_folders := _scratch_folders.get()) is not None:
        scope_folders.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    scope_folders: list[TemporaryFolder] = []
    token = _scratch_folders.set(scope_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    The result has no lineage, survives executor loss and has accurate size statistics, so
    downstream joins are planned from its actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame, label: str) -> DataFrame:
    """:func:`materialize` a small result of large shuffles and clean up the shuffle files.

    The files would otherwise occupy executor disk space until a later garbage collection.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = rows.sparkSession.conf
    previous_value = conf.get(cleanup_key)
    conf.set(cleanup_key, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(cleanup_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    # Each action gets its own copy of the caller's job group and other thread-local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
