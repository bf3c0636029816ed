"""Backfill missing bars in the live store from downloaded vendor files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    now,
    substr,
    timestamp_seconds,
    unix_date,
)

from candlewick.functions.times import SECONDS_PER_DAY
from candlewick.operators import conform, merge, vendor
from candlewick.schemas import BAR_KEY
from candlewick.sources.store import BarStore
from candlewick.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

# The source column of a backfilled bar is this prefix followed by the file ID.
FILE_SOURCE_PREFIX = "file:"


def backfill(files: DataFrame, store: BarStore) -> tuple[DataFrame, DataFrame]:
    """Insert bars missing from the store and recompute the affected indicators.

    Each ticker uses the files from its highest-priority feed that has bars. Bars are timestamped
    at midnight UTC and deduplicated per ticker and day, keeping the earliest fetched. Returns the
    key and ``file_id`` of each inserted bar, and the invalid files (empty or missing a column),
    which also trigger a warning. Reruns are idempotent, even after an interruption.
    """
    invalid_files = vendor.validate_files(files).filter("status != 'OK'")
    if count := invalid_files.count():
        logger.warning("%d files are empty or lack a required column", count)
    with scratch_scope():
        batch_id = store.begin_load()
        lines = vendor.normalize_files(files).join(
            files.select("file_id", "fetched_at"), "file_id"
        )
        preferred = vendor.select_preferred_feed(
            materialize(lines, "file-lines"), spread_by="file_id"
        )
        midnight = timestamp_seconds(unix_date("date").cast("bigint") * SECONDS_PER_DAY)
        source = concat(lit(FILE_SOURCE_PREFIX), col("file_id").cast("string"))
        bars = preferred.withColumns(
            {"date_time": midnight, "source": source, "created_at": now()}
        )
        deduped = merge.keep_first_arrivals(
            conform.accepted(bars), "fetched_at", "file_id", "line_no"
        )
        stored = store.raw.read_by_month(before=batch_id)
        store.raw.write(
            merge.exclude_stored_bars(materialize(deduped, "firsts"), stored), batch_id
        )
        store.process(batch_id)
    file_id = (
        substr("source", lit(len(FILE_SOURCE_PREFIX) + 1))
        .cast("bigint")
        .alias("file_id")
    )
    return store.raw.batch(batch_id).select(*BAR_KEY, file_id), invalid_files
