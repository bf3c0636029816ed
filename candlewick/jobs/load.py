"""Load a batch of landed bars into a table. Rerunning the same batch ID is idempotent."""

from pyspark.sql import DataFrame

from candlewick.operators import conform, incremental, merge
from candlewick.schemas import (
    BAR_KEY,
    FRACTION,
    TIMESTAMP,
    LONG,
    POINT_KEY,
    PRICE,
    RAW_BAR,
    STORED_BAR,
    STRING,
    build_schema,
)
from candlewick.sources.batches import BatchTable, UpsertTable
from candlewick.sources.store import BarStore
from candlewick.workspace import materialize, run_concurrently, scratch_scope

CONFORMED_BAR = build_schema(build_schema(landed_id=LONG), RAW_BAR)
REJECTED_BAR = build_schema(CONFORMED_BAR, outcome=STRING)
# Processed bar schema for relational tables, with decimal types for all prices and indicators.
DECIMAL_PROCESSED_BAR = build_schema(
    STORED_BAR,
    daily_return=FRACTION,
    ma_7=PRICE,
    ma_30=PRICE,
    volatility=FRACTION,
    trend_label=STRING,
    created_at=TIMESTAMP,
)


def route_landed_bars(
    landed: DataFrame, target: BatchTable, rejects: BatchTable, batch_id: int
) -> None:
    """Append bars that conform to the storage types to ``target`` and the rest to ``rejects``."""
    validated = conform.conform(landed)
    run_concurrently(
        landed.sparkSession,
        lambda: target.write(validated.filter("outcome = 'OK'"), batch_id),
        lambda: rejects.write(validated.filter("outcome != 'OK'"), batch_id),
    )


def insert_raw(landed: DataFrame, raw: BatchTable, batch_id: int) -> None:
    """Insert the first valid bar for each key missing from ``raw``, skipping duplicates."""
    stored = raw.read_by_month(before=batch_id)
    raw.write(
        merge.get_bars_to_insert(conform.accepted(landed), stored, "landed_id"),
        batch_id,
    )


def ingest_landed(landed: DataFrame, store: BarStore) -> None:
    """Insert landed bars missing from the store into its raw and processed tables."""
    with scratch_scope():
        batch_id = store.begin_load()
        insert_raw(landed, store.raw, batch_id)
        store.process(batch_id)


def upsert_points(landed: DataFrame, points: UpsertTable, batch_id: int) -> None:
    """Upsert the last valid close for each key into the price point table."""
    incoming = merge.price_points(conform.accepted(landed), "landed_id")
    points.write(
        merge.get_rows_to_upsert(incoming, points.read_by_month(batch_id), POINT_KEY),
        batch_id,
    )


def upsert_processed_bars(
    landed: DataFrame, raw: DataFrame, table: UpsertTable, batch_id: int
) -> None:
    """Upsert one bar per accepted key, enriched over the union of ``raw`` and the batch.

    A bar already in ``raw`` takes precedence; otherwise the first arrival is used. Only accepted
    keys are written. Rows whose fractional values do not fit the table's decimal types are skipped.
    """
    stored = raw.select(*STORED_BAR.names)
    with scratch_scope():
        deduped = materialize(
            merge.keep_first_arrivals(conform.accepted(landed), "landed_id"), "firsts"
        )
        new_bars = merge.exclude_stored_bars(deduped, stored).select(*stored.columns)
        enriched = incremental.enrich_keys(
            stored, new_bars, deduped.select(*BAR_KEY, "created_at")
        )
        incoming = materialize(merge.filter_decimal_compatible(enriched), "enriched")
        table.write(
            merge.get_rows_to_upsert(incoming, table.read_by_month(batch_id), BAR_KEY),
            batch_id,
        )
