"""Joins between a large, skewed table and a smaller one whose size is not known in advance.

The smaller side is measured first. If it fits the broadcast threshold, it is broadcast and the
large table is not shuffled; otherwise both sides are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from candlewick.functions.times import SECONDS_PER_DAY, time_bucket
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.series import Series
from candlewick.planning import is_small
from candlewick.schemas import MONTH_COLUMN
from candlewick.tuning import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from candlewick.workspace import materialize

# Estimated hash table size per row and per column, excluding string contents.
_ROW_BYTES = 32
_COLUMN_BYTES = 16
# With more ranges than this, evaluating the filter costs more than data skipping saves.
_MAX_RANGES = 16
_MAX_NAMES = 256
# Maximum salted keys per shuffle partition, and the minimum rows that justify a separate salt.
_HOT_KEYS = 4
_ROWS_PER_SALT = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which has one row per ``join_key`` and is computed once."""
    if is_small(df):
        return df.join(lookup_df, join_key, how)
    return lookup_join_materialized(
        df, materialize(lookup_df, "facts"), join_key, spread_by, how
    )


def lookup_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a materialized ``lookup_df`` that has one row per ``join_key``.

    If a shuffle is needed, hot keys are range-partitioned by ``spread_by``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return Series.of(df, join_key, [spread_by]).join(df, lookup_df, how)


def lookup_join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`lookup_join_materialized`, but for unordered rows: hot keys are hash-salted."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` with ``lookup_df``, salting hot keys by the hash of ``spread_by``.

    Only the most frequent keys, a few per shuffle partition, are broadcast and salted. Every other
    key has fewer rows, so it fills only a fraction of a partition. Pass precomputed per-key row
    counts as ``sizes`` to avoid recounting.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(df)
    key_counts = (df.groupBy(join_key).count() if sizes is None else sizes).toDF(
        join_key, "_rows"
    )
    hot_keys = key_counts.filter(col("_rows") > _ROWS_PER_SALT).orderBy(
        desc("_rows"), join_key
    )
    num_salts = least(
        ceil(col("_rows") / _ROWS_PER_SALT), lit(_HOT_KEYS * num_partitions)
    )
    hot_keys = broadcast(
        hot_keys.limit(_HOT_KEYS * num_partitions).select(
            join_key, num_salts.alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    lookup_df = lookup_df.join(hot_keys, join_key, "left").withColumn(
        "_salt", all_salts
    )
    return (
        df.drop("_salts")
        .join(lookup_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. It should be materialized or cached."""
    return df.agg(_estimate_broadcast_bytes(df)).first()[0] <= BROADCAST_BYTES.of(df)


def filter_by_names(
    df: DataFrame, names_df: DataFrame, name_col: str, spread_by: str
) -> DataFrame:
    """Semi-join ``df`` with ``names_df`` on ``name_col``, using a scan filter for small sets."""
    names = names_df.select(name_col).distinct()
    collected_names = [row[name_col] for row in names.limit(_MAX_NAMES + 1).collect()]
    if len(collected_names) <= _MAX_NAMES:
        return df.filter(col(name_col).isin(collected_names))
    return lookup_join_salted(
        df, materialize(names, "names"), name_col, spread_by, "left_semi"
    )


def filter_recent_rows(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    condition: Column,
    num_matches: int,
    lookback_rows: int,
    group_cols: Sequence[Column] = (),
) -> DataFrame:
    """Keep at least each key's rows since its latest ``num_matches`` matches of ``condition``.

    The preceding ``lookback_rows`` rows per key and ``group_cols`` are also kept as lookback for
    window frames. The rest of a large table is dropped without being shuffled.
    """
    if is_small(df):
        return df
    latest_first = [desc(column) for column in order_cols]
    sort_key = struct(*order_cols)
    latest_matches = top_n_per_group(
        df.filter(condition), [key_col], latest_first, num_matches, "_place"
    )
    cutoffs = latest_matches.filter(col("_place") == num_matches).select(
        key_col, sort_key.alias("_start")
    )
    with_cutoff = lookup_join(df, cutoffs, key_col, spread_by=order_cols[0], how="left")
    is_older = coalesce(sort_key < col("_start"), lit(False))
    lookback = top_n_per_group(
        with_cutoff.filter(is_older),
        [key_col, *group_cols],
        latest_first,
        lookback_rows,
    )
    return materialize(
        with_cutoff.filter(~is_older).unionByName(lookback).drop("_start"), "newest"
    )


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    key_cols: Sequence[str],
    slot_seconds: int | None = None,
) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on ``key_cols``, a name column and a timestamp column.

    With ``slot_seconds``, timestamps match if they share a time bucket of that length. The time
    ranges containing keys are pushed down as a filter for data skipping; if ``df`` has the month
    column, whole partitions are pruned too. ``keys`` is read twice and should be materialized.
    """
    name_col, time_col = key_cols
    time_key = time_bucket(time_col, slot_seconds) if slot_seconds else col(time_col)
    target_keys = keys.select(name_col, time_key.alias("_position"))
    if slot_seconds:
        target_keys = target_keys.distinct()
    if not is_small(df):
        bucket_seconds = slot_seconds or SECONDS_PER_DAY
        bucket = (
            col("_position")
            if slot_seconds
            else time_bucket("_position", bucket_seconds)
        )
        # Collects only one row per time bucket.
        bucket_bytes = dict(
            target_keys.groupBy(bucket)
            .agg(_estimate_broadcast_bytes(target_keys))
            .collect()
        )
        df = df.filter(
            _within_time_buckets(col(time_col), sorted(bucket_bytes), bucket_seconds)
        )
        if MONTH_COLUMN in df.columns:
            df = df.filter(
                col(MONTH_COLUMN).isin(
                    _months_for_buckets(bucket_bytes, bucket_seconds)
                )
            )
        if sum(bucket_bytes.values()) <= BROADCAST_BYTES.of(keys):
            target_keys = broadcast(target_keys)
    with_time_key = df.withColumn("_position", time_key)
    return with_time_key.join(target_keys, [name_col, "_position"], "left_semi").select(
        *df.columns
    )


def _within_time_buckets(
    timestamp: Column, buckets: Sequence[int], bucket_seconds: int
) -> Column:
    """Build a filter of a few time ranges covering sorted ``buckets``, skipping the widest gaps."""
    gaps = [
        (before, after) for before, after in pairwise(buckets) if after - before > 1
    ]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*buckets[:1], *chain.from_iterable(widest_gaps), *buckets[-1:]]
    predicate = lit(False)
    for first, last in batched(bounds, 2):
        start, stop = (
            timestamp_seconds(lit(bucket * bucket_seconds))
            for bucket in (first, last + 1)
        )
        predicate |= (timestamp >= start) & (timestamp < stop)
    return predicate


def _months_for_buckets(buckets: Iterable[int], bucket_seconds: int) -> list[int]:
    """Return the ``yyyymm`` months that overlap ``buckets``, each at most one month long."""
    bounds = [
        bucket * bucket_seconds + offset
        for bucket in buckets
        for offset in (0, bucket_seconds - 1)
    ]
    epoch_months = np.unique(
        np.array(bounds, "datetime64[s]").astype("datetime64[M]").astype(int)
    )
    return ((1970 + epoch_months // 12) * 100 + epoch_months % 12 + 1).tolist()


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the broadcast size of ``df`` in bytes."""

    def iter_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
        for field in schema:
            yield str(_COLUMN_BYTES)
            if isinstance(field.dataType, StringType):
                yield f"coalesce(octet_length({prefix}{field.name}), 0)"
            elif isinstance(field.dataType, ArrayType):
                yield f"coalesce(array_size({prefix}{field.name}), 0) * {_COLUMN_BYTES}L"
            elif isinstance(field.dataType, StructType):
                yield from iter_size_exprs(field.dataType, f"{prefix}{field.name}.")

    return expr(
        f"coalesce(sum({_ROW_BYTES}L + {' + '.join(iter_size_exprs(df.schema))}), 0)"
    )
