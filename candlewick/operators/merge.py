"""Join-based insert and upsert logic that determines what a batch changes in a stored table.

Keys combine a name and a timestamp, so a hot ticker is distributed across all tasks. Duplicate
keys are removed before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, max_by, min_by, struct

from candlewick.operators.lookup import filter_by_keys, lookup_join
from candlewick.operators.ranking import top_n_per_group
from candlewick.planning import should_prefilter
from candlewick.schemas import BAR_KEY, OHLCV_COLUMNS, FRACTION


def keep_first_arrivals(bars: DataFrame, *arrival_cols: str) -> DataFrame:
    """Deduplicate bars by key, keeping the first when ordered by ``arrival_cols``."""
    return top_n_per_group(bars, BAR_KEY, arrival_cols)


def with_stored_columns(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_stored`` and the matching stored row's ``columns`` as ``stored_<name>``."""
    matches = candidates(stored, incoming, key_cols)
    aliased_cols = [f"{name} AS stored_{name}" for name in columns]
    joined = incoming.join(
        matches.selectExpr(*key_cols, *aliased_cols, "true is_stored"),
        list(key_cols),
        "left",
    )
    return joined.withColumn("is_stored", isnotnull("is_stored"))


def exclude_stored_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the bars whose key is not in ``stored``."""
    return bars.join(candidates(stored, bars, BAR_KEY), list(BAR_KEY), "left_anti")


def get_bars_to_insert(
    bars: DataFrame, stored: DataFrame, *arrival_cols: str
) -> DataFrame:
    """Return the first arrival of each key that is not yet stored (first-write-wins)."""
    return exclude_stored_bars(keep_first_arrivals(bars, *arrival_cols), stored)


def get_rows_to_upsert(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    changes_only: bool = False,
) -> DataFrame:
    """Return the rows to upsert (last-write-wins), with ``action`` ``inserted`` or ``updated``.

    ``incoming`` must have one row per key. Its values, including nulls, overwrite all stored values
    except ``created_at``. With ``changes_only``, no-op updates are skipped.
    """
    value_cols = [name for name in incoming.columns if name not in key_cols]
    upserts = with_stored_columns(incoming, stored, key_cols, value_cols)
    upserts = upserts.withColumn(
        "created_at", expr("if(is_stored, stored_created_at, created_at)")
    )
    if changes_only:
        upserts = upserts.filter(
            " OR ".join(f"NOT {name} <=> stored_{name}" for name in value_cols)
        )
    return upserts.selectExpr(
        *incoming.columns, "if(is_stored, 'updated', 'inserted') AS action"
    )


def price_points(bars: DataFrame, arrival_col: str) -> DataFrame:
    """Build one price point per key from its last close (even if null) and first ``created_at``."""
    grouped = bars.groupBy(
        col("ticker").alias("symbol"), col("date_time").alias("price_time")
    )
    return grouped.agg(
        max_by("close", arrival_col).alias("price"),
        min_by("created_at", arrival_col).alias("created_at"),
    )


def filter_decimal_compatible(processed: DataFrame) -> DataFrame:
    """Cast daily return and volatility to decimals, dropping rows that would overflow."""
    decimal_cols = ("daily_return", "volatility")
    limit = 10 ** (FRACTION.precision - FRACTION.scale)
    would_overflow = " OR ".join(f"abs({name}) >= {limit}" for name in decimal_cols)
    valid_rows = processed.filter(f"({would_overflow}) IS NOT TRUE")
    return valid_rows.withColumns(
        {name: col(name).cast(FRACTION) for name in decimal_cols}
    )


def find_ignored_corrections(
    bars: DataFrame, stored: DataFrame, arrival_col: str
) -> DataFrame:
    """Return the discarded duplicate bars whose values differ from those kept for their key."""
    first_values = [
        expr(f"min_by({name}, {arrival_col}) AS {name}") for name in OHLCV_COLUMNS
    ]
    first_arrivals = bars.groupBy(*BAR_KEY).agg(*first_values)
    retained_values = with_stored_columns(
        first_arrivals, stored, BAR_KEY, OHLCV_COLUMNS
    ).selectExpr(
        "struct(ticker, date_time) AS _bar",
        *[
            f"if(is_stored, stored_{name}, {name}) AS kept_{name}"
            for name in OHLCV_COLUMNS
        ],
    )
    incoming = bars.withColumn("_bar", struct(*BAR_KEY))
    diff_exprs = ", ".join(
        f"if({name} <=> kept_{name}, NULL, '{name}')" for name in OHLCV_COLUMNS
    )
    return (
        lookup_join(incoming, retained_values, "_bar", spread_by=arrival_col)
        .selectExpr(
            arrival_col,
            *BAR_KEY,
            f"concat_ws(',', {diff_exprs}) AS changed",
            "kept_close",
            "close AS sent_close",
        )
        .filter("changed != ''")
    )


def candidates(
    stored: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored`` to the keys in ``incoming``, or return it unchanged if it is small.

    Outer and anti-joins cannot broadcast the batch, so a large table is filtered by its keys first.
    """
    return (
        filter_by_keys(stored, incoming, key_cols)
        if should_prefilter(stored, incoming)
        else stored
    )
