"""Convert vendor downloads to bars: CSV parsing, timestamps, feed selection and watchlists."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bround,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

from candlewick.functions.numeric import finite_or_null, nan_to_null, truncate_to_long
from candlewick.functions.times import (
    format_iso_timestamp,
    parse_instant,
    utc_date,
    within_lookback,
    parse_date_prefix,
)
from candlewick.operators.daily import filter_valid_bars
from candlewick.operators.lookup import lookup_join
from candlewick.planning import fence, repartition_if_small
from candlewick.schemas import OHLCV_COLUMNS, DAILY_BAR, DEFAULT_SOURCE, PRICE_COLUMNS

# Lookback windows for the report and the producer, in calendar days.
REPORT_LOOKBACK_DAYS = 180
PUBLISH_LOOKBACK_DAYS = 90

FILE_COLUMNS = ("date", *OHLCV_COLUMNS)
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each CSV file as ``OK``, ``EMPTY`` or ``MISSING_COLUMNS`` and list missing columns."""
    line_counts = _with_parsed_header(files).selectExpr(
        "file_id",
        "ticker",
        "_missing",
        "bigint(coalesce(array_size(filter(_lines, (line, i) -> i > 0 AND line != '')), 0)) AS n",
    )
    return line_counts.selectExpr(
        "file_id",
        "ticker",
        "CASE WHEN n = 0 THEN 'EMPTY' WHEN _missing != '' THEN 'MISSING_COLUMNS' ELSE 'OK' END"
        " AS status",
        "if(n > 0, nullif(_missing, ''), NULL) AS missing",
        "n AS data_lines",
    )


def normalize_files(files: DataFrame) -> DataFrame:
    """Parse CSV files with different layouts into one table of bars.

    Columns are resolved by name from each file's header. Files missing a required column and lines
    without a date are dropped. Prices and volumes that are not finite numbers become null.
    """
    position_exprs = [
        f"int(array_position(_header, '{name}')) AS _{name}_at" for name in FILE_COLUMNS
    ]
    cell_exprs = [
        f"try_element_at(_cells, _{name}_at) AS {name}" for name in FILE_COLUMNS
    ]
    lines = (
        _with_parsed_header(repartition_if_small(files))
        .selectExpr(
            "file_id", "ticker", "feed_rank", "_lines", "_missing", *position_exprs
        )
        .transform(fence)
        .filter("_missing = ''")
        .selectExpr("*", "posexplode(_lines) AS (_index, _line)")
        .filter("_index > 0")
        .selectExpr("*", "split(_line, ',') AS _cells")
        .selectExpr(
            "file_id", "_index + 1 AS line_no", "ticker", "feed_rank", *cell_exprs
        )
    )
    volume = col("volume")
    typed = fence(lines).withColumns(
        {
            "date": parse_date_prefix("date"),
            **{
                price: finite_or_null(_parse_number(col(price)))
                for price in PRICE_COLUMNS
            },
            "volume": coalesce(
                volume.try_cast("bigint"), truncate_to_long(_parse_number(volume))
            ),
        }
    )
    return fence(typed).filter("date IS NOT NULL")


def normalize_times(bars: DataFrame) -> DataFrame:
    """Add the local date, UTC time, UTC date and ISO string of ``bar_time``; null if unparseable."""
    return bars.withColumn("utc_time", parse_instant(col("bar_time"))).select(
        *bars.columns,
        when(isnotnull("utc_time"), parse_date_prefix("bar_time")).alias("local_date"),
        "utc_time",
        utc_date("utc_time").alias("utc_date"),
        format_iso_timestamp("utc_time").alias("iso_text"),
    )


def select_preferred_feed(bars: DataFrame, spread_by: str = "row_id") -> DataFrame:
    """Keep each ticker's bars from its lowest available ``feed_rank``. Feeds are never mixed."""
    best_ranks = bars.groupBy("ticker").agg(F.min("feed_rank").alias("_best_rank"))
    preferred = lookup_join(bars, best_ranks, "ticker", spread_by).filter(
        "feed_rank = _best_rank"
    )
    return preferred.select(*bars.columns)


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return bars.withColumns(
        {name: nan_to_null(name) for name, dtype in bars.dtypes if dtype == "double"}
    )


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Split ``tickers`` into an ``entries`` array of distinct, trimmed, uppercase, non-blank values."""
    entries = transform(
        split("tickers", ","),
        lambda entry: upper(regexp_replace(entry, r"(?U)\A\s+|\s+\z", "")),
    )
    return watchlists.withColumn("entries", array_distinct(array_remove(entries, "")))


def get_watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return each watched ``ticker`` with the number of watchlists that contain it (``lists``)."""
    exploded = parse_watchlists(watchlists).select(explode("entries").alias("ticker"))
    return exploded.groupBy("ticker").agg(count("*").alias("lists"))


def filter_recent_watched_bars(
    bars: DataFrame, tickers: DataFrame, as_of: dt.date, days: int
) -> DataFrame:
    """Keep bars for the distinct ``tickers`` whose local ``date`` is in the lookback window."""
    with_date = bars.withColumn("date", parse_date_prefix("bar_time"))
    recent = with_date.filter(within_lookback(col("date"), as_of, days))
    return lookup_join(
        recent, tickers.select("ticker"), "ticker", spread_by="row_id", how="left_semi"
    )


def prepare_report_bars(
    bars: DataFrame, tickers: DataFrame, as_of: dt.date, days: int
) -> DataFrame:
    """Return recent watched bars that have a close, in the report's input schema.

    Each ticker's feed is selected from those with at least one bar in the lookback window.
    """
    preferred = select_preferred_feed(
        filter_recent_watched_bars(bars, tickers, as_of, days)
    )
    typed = preferred.withColumn("volume", truncate_to_long(col("volume")))
    return filter_valid_bars(typed.select("row_id", *DAILY_BAR.names))


def compute_watchlist_coverage(
    watchlists: DataFrame, bars: DataFrame, as_of: dt.date
) -> DataFrame:
    """Count each watched ticker's watchlists, total bars and bars in each lookback window."""
    windows = {
        f"bars_{days}d": days for days in (REPORT_LOOKBACK_DAYS, PUBLISH_LOOKBACK_DAYS)
    }
    window_counts = [
        count_if(within_lookback(col("date"), as_of, days)).alias(name)
        for name, days in windows.items()
    ]
    with_date = bars.withColumn("date", parse_date_prefix("bar_time"))
    counts = with_date.groupBy("ticker").agg(count("*").alias("bars"), *window_counts)
    return (
        get_watched_tickers(watchlists)
        .join(counts, "ticker", "left")
        .fillna(0, ["bars", *windows])
    )


def to_bar_records(bars: DataFrame) -> DataFrame:
    """Format vendor bars for publishing: UTC ISO times, four-decimal prices and integer volumes.

    Bars with an unparseable timestamp are dropped; bars without a close are kept.
    """
    parsed = bars.withColumn(
        "_instant", parse_instant(col("bar_time"), short_forms=True)
    )
    return parsed.filter("_instant IS NOT NULL").select(
        "row_id",
        "ticker",
        format_iso_timestamp("_instant").alias("date_time"),
        *[
            bround(finite_or_null(col(price)), 4).alias(price)
            for price in PRICE_COLUMNS
        ],
        truncate_to_long(col("volume")).alias("volume"),
        lit(DEFAULT_SOURCE).alias("source"),
    )


def _with_parsed_header(files: DataFrame) -> DataFrame:
    """Add each file's lines, header names and comma-separated missing required columns."""
    missing_columns = array_except(lit(list(FILE_COLUMNS)), "_header")
    return (
        files.withColumn("_lines", expr(r"split(replace(content, '\r\n', '\n'), '\n')"))
        .withColumn("_header", split(lower(get("_lines", 0)), ","))
        .withColumn("_missing", array_join(missing_columns, ","))
    )


def _parse_number(cell: Column) -> Column:
    return when(cell.rlike(_DECIMAL_NUMBER), cell.try_cast("double"))
