"""DuckDB reference queries for :mod:`candlewick.plans.feeds`."""

from candlewick.plans.common_sql import (
    WATCHED_CTE,
    render_per_price,
    parse_timestamp,
    format_iso_timestamp,
    divide_half_even,
    utc_date,
    parse_local_date,
)

_FILES_CTE = r"""
    files AS (
        SELECT *, regexp_split_to_array(content, '\r?\n') AS lines,
               string_split(lower(lines[1]), ',') AS header,
               [name FOR name IN ['date', 'open', 'high', 'low', 'close', 'volume']
                IF NOT list_contains(header, name)] AS lacking
        FROM vendor_files)"""

_CELL = "cells[list_position(header, '@')]"
_FINITE = "CASE WHEN isfinite(@) THEN @ END"
_ROUND_TO_TICKS = divide_half_even(
    f"({_FINITE})::VARCHAR::DECIMAL(24, 14) * {10**14}", f"{10**10}"
)


def published_bars_sql(as_of: str) -> str:
    """Build SQL for one producer cycle's bars, with ``row_id`` and a ``date_time`` timestamp."""
    return f"""
    SELECT row_id, ticker, {parse_timestamp("bar_time")} AS date_time,
           {render_per_price(_ROUND_TO_TICKS + " / 1e4 AS @")},
           try_cast(trunc(volume) AS BIGINT) AS volume, 'vendor' AS source
    FROM vendor_bars
    WHERE feed_rank = 2 AND ticker IN (SELECT ticker FROM watched) AND date_time IS NOT NULL
      AND DATE '{as_of}' - {parse_local_date("bar_time")} BETWEEN 1 AND 90"""


VENDOR_FILE_CHECK = f"""
    WITH {_FILES_CTE}
    SELECT file_id, ticker,
           CASE WHEN data_lines = 0 THEN 'EMPTY' WHEN len(lacking) > 0 THEN 'MISSING_COLUMNS'
                ELSE 'OK' END AS status,
           CASE WHEN status = 'MISSING_COLUMNS' THEN array_to_string(lacking, ',') END AS missing,
           data_lines
    FROM (
        SELECT *, coalesce(len([line FOR line IN lines[2:] IF line != '']), 0) AS data_lines
        FROM files)"""

VENDOR_FILE_BARS = f"""
    WITH {_FILES_CTE},
    split AS (
        SELECT file_id, ticker, feed_rank, header, generate_subscripts(lines, 1)::INT AS line_no,
               string_split(unnest(lines), ',') AS cells
        FROM files WHERE len(lacking) = 0),
    typed AS (
        SELECT *, {parse_local_date(_CELL.replace("@", "date"))} AS date,
               {render_per_price(f"try_cast({_CELL} AS DOUBLE) AS @")},
               try_cast({_CELL.replace("@", "volume")} AS DOUBLE) AS volume
        FROM split WHERE line_no > 1)
    SELECT file_id, line_no, ticker, feed_rank, date, {render_per_price(_FINITE + " AS @")},
           try_cast(trunc(volume) AS BIGINT) AS volume
    FROM typed WHERE date IS NOT NULL"""

NORMALIZED_TIMES = f"""
    SELECT row_id, CASE WHEN utc_time IS NOT NULL THEN {parse_local_date("bar_time")} END AS local_date,
           utc_time, {utc_date("utc_time")} AS utc_date, {format_iso_timestamp("utc_time")} AS iso_text
    FROM (SELECT *, {parse_timestamp("bar_time")} AS utc_time FROM vendor_bars)"""

PREFERRED_FEED_BARS = f"""
    SELECT row_id, ticker, feed_rank, bar_time, {render_per_price("if(isnan(@), NULL, @) AS @")},
           if(isnan(volume), NULL, volume) AS volume
    FROM vendor_bars QUALIFY feed_rank = min(feed_rank) OVER (PARTITION BY ticker)"""

FEED_DISAGREEMENT = f"""
    WITH closes AS (
        SELECT ticker, feed_rank, {parse_local_date("bar_time")} AS date,
               arg_min(close, row_id) AS close
        FROM vendor_bars WHERE isfinite(close) GROUP BY ALL)
    SELECT ticker, a.feed_rank AS rank_a, b.feed_rank AS rank_b, count(*) AS common_days,
           count(*) FILTER (abs(a.close - b.close) > 0.0001) AS differing_days,
           max(abs(a.close - b.close)) AS max_gap
    FROM closes a JOIN closes b USING (ticker, date) WHERE a.feed_rank < b.feed_rank GROUP BY ALL"""

WATCHLIST_COVERAGE = f"""
    WITH {WATCHED_CTE}
    SELECT ticker, lists, count(row_id) AS bars,
           count(*) FILTER (age BETWEEN 1 AND 180) AS bars_180d,
           count(*) FILTER (age BETWEEN 1 AND 90) AS bars_90d
    FROM (SELECT ticker, count(*) AS lists FROM watched GROUP BY ticker)
    LEFT JOIN (SELECT *, DATE '2024-12-31' - {parse_local_date("bar_time")} AS age FROM vendor_bars)
        USING (ticker)
    GROUP BY ticker, lists"""

# The payload layout is unspecified, so this query defines only the values it must contain.
PUBLISHED_VALUES = f"""
    WITH {WATCHED_CTE}
    SELECT * EXCLUDE (row_id) REPLACE ({format_iso_timestamp("date_time")} AS date_time)
    FROM ({published_bars_sql("2024-12-31")})"""
