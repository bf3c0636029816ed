"""DuckDB SQL shared by the ``*_sql`` modules: rounding, accepted bars and indicators."""

PRICE_COLUMNS = ("open", "high", "low", "close")


def render_per_price(template: str, separator: str = ", ") -> str:
    """Render ``template`` once per price column, replacing ``@`` with the column name."""
    return separator.join(template.replace("@", price) for price in PRICE_COLUMNS)


def round_half_away(value: str, places: int) -> str:
    """Build SQL that rounds a double via its decimal string, with ties away from zero."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 15), {places})::VARCHAR::DOUBLE"


def divide_half_away(numerator: str, denominator: str) -> str:
    """Build SQL for integer division, rounding half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(sign({dividend}) * sign({divisor}) * {magnitude})"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL for integer division, rounding half to even.

    Ties are rounded away from zero, then moved one step toward zero if the result is odd.
    """
    quotient = divide_half_away(numerator, denominator)
    is_tie = f"2 * abs(({numerator})::HUGEINT % nullif({denominator}, 0)) = abs({denominator})"
    return f"({quotient} - CASE WHEN {is_tie} THEN {quotient} % 2 ELSE 0 END)"


def utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def parse_local_date(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def parse_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 string to UTC by subtracting its offset from its local time."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    offset_pattern = r"([+-]\d\d):(\d\d)$"
    return rf"""CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN (
        try_cast(regexp_replace({text}, 'Z$|{offset_pattern}', '') AS TIMESTAMP)
        - CASE WHEN regexp_matches({text}, '{offset_pattern}') THEN ltrim(right({text}, 6), '+')::INTERVAL
               ELSE INTERVAL 0 SECOND END) AT TIME ZONE 'UTC' END"""


def format_iso_timestamp(timestamp: str) -> str:
    formatted = f"strftime({timestamp} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')"
    return f"replace({formatted}, '.000000', '') || '+00:00'"


def daily_indicators_sql(bars: str, sequence_column: str) -> str:
    """Build SQL that selects bars with a finite close and adds the report's indicators."""
    return f"""
    SELECT {sequence_column}, ticker, date, {render_per_price("if(isnan(@), NULL, @) AS @")}, volume,
           ma_7, ma_30, daily_return_pct, volatility_7d,
           CASE WHEN close > 1.005 * ma_7 THEN 'UP' WHEN close < 0.995 * ma_7 THEN 'DOWN'
                ELSE 'NEUTRAL' END AS trend_label
    FROM (
        SELECT *, {round_half_away("avg(close) OVER (w ROWS 6 PRECEDING)", 4)} AS ma_7,
               {round_half_away("avg(close) OVER (w ROWS 29 PRECEDING)", 4)} AS ma_30,
               {round_half_away("change", 4)} AS daily_return_pct,
               {round_half_away("stddev_samp(change) OVER (w ROWS 6 PRECEDING)", 4)} AS volatility_7d
        FROM (
            SELECT *, 100 * (close - lag(close) OVER v) / nullif(lag(close) OVER v, 0) AS change
            FROM {bars} WHERE isfinite(close)
            WINDOW v AS (PARTITION BY ticker ORDER BY date, {sequence_column}))
        WINDOW w AS (PARTITION BY ticker ORDER BY date, {sequence_column}))"""


def stored_indicators_sql(bars: str) -> str:
    """Build SQL that adds the live store's indicators to the bars."""
    return f"""
    SELECT ticker, date_time, open, high, low, close, volume,
           {divide_half_even("(known - previous) * 1000000", "previous")} / 1e6 AS daily_return,
           ({divide_half_even("sum_7", "count_7")}::BIGINT * 0.0001)::DECIMAL(12, 4) AS ma_7,
           ({divide_half_even("sum_30", "count_30")}::BIGINT * 0.0001)::DECIMAL(12, 4) AS ma_30,
           round_even(round(spread * 1e6, 8), 0) / 1e6 AS volatility,
           CASE WHEN sign(sum_7) * 200 * (ticks * count_7 - sum_7) > abs(sum_7) THEN 'UP'
                WHEN sign(sum_7) * 200 * (ticks * count_7 - sum_7) < -abs(sum_7) THEN 'DOWN'
                ELSE 'NEUTRAL' END AS trend_label
    FROM (
        SELECT *, sum(ticks) OVER w7 AS sum_7, count(ticks) OVER w7 AS count_7,
               sum(ticks) OVER w30 AS sum_30, count(ticks) OVER w30 AS count_30,
               stddev_samp((known - previous) / nullif(previous, 0)) OVER w7 AS spread
        FROM (
            SELECT *, (close * 10000)::BIGINT AS ticks,
                   (lag(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date_time)
                       * 10000)::BIGINT AS previous,
                   coalesce(ticks, previous) AS known
            FROM {bars})
        WINDOW w7 AS (PARTITION BY ticker ORDER BY date_time ROWS 6 PRECEDING),
               w30 AS (PARTITION BY ticker ORDER BY date_time ROWS 29 PRECEDING))"""


def build_merge_ctes(sequence_column: str) -> str:
    """Build the ``added`` (new accepted bars) and ``winners`` (raw plus added bars) CTEs."""
    columns = "ticker, date_time, open, high, low, close, volume, source, created_at"
    return f"""
    added AS (
        SELECT * FROM accepted ANTI JOIN raw_bars USING (ticker, date_time)
        QUALIFY {sequence_column} = min({sequence_column}) OVER (PARTITION BY ticker, date_time)),
    winners AS (
        SELECT {columns}, false AS inserted FROM raw_bars
        UNION ALL SELECT {columns}, true FROM added)"""


REPORT_CTE = f"report AS ({daily_indicators_sql('daily_bars', 'bar_id')})"

PROCESSED_CTE = f"processed AS ({stored_indicators_sql('raw_bars')})"

RETURNS_CTE = """
    closes AS (
        SELECT ticker, date, arg_min(close, bar_id) AS close
        FROM daily_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL),
    returns AS (
        SELECT ticker, date,
               close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change
        FROM closes QUALIFY change IS NOT NULL)"""

WATCHED_CTE = r"""
    watched AS (
        SELECT DISTINCT list_id, upper(regexp_replace(entry, '^\s+|\s+$', '', 'g')) AS ticker
        FROM (SELECT list_id, unnest(string_split(tickers, ',')) AS entry FROM watchlists)
        WHERE ticker != '')"""

STORED_PRICE_TEMPLATE = (
    "CASE WHEN isfinite(@) THEN try_cast(@::VARCHAR AS DECIMAL(12, 4)) END"
)

ACCEPTED_LANDED_CTE = f"""
    accepted AS (
        SELECT landed_id, ticker, date_time, {render_per_price(STORED_PRICE_TEMPLATE + " AS @")}, volume,
               coalesce(source, 'vendor') AS source, created_at
        FROM landed_bars
        WHERE date_time IS NOT NULL AND length(ticker) <= 10 AND coalesce(length(source), 0) <= 50
          AND {render_per_price("(@ IS NULL OR isnan(@) OR @ >= 0 AND @ < 99999999.99995)", " AND ")})"""

_IS_NUMBER = "json_type(body, '$.@') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
_REQUIRED_FIELDS = ("ticker", "date_time", *PRICE_COLUMNS, "volume")
_MISSING_FIELD_CASES = " ".join(
    f"WHEN NOT json_exists(body, '$.{key}') THEN '{key}'" for key in _REQUIRED_FIELDS
)
_INVALID_PRICE_CASES = render_per_price(
    "WHEN json_type(body, '$.@') != 'NULL' AND NOT coalesce(@ >= 0, false) THEN '@'",
    " ",
)

VALIDATED_MESSAGES_CTE = f"""
    decoded AS (
        SELECT *, body ->> 'ticker' AS ticker, body ->> 'date_time' AS time_text,
               {render_per_price(f"CASE WHEN {_IS_NUMBER} THEN (body ->> '@')::DOUBLE END AS @")},
               CASE WHEN json_type(body, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND try_cast(body ->> 'volume' AS DOUBLE) % 1 = 0
                    THEN try_cast(body ->> 'volume' AS BIGINT) END AS volume,
               body ->> 'source' AS source
        FROM (
            SELECT *, CASE WHEN json_valid(payload) THEN
                      CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
            FROM bar_messages)),
    validated AS (
        SELECT *, CASE {_MISSING_FIELD_CASES} END AS absent, CASE {_INVALID_PRICE_CASES} END AS bad_price,
               CASE WHEN body IS NULL THEN 'MALFORMED' WHEN absent IS NOT NULL THEN 'MISSING_FIELD'
                    WHEN bad_price IS NOT NULL THEN 'BAD_PRICE' ELSE 'VALID' END AS verdict,
               CASE WHEN json_type(body, '$.ticker') = 'VARCHAR' THEN ticker END AS name,
               {parse_timestamp("time_text")} AS date_time
        FROM decoded),
    checked AS (
        SELECT *, CASE WHEN verdict != 'VALID' THEN 'FAILED'
            WHEN length(name) <= 10 AND date_time IS NOT NULL AND coalesce(length(source), 0) <= 50
             AND {render_per_price("(@ IS NULL OR isnan(@) OR @ < 99999999.99995)", " AND ")}
             AND (volume IS NOT NULL OR json_type(body, '$.volume') = 'NULL')
            THEN 'SUCCESS' ELSE 'ERROR' END AS status
        FROM validated),
    accepted AS (
        SELECT msg_id, ticker, date_time, {render_per_price(STORED_PRICE_TEMPLATE + " AS @")}, volume,
               coalesce(source, 'vendor') AS source, arrived_at AS created_at
        FROM checked WHERE status = 'SUCCESS')"""
