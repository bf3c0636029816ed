"""Explicit schemas for the tables that the library reads and writes. No schema is inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(12, 4)
FRACTION = DecimalType(10, 6)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "date_time")
POINT_KEY = ("symbol", "price_time")
# Partition column for stored tables: the UTC month as a ``yyyymm`` integer.
MONTH_COLUMN = "utc_month"

# Column constraints and defaults for stored bars.
MAX_TICKER_LENGTH = 10
MAX_SOURCE_LENGTH = 50
DEFAULT_SOURCE = "vendor"
# The smallest absolute value that overflows the PRICE decimal type after rounding.
PRICE_LIMIT = 99_999_999.99995


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``base_schemas`` and append ``columns`` as nullable fields."""
    fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _ohlcv_fields(price: DataType, volume: DataType = LONG) -> dict[str, DataType]:
    return {**dict.fromkeys(PRICE_COLUMNS, price), "volume": volume}


DAILY_BAR = build_schema(ticker=STRING, date=DATE, **_ohlcv_fields(DOUBLE))
DAILY_INDICATORS = build_schema(
    ma_7=DOUBLE,
    ma_30=DOUBLE,
    daily_return_pct=DOUBLE,
    volatility_7d=DOUBLE,
    trend_label=STRING,
)
REPORT_ROW = build_schema(DAILY_BAR, DAILY_INDICATORS)

STORED_BAR = build_schema(ticker=STRING, date_time=TIMESTAMP, **_ohlcv_fields(PRICE))
STORED_INDICATORS = build_schema(
    daily_return=DOUBLE, ma_7=PRICE, ma_30=PRICE, volatility=DOUBLE, trend_label=STRING
)
RAW_BAR = build_schema(STORED_BAR, source=STRING, created_at=TIMESTAMP)
PROCESSED_BAR = build_schema(STORED_BAR, STORED_INDICATORS)
PRICE_POINT = build_schema(
    symbol=STRING, price_time=TIMESTAMP, price=PRICE, created_at=TIMESTAMP
)
AUDIT_ENTRY = build_schema(
    ticker=STRING,
    event_type=STRING,
    status=STRING,
    message=STRING,
    created_at=TIMESTAMP,
)

MESSAGE = build_schema(msg_id=LONG, arrived_at=TIMESTAMP, payload=STRING)
BAR_PAYLOAD = build_schema(
    ticker=STRING, date_time=STRING, **_ohlcv_fields(DOUBLE), source=STRING
)
LANDED_BAR = build_schema(
    landed_id=LONG,
    ticker=STRING,
    date_time=TIMESTAMP,
    **_ohlcv_fields(DOUBLE),
    source=STRING,
    created_at=TIMESTAMP,
)
MINUTE_BAR = build_schema(
    symbol=STRING, bar_time=TIMESTAMP, **_ohlcv_fields(DOUBLE), polled_at=TIMESTAMP
)

INPUT_TABLES = {
    "watchlists": build_schema(list_id=LONG, tickers=STRING),
    "vendor_files": build_schema(
        file_id=LONG, ticker=STRING, feed_rank=INT, fetched_at=TIMESTAMP, content=STRING
    ),
    "vendor_bars": build_schema(
        row_id=LONG,
        ticker=STRING,
        feed_rank=INT,
        bar_time=STRING,
        **_ohlcv_fields(DOUBLE, volume=DOUBLE),
    ),
    "daily_bars": build_schema(build_schema(bar_id=LONG), DAILY_BAR),
    "bar_messages": MESSAGE,
    "landed_bars": LANDED_BAR,
    "raw_bars": build_schema(build_schema(raw_id=LONG), RAW_BAR),
    "price_points": build_schema(build_schema(point_id=LONG), PRICE_POINT),
    "ingestion_logs": build_schema(build_schema(log_id=LONG), AUDIT_ENTRY),
    "minute_bars": MINUTE_BAR,
}
