"""Streaming jobs for the one-minute feed, where bars may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.payloads import encode_object
from candlewick.functions.times import SECONDS_PER_DAY
from candlewick.operators import candles
from candlewick.operators.lookup import filter_by_keys
from candlewick.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    MINUTE_BAR,
    PRICE_COLUMNS,
    STRING,
    build_schema,
)
from candlewick.sources.batches import BatchTable, UpsertTable
from candlewick.sources.topics import Topic
from candlewick.streaming.job import StreamJob

_MINUTE_KEY = ("symbol", "bar_time")


class TickFeed(StreamJob):
    """Publishes a symbol's latest close as a JSON tick whenever a bar arrives for that symbol.

    The streaming state holds one row per symbol, so a late bar never overwrites a newer tick.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic
        schema = build_schema(
            symbol=STRING, bar_time=TIMESTAMP, price=DOUBLE, payload=STRING
        )
        self.ticks = UpsertTable(spark, f"{folder}/ticks", schema, ["symbol"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return candles.get_latest_ticks(stream).withColumn(
            "payload", encode_object("symbol", "price")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.ticks.has(batch_id):
            # Spark commits the state of a replayed batch only if the batch is recomputed.
            batch.count()
        self.ticks.write(batch, batch_id)
        messages_df = self.ticks.batch(batch_id).selectExpr(
            "symbol AS key",
            f"{batch_id:d}L AS msg_id",
            "now() AS arrived_at",
            "payload",
        )
        self.topic.publish(messages_df, segment=batch_id)

    def result(self) -> DataFrame:
        return self.ticks.read()


class DailyCandles(StreamJob):
    """Maintains one candle per symbol and UTC day.

    A corrected minute bar can lower the daily high, so candles cannot be updated incrementally.
    The job stores the minute bars and recomputes the days affected by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.minutes = BatchTable(spark, f"{folder}/minutes", MINUTE_BAR, _MINUTE_KEY)
        price_fields = dict.fromkeys(PRICE_COLUMNS, DOUBLE)
        schema = build_schema(
            symbol=STRING, date=DATE, **price_fields, volume=LONG, minutes=LONG
        )
        self.candles = UpsertTable(
            spark, f"{folder}/candles", schema, ["symbol", "date"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.minutes.write(batch, batch_id)
        history_df = self.minutes.read_by_month(before=batch_id + 1)
        affected_df = filter_by_keys(
            history_df, self.minutes.batch(batch_id), _MINUTE_KEY, SECONDS_PER_DAY
        )
        self.candles.write(candles.build_daily_candles(affected_df), batch_id)

    def result(self) -> DataFrame:
        return self.candles.read()
