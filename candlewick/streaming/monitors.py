"""Streaming jobs that monitor message traffic.

Each batch is reduced to partial aggregates, which are appended and then merged on read. Unlike a
streaming aggregation without a watermark, this avoids unbounded state on the executors.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, unix_micros

from candlewick.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    time_bucket_start,
    time_bucket,
)
from candlewick.operators import messages
from candlewick.operators.frames import preceding_frame
from candlewick.schemas import TIMESTAMP, LONG, STRING, build_schema
from candlewick.sources.batches import BatchTable
from candlewick.streaming.job import StreamJob

# How long a producer sleeps between two cycles.
SESSION_GAP_SECONDS = 60


class HourlyHealthMonitor(StreamJob):
    """Counts messages, validation failures, active tickers and bytes per UTC hour of arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            hour_start=TIMESTAMP,
            ticker=STRING,
            messages=LONG,
            failed=LONG,
            payload_bytes=LONG,
        )
        self.totals = BatchTable(spark, f"{folder}/totals", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            time_bucket_start("arrived_at", SECONDS_PER_HOUR).alias("hour_start"),
            expr("coalesce(octet_length(payload), 0) AS size"),
            "payload",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals_df = (
            messages.validate(batch)
            .groupBy(
                "hour_start", expr("if(verdict = 'VALID', ticker, NULL) AS ticker")
            )
            .agg(
                count("*").alias("messages"),
                expr("count_if(verdict != 'VALID') AS failed"),
                F.sum("size").alias("payload_bytes"),
            )
        )
        self.totals.write(totals_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy("hour_start")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("failed").alias("failed"),
                count_distinct("ticker").alias("tickers"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
        )


class PublishBurstMonitor(StreamJob):
    """Sessionizes each ticker's landed bars into bursts with no gap longer than ``gap_seconds``.

    Bars in the same time bucket of that length always share a session. Pre-aggregating by bucket
    bounds the rows to sort per ticker by elapsed time, regardless of message volume.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.pause_seconds = gap_seconds
        timestamp_fields = dict.fromkeys(
            ("started_at", "ended_at", "oldest_bar", "newest_bar"), TIMESTAMP
        )
        schema = build_schema(ticker=STRING, messages=LONG, **timestamp_fields)
        self.slots = BatchTable(spark, f"{folder}/slots", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("ticker IS NOT NULL").selectExpr(
            "ticker",
            "created_at AS started_at",
            "created_at AS ended_at",
            "1 AS messages",
            "date_time AS oldest_bar",
            "date_time AS newest_bar",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucketed_df = batch.withColumn(
            "_group", time_bucket("started_at", self.pause_seconds)
        )
        self.slots.write(_merge_intervals(bucketed_df), batch_id)

    def result(self) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("started_at")
        previous_end = F.max("ended_at").over(preceding_frame(ticker_window))
        gap_micros = unix_micros("started_at") - unix_micros(previous_end)
        is_new_session = gap_micros > self.pause_seconds * MICROS_PER_SECOND
        flagged_df = self.slots.read().withColumn("_opens", is_new_session)
        session_id = count_if("_opens").over(ticker_window)
        return _merge_intervals(flagged_df.withColumn("_group", session_id))


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    merged_df = intervals_df.groupBy("ticker", "_group").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        F.min("oldest_bar").alias("oldest_bar"),
        F.max("newest_bar").alias("newest_bar"),
    )
    return merged_df.drop("_group")
