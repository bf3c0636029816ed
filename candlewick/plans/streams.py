"""Queries that run the streaming jobs against recorded tables.

Each query replays a full table as a stream in ``deliveries`` chunks, stops the job after each
chunk, restarts it from its checkpoint, and returns the final contents of the job's tables.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from candlewick.functions.times import utc_midnight
from candlewick.jobs.publish import publish_cycle
from candlewick.operators import quality, serving, vendor
from candlewick.plans.defaults import AS_OF, DELIVERIES
from candlewick.schemas import STORED_INDICATORS
from candlewick.sources.tables import read_table
from candlewick.sources.topics import FolderTopic
from candlewick.streaming import consumer, minutes, monitors, watchers
from candlewick.streaming.job import StreamJob
from candlewick.streaming.replay import replay
from candlewick.workspace import create_scratch_folder

# The column that defines arrival order for each recorded table.
_ARRIVAL_ORDER_COLUMNS = {
    "bar_messages": "msg_id",
    "landed_bars": "landed_id",
    "minute_bars": "polled_at",
}


def stream_enrich_job(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Ingest the bar topic into a copy of the store and return its processed table."""
    job = consumer.BarConsumer(spark, create_scratch_folder(spark, "ingest"))
    job.store.seed_from(data_dir)
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def ingest_restart_job(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Ingest bars with a restart between two table writes and return totals for all four tables."""
    job = consumer.RestartDrill(spark, create_scratch_folder(spark, "restart-drill"))
    job.store.seed_from(data_dir)
    processed_df = _replay_table(job, data_dir, "bar_messages", deliveries)
    raw_df = job.store.raw.read()
    points_df = job.store.points.read()
    audit_df = job.store.audit.read()
    return quality.compute_store_totals(raw_df, processed_df, points_df, audit_df)


def feed_to_board_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, cycles: int = 2
) -> DataFrame:
    """Publish daily cycles up to ``as_of``, ingest them, and return each ticker's latest bar."""
    scratch_dir = create_scratch_folder(spark, "feed-to-board")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    bars_df = read_table(spark, data_dir, "vendor_bars")
    tickers_df = vendor.get_watched_tickers(read_table(spark, data_dir, "watchlists"))
    for days_before in reversed(range(cycles)):
        publish_cycle(
            bars_df, tickers_df, as_of - dt.timedelta(days=days_before), topic
        )

    job = consumer.BarConsumer(spark, f"{scratch_dir}/store")
    job.catch_up(topic.subscribe())

    processed_df = job.result()
    message_counts_df = (
        job.store.audit.read().groupBy("ticker").agg(count("*").alias("messages"))
    )
    bar_counts_df = processed_df.groupBy("ticker").agg(count("*").alias("bars"))
    board_df = (
        serving.get_latest_prices(processed_df)
        .join(bar_counts_df, "ticker")
        .join(message_counts_df, "ticker")
    )
    latest_bar_columns = ("date_time", "close", *STORED_INDICATORS.names)
    return board_df.select("ticker", "messages", "bars", *latest_bar_columns)


def stream_passthrough_job(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Decode every bar message into a landing table without validation."""
    job = consumer.MessageLander(spark, create_scratch_folder(spark, "landing"))
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def ingestion_audit(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Write one audit entry per bar message, recording the last processing stage it reached."""
    job = consumer.MessageAuditor(spark, create_scratch_folder(spark, "audit"))
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def audit_trail_job(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Ingest the bar topic, logging each bar's trend on arrival and each rejected payload."""
    job = consumer.TrendLoggingConsumer(
        spark, create_scratch_folder(spark, "audit-trail")
    )
    job.store.seed(read_table(spark, data_dir, "raw_bars"))
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Deduplicate the history that producers resend and return only previously unseen bars."""
    job = consumer.ReplayFilter(spark, create_scratch_folder(spark, "replay-filter"))
    job.seed(read_table(spark, data_dir, "raw_bars"))
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    started: dt.date = dt.date(2024, 12, 10),
    stopped: dt.date = dt.date(2024, 12, 20),
) -> DataFrame:
    """Subscribe from the latest offset on ``started``, stop on ``stopped``, then restart.

    The initial backlog is skipped; messages published during the downtime are consumed on restart.
    """
    scratch_dir = create_scratch_folder(spark, "recorder")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    messages_df = read_table(spark, data_dir, "bar_messages")
    arrived_at = col("arrived_at")
    start_time = utc_midnight(started)
    stop_time = utc_midnight(stopped)

    topic.publish(messages_df.filter(arrived_at < start_time))
    first_run = consumer.MessageRecorder(spark, f"{scratch_dir}/subscriber", run=1)
    with first_run.running(first_run.subscribe(topic)):
        topic.publish(
            messages_df.filter((arrived_at >= start_time) & (arrived_at < stop_time))
        )

    topic.publish(messages_df.filter(arrived_at >= stop_time))
    second_run = consumer.MessageRecorder(spark, f"{scratch_dir}/subscriber", run=2)
    second_run.catch_up(second_run.subscribe(topic))
    return second_run.result()


def stream_hourly_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return hourly metrics for the bar topic: traffic, validation failures and active tickers."""
    job = monitors.HourlyHealthMonitor(spark, create_scratch_folder(spark, "health"))
    return _replay_table(job, data_dir, "bar_messages", deliveries)


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Sessionize landed bars into publish cycles to help detect incomplete or missing cycles."""
    job = monitors.PublishBurstMonitor(spark, create_scratch_folder(spark, "bursts"))
    return _replay_table(job, data_dir, "landed_bars", deliveries)


def stream_late_bars(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return late-arriving landed bars with their event-time lag and indicators."""
    return _run_watcher(watchers.LateBarWatcher, spark, data_dir, deliveries)


def stream_trend_changes(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return newly landed bars whose trend differs from that of the ticker's previous bar."""
    return _run_watcher(watchers.TrendChangeWatcher, spark, data_dir, deliveries)


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return an alert per newly landed bar with more than twice its ticker's stored mean volume."""
    return _run_watcher(watchers.VolumeSpikeWatcher, spark, data_dir, deliveries)


def tick_feed_job(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Consume the one-minute feed, publish ticks, and return the latest tick for each symbol."""
    scratch_dir = create_scratch_folder(spark, "ticks")
    job = minutes.TickFeed(
        spark, scratch_dir, FolderTopic(spark, f"{scratch_dir}/topic")
    )
    return _replay_table(job, data_dir, "minute_bars", deliveries)


def stream_daily_candles(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Aggregate one-minute bars into daily candles, updating them for corrected or late bars."""
    job = minutes.DailyCandles(spark, create_scratch_folder(spark, "candles"))
    return _replay_table(job, data_dir, "minute_bars", deliveries)


def _replay_table(
    job: StreamJob, data_dir: str, table: str, deliveries: int
) -> DataFrame:
    return replay(
        job,
        read_table(job.spark, data_dir, table),
        _ARRIVAL_ORDER_COLUMNS[table],
        deliveries,
    )


def _run_watcher(
    watcher: type[watchers.NewBarWatcher],
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
) -> DataFrame:
    job = watcher(
        spark,
        create_scratch_folder(spark, "watch"),
        read_table(spark, data_dir, "raw_bars"),
    )
    return _replay_table(job, data_dir, "landed_bars", deliveries)
