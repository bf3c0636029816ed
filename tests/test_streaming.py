"""Test streaming jobs with restarts, late data and varying batch sizes, on synthetic messages."""

import datetime as dt
import json
import math
import random
import shutil
from pathlib import Path

import pytest
from candlewick.operators import stored
from candlewick.plans import streams, streams_sql
from candlewick.schemas import INPUT_TABLES
from candlewick.sources import batches
from candlewick.sources.topics import FolderTopic, open_topic
from candlewick.streaming import minutes, monitors, watchers
from tests.brute_force import make_stored_bars, compute_stored_indicators
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    to_price,
    run_sql,
    settings,
    table,
    collect_sorted_tuples,
    parse_utc,
)


class StreamFeeder:
    """Feed input table rows to a streaming job, restarting the job for each delivery."""

    def __init__(self, spark, folder: Path, name: str, job_factory):
        self.spark, self.name = spark, name
        self.checkpoint = folder / "job" / "checkpoint"
        self.topic = FolderTopic(spark, str(folder / "topic"), INPUT_TABLES[name])
        self.new_job = lambda: job_factory(spark, str(folder / "job"))

    def publish(self, *rows: dict) -> None:
        self.topic.publish(table(self.spark, self.name, rows))

    def deliver(self, *rows: dict):
        if rows:
            self.publish(*rows)
        job = self.new_job()
        job.catch_up(self.topic.subscribe())
        return job

    def forget_commit(self, batch_id: int) -> None:
        """Simulate a crash after the job's last write but before Spark commits the batch."""
        for file in (self.checkpoint / "commits").glob(f"*{batch_id}*"):
            file.unlink()


def day_to_timestamp(day: int) -> dt.datetime:
    return parse_utc("2023-01-01") + dt.timedelta(days=day)


def make_message(msg_id: int, day: int, close: float | None, ticker: str = "A") -> dict:
    bar = dict.fromkeys(("open", "high", "low", "volume"))
    bar |= {
        "ticker": ticker,
        "date_time": day_to_timestamp(day).isoformat(),
        "close": close,
    }
    return {
        "msg_id": msg_id,
        "arrived_at": day_to_timestamp(100 + msg_id),
        "payload": json.dumps(bar),
    }


def make_landed_bar(landed_id: int, day: int, close: float = 1.0, **overrides) -> dict:
    return {
        "landed_id": landed_id,
        "ticker": "A",
        "date_time": day_to_timestamp(day),
        "close": close,
        **overrides,
    }


def make_minute_bar(bar_time: str, polled_at: str, close: float | None) -> dict:
    timestamps = {
        "bar_time": parse_utc(f"2024-12-02T{bar_time}"),
        "polled_at": parse_utc(f"2024-12-02T{polled_at}"),
    }
    return {
        "symbol": "A",
        **timestamps,
        "open": close,
        "high": close,
        "close": close,
        "volume": 1,
    }


@pytest.mark.parametrize(
    ("query", "sql", "deliveries"),
    [
        (streams.stream_enrich_job, streams_sql.INGESTED_BARS, 1),
        (streams.stream_enrich_job, streams_sql.INGESTED_BARS, 4),
        (streams.stream_late_bars, streams_sql.LATE_BARS, 4),
        (streams.stream_trend_changes, streams_sql.TREND_CHANGES, 4),
        (streams.stream_hourly_health, streams_sql.HOURLY_HEALTH, 3),
    ],
    ids=["ingest-1", "ingest-4", "late-4", "trends-4", "health-3"],
)
def test_batch_size_and_compaction_do_not_affect_output(
    spark, monkeypatch, query, sql, deliveries
):
    monkeypatch.setattr(batches, "FOLD_WIDTH", 2)
    assert_same_rows(
        query(spark, get_dataset_path("sf0.001"), deliveries),
        run_sql(sql, get_dataset_path("sf0.001")),
    )


def test_large_topic_file_is_split_across_partitions(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    exprs = ["id AS msg_id", "now() AS arrived_at", "sha2(string(id), 512) AS payload"]
    topic.publish(spark.range(0, 40_000, numPartitions=1).selectExpr(*exprs))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        counts_df = (
            topic.read()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = [count for _, count in collect_sorted_tuples(counts_df)]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_late_bar_retracts_trend_change(spark, tmp_path):
    history_df = table(spark, "raw_bars", make_stored_bars("A", [to_price(1)]))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "landed_bars",
        lambda *args: watchers.TrendChangeWatcher(*args, history_df),
    )
    assert collect_sorted_tuples(
        feeder.deliver(make_landed_bar(1, 2, 3.0)).result()
    ) == [("A", day_to_timestamp(2), 3, "NEUTRAL", "UP")]
    assert collect_sorted_tuples(
        feeder.deliver(make_landed_bar(2, 1, 2.0)).result()
    ) == [("A", day_to_timestamp(1), 2, "NEUTRAL", "UP")]


def test_lateness_is_fixed_on_arrival_while_indicators_are_recomputed(spark, tmp_path):
    history_df = table(spark, "raw_bars", [])
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "landed_bars",
        lambda *args: watchers.LateBarWatcher(*args, history_df),
    )
    feeder.deliver(
        make_landed_bar(1, 5), make_landed_bar(2, 4, 3.0), make_landed_bar(3, 9)
    )
    late_bars_df = feeder.deliver(
        make_landed_bar(4, -9000, 2.0), make_landed_bar(5, 4, 8.0)
    ).result()
    assert collect_sorted_tuples(
        late_bars_df.select("landed_id", "seconds_behind", "daily_return")
    ) == [
        (2, 86_400, 0.5),
        (4, 9009 * 86_400, None),
    ]


def test_volume_alert_is_raised_once_against_fixed_baseline(spark, tmp_path):
    history_df = table(
        spark,
        "raw_bars",
        [bar | {"volume": 1000} for bar in make_stored_bars("A", [None])],
    )
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "landed_bars",
        lambda *args: watchers.VolumeSpikeWatcher(*args, history_df),
    )
    feeder.deliver(
        make_landed_bar(1, 1, volume=9000),
        make_landed_bar(2, 2, volume=2004),
        make_landed_bar(3, 0, volume=9000),
    )
    feeder.forget_commit(0)
    alerts_df = feeder.deliver(
        make_landed_bar(4, 1, volume=9000), make_landed_bar(5, 3, volume=2005)
    ).result()
    assert collect_sorted_tuples(alerts_df.select("landed_id", "volume_ratio")) == [
        (1, 9.0),
        (5, 2.01),
    ]


def test_latest_tick_is_unaffected_by_batch_replay_and_late_bar(spark, tmp_path):
    tick_topic = FolderTopic(spark, str(tmp_path / "ticks"))
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "minute_bars",
        lambda *args: minutes.TickFeed(*args, tick_topic),
    )
    feeder.deliver(
        make_minute_bar("10:01", "10:02", math.nan),
        make_minute_bar("10:01", "10:01", 2.0),
    )
    feeder.forget_commit(0)
    job = feeder.deliver(make_minute_bar("10:00", "11:00", 1.0))
    assert collect_sorted_tuples(job.result().drop("payload")) == [
        ("A", parse_utc("2024-12-02T10:01"), None)
    ]
    published_ticks = [
        json.loads(payload)
        for (payload,) in collect_sorted_tuples(tick_topic.read().select("payload"))
    ]
    assert published_ticks == [{"symbol": "A", "price": None}] * 2


def test_corrected_minute_bar_can_lower_daily_high(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "minute_bars", minutes.DailyCandles)
    feeder.deliver(
        make_minute_bar("10:00", "10:00", 9.0),
        *[make_minute_bar("10:01", "10:05", 2.0)] * 2,
    )
    corrections = make_minute_bar("10:00", "10:01", 1.0), make_minute_bar(
        "10:01", "10:02", 8.0
    )
    job = feeder.deliver(*corrections, make_minute_bar("10:02", "10:03", math.inf))
    assert collect_sorted_tuples(job.result()) == [
        ("A", dt.date(2024, 12, 2), 1.0, 2.0, None, 2.0, 3, 3)
    ]


def test_late_row_merges_bursts_and_one_minute_gap_does_not_split_them(spark, tmp_path):
    def make_bar_at(seconds: float) -> dict:
        return make_landed_bar(
            0, 0, created_at=day_to_timestamp(0) + dt.timedelta(seconds=seconds)
        )

    feeder = StreamFeeder(spark, tmp_path, "landed_bars", monitors.PublishBurstMonitor)
    job = feeder.deliver(
        make_bar_at(30),
        make_bar_at(150),
        make_bar_at(210.000001),
        {"created_at": day_to_timestamp(0)},
    )
    assert job.result().count() == 3
    assert collect_sorted_tuples(
        feeder.deliver(make_bar_at(90), make_bar_at(30)).result().select("messages")
    ) == [(1,), (4,)]
