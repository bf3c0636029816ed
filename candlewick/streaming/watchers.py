"""Streaming jobs that detect late arrivals, trend changes and volume spikes in landed bars."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from candlewick.operators import conform, incremental, merge, reports
from candlewick.operators.lookup import lookup_join_materialized
from candlewick.schemas import (
    BAR_KEY,
    DOUBLE,
    TIMESTAMP,
    LONG,
    PRICE,
    STORED_INDICATORS,
    STRING,
    build_schema,
)
from candlewick.sources.batches import BatchTable, UpsertTable
from candlewick.sources.history import HistoryIndex
from candlewick.streaming.job import StreamJob
from candlewick.workspace import run_concurrently

_KEY_SCHEMA = build_schema(ticker=STRING, date_time=TIMESTAMP)
_NEW_BAR_SCHEMA = build_schema(_KEY_SCHEMA, landed_id=LONG, close=PRICE, volume=LONG)


class NewBarWatcher(StreamJob):
    """Finds the landed bars that ingestion would insert into ``stored_bars`` (read-only)."""

    def __init__(self, spark: SparkSession, folder: str, stored_bars: DataFrame):
        super().__init__(spark, folder)
        self.stored = stored_bars.select(*BAR_KEY, "close", "volume")
        self.added = BatchTable(spark, f"{folder}/added", _NEW_BAR_SCHEMA)
        self.index = HistoryIndex(spark, f"{folder}/index")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previously_added_df = self.added.read(before=batch_id)
        history = self.stored.unionByName(previously_added_df, allowMissingColumns=True)
        self.added.write(
            merge.get_bars_to_insert(conform.accepted(batch), history, "landed_id"),
            batch_id,
        )
        self.watch(self.added.batch(batch_id), history, batch_id)

    @abstractmethod
    def watch(self, new_bars: DataFrame, history: DataFrame, batch_id: int) -> None:
        """Write results for ``new_bars``. In ``history``, only streamed bars have ``landed_id``."""


class LateBarWatcher(NewBarWatcher):
    """Records bars that arrive out of order and keeps their indicators up to date."""

    def __init__(self, spark: SparkSession, folder: str, stored_bars: DataFrame):
        super().__init__(spark, folder, stored_bars)
        delay_schema = build_schema(
            _KEY_SCHEMA, landed_id=LONG, seconds_behind=LONG, close=PRICE
        )
        self.delays = BatchTable(spark, f"{folder}/delays", delay_schema)
        self.indicators = UpsertTable(
            spark,
            f"{folder}/indicators",
            build_schema(_KEY_SCHEMA, STORED_INDICATORS),
            BAR_KEY,
        )

    def watch(self, new_bars: DataFrame, history: DataFrame, batch_id: int) -> None:
        totals = self.index.advance(history, new_bars, batch_id)

        def write_delays() -> None:
            lateness_df = incremental.with_lateness(new_bars, totals, "landed_id")
            self.delays.write(
                lateness_df.filter("seconds_behind IS NOT NULL"), batch_id
            )

        def write_indicators() -> None:
            refreshed_df = incremental.compute_refreshed_rows(history, new_bars, totals)
            self.indicators.write(
                refreshed_df.filter("landed_id IS NOT NULL"), batch_id
            )

        run_concurrently(self.spark, write_delays, write_indicators)

    def result(self) -> DataFrame:
        return self.delays.read().join(self.indicators.read(), list(BAR_KEY))


class TrendChangeWatcher(NewBarWatcher):
    """Records streamed bars where the trend changes, retracting any that a late bar invalidates."""

    def __init__(self, spark: SparkSession, folder: str, stored_bars: DataFrame):
        super().__init__(spark, folder, stored_bars)
        schema = build_schema(
            _KEY_SCHEMA, close=PRICE, previous_label=STRING, trend_label=STRING
        )
        self.changes = UpsertTable(spark, f"{folder}/changes", schema, BAR_KEY)

    def watch(self, new_bars: DataFrame, history: DataFrame, batch_id: int) -> None:
        totals = self.index.advance(history, new_bars, batch_id)
        refreshed_df = incremental.compute_refreshed_rows(history, new_bars, totals)
        action = expr(
            "CASE WHEN previous_label != trend_label THEN 'written'"
            " WHEN NOT is_new THEN 'deleted' END"
        )
        streamed_df = refreshed_df.filter("landed_id IS NOT NULL").withColumn(
            "action", action
        )
        self.changes.write(streamed_df.filter("action IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.changes.read()


class VolumeSpikeWatcher(NewBarWatcher):
    """Emits one alert per new bar whose volume exceeds ``spike_ratio`` times its ticker's mean.

    The means are computed from ``stored_bars`` on the first start and stay fixed afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_bars: DataFrame,
        spike_ratio: float = reports.SPIKE_RATIO,
    ):
        super().__init__(spark, folder, stored_bars)
        self.above = spike_ratio
        totals = reports.compute_volume_totals(stored_bars)
        self.totals = BatchTable(spark, f"{folder}/volume_totals", totals.schema)
        self.totals.seed(totals)
        schema = build_schema(
            _KEY_SCHEMA, landed_id=LONG, volume=LONG, volume_ratio=DOUBLE
        )
        self.alerts = BatchTable(spark, f"{folder}/alerts", schema)

    def watch(self, new_bars: DataFrame, history: DataFrame, batch_id: int) -> None:
        joined_df = lookup_join_materialized(
            new_bars, self.totals.read(), "ticker", spread_by="landed_id"
        )
        ratio_df = joined_df.withColumn("volume_ratio", reports.ratio_to_mean_volume())
        self.alerts.write(ratio_df.filter(col("volume_ratio") > self.above), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
