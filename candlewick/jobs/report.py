"""Batch report job that builds CSV tables and an enriched Parquet dataset from vendor feeds."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import daily, reports, vendor
from candlewick.operators.lookup import lookup_join
from candlewick.operators.views import register_views
from candlewick.planning import is_small, estimate_task_count
from candlewick.schemas import DAILY_BAR, LONG, REPORT_ROW, build_schema
from candlewick.sources.batches import BatchTable
from candlewick.sources.csv_files import write_csv
from candlewick.sources.folders import Folder
from candlewick.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

ENRICHED_PARQUET = "enriched"
ENRICHED_CSV = "enriched_csv"
_REPORT_MARKER = "_candlewick_report"


def run_report(
    vendor_bars: DataFrame,
    tickers: DataFrame,
    as_of: dt.date,
    output: str,
    lookback_days: int = vendor.REPORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write the report for the distinct ``tickers`` to ``output`` and return the enriched dataset.

    Each ticker uses its highest-priority feed that has bars in the lookback window. The enrichment
    stages remain registered as SQL views, and the best and worst days are logged. A rerun
    overwrites the previous report's tables; any other non-empty ``output`` raises
    ``FileExistsError``.
    """
    spark = vendor_bars.sparkSession
    _claim_output_dir(spark, output)
    bars = vendor.prepare_report_bars(vendor_bars, tickers, as_of, lookback_days)
    enriched = materialize(daily.enrich(bars, sequence="row_id"), "report-rows")
    register_views(enriched)
    table_builders = {
        "summary": reports.summary_stats,
        "trend_share": lambda df: reports.trend_share(df).orderBy(
            "ticker", "trend_label"
        ),
        "volume_spikes": lambda df: reports.volume_spikes(df, sequence="row_id"),
        "return_vs_volatility": reports.return_vs_volatility,
        ENRICHED_CSV: lambda df: df.select(*REPORT_ROW.names),
    }

    def export_csv(name: str) -> None:
        write_csv(table_builders[name](enriched), f"{output}/{name}", mode="overwrite")

    dataset_path = f"{output}/{ENRICHED_PARQUET}"
    run_concurrently(
        spark,
        partial(_write_by_ticker, enriched, dataset_path),
        partial(_log_extremes, enriched),
        *[partial(export_csv, name) for name in table_builders],
    )
    return (
        spark.read.schema(enriched.schema)
        .parquet(dataset_path)
        .select(*enriched.columns)
    )


class IncrementalReport:
    """An append-only enriched Parquet dataset that is extended incrementally with newer days."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, build_schema(build_schema(bar_id=LONG), REPORT_ROW)
        )

    def extend(self, bars: DataFrame) -> DataFrame:
        """Append the ``bars`` that are past their ticker's watermark (its last written row).

        Window frames include the latest written rows, so the result matches a full rebuild, and
        replaying bars is a no-op. Late-arriving bars would change rows that are already written,
        so they are skipped with a warning and returned.
        """
        incoming = daily.filter_valid_bars(bars.select("bar_id", *DAILY_BAR.names))
        stored = self.table.read().select(*incoming.columns)
        lookback = daily.get_latest_bars(stored, daily.PRECEDING_ROWS, "place")
        if not is_small(lookback):
            lookback = materialize(lookback, "report-tails")
        watermarks = lookback.filter("place = 1").selectExpr(
            "ticker", "struct(date, bar_id) AS last_written"
        )
        joined = lookup_join(
            incoming, watermarks, "ticker", spread_by="bar_id", how="left"
        )
        new_bars = joined.filter(
            "last_written IS NULL OR struct(date, bar_id) > last_written"
        )
        combined = new_bars.drop("last_written").unionByName(
            lookback, allowMissingColumns=True
        )
        enriched = daily.daily_series(incoming).rolling(
            combined, daily.with_indicators, daily.PRECEDING_ROWS
        )
        self.table.write(enriched.filter("place IS NULL"), self.table.next_batch_id())

        old_bars = joined.filter("struct(date, bar_id) <= last_written").select(
            *incoming.columns
        )
        late_bars = old_bars.join(stored, "bar_id", "left_anti")
        if not old_bars.isEmpty() and (count := late_bars.count()):
            logger.warning(
                "%d bars came too late for %s; rebuild it", count, self.table.path
            )
        return late_bars

    def read(self) -> DataFrame:
        return self.table.read()


def _claim_output_dir(spark: SparkSession, output: str) -> None:
    folder = Folder(spark, output)
    if folder.names() and not folder.holds(_REPORT_MARKER):
        raise FileExistsError(f"{output} is neither empty nor an earlier report")
    folder.mark(_REPORT_MARKER)


def _write_by_ticker(enriched: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ticker. A series may span several files, ordered by name."""
    sort_cols = ("ticker", "date", "row_id")
    partitioned = enriched.repartitionByRange(estimate_task_count(enriched), *sort_cols)
    partitioned.sortWithinPartitions(*sort_cols).write.mode("overwrite").partitionBy(
        "ticker"
    ).parquet(path)


def _log_extremes(enriched: DataFrame) -> None:
    for row in sorted(
        reports.get_best_and_worst_days(enriched, sequence="row_id").collect()
    ):
        logger.info("%s day %d: %s on %s closed at %.2f, %+.4f%%", *row)
