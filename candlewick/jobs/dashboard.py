"""Select the dashboard's data source and build its panels."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, timestamp_seconds, unix_date

from candlewick.functions.times import (
    SECONDS_PER_DAY,
    utc_date,
    utc_midnight,
    utc_month,
    within_dates,
)
from candlewick.operators import serving
from candlewick.operators.frames import label_counts
from candlewick.operators.ranking import with_global_row_number, top_n_overall
from candlewick.schemas import MONTH_COLUMN, PRICE, PRICE_COLUMNS, REPORT_ROW
from candlewick.sources.batches import BatchTable
from candlewick.sources.csv_files import read_csv
from candlewick.sources.folders import Folder
from candlewick.sources.store import BarStore
from candlewick.workspace import materialize, run_concurrently, scratch_scope

logger = logging.getLogger(__name__)


def load_rows(processed: BatchTable, report_csv: str) -> tuple[DataFrame, str]:
    """Load report-format rows from a single source and return them with the source name.

    The source is ``live`` if the table is fully readable and non-empty, otherwise ``csv`` if the
    export has rows, otherwise ``none``.
    """
    try:
        processed.verify()
        if not (live_df := processed.read()).isEmpty():
            return serving.to_report_format(live_df), "live"
    except (Py4JJavaError, PySparkException) as error:
        cause = str(getattr(error, "java_exception", error)).splitlines()[0]
        logger.warning(
            "cannot read %s, so the report is served: %s", processed.path, cause
        )
    csv_df = read_csv(processed.spark, report_csv, REPORT_ROW)
    if not csv_df.isEmpty():
        return csv_df, "csv"
    logger.warning(
        "no source is available: neither %s nor %s", processed.path, report_csv
    )
    return csv_df, "none"


def refresh_panels(
    processed: BatchTable, report_csv: str, output: str
) -> dict[str, DataFrame]:
    """Write every panel as Parquet to ``<output>/refresh=<n>/<panel>`` and return them by name.

    Each panel includes a ``data_source`` column. Every refresh writes a new version, so panels
    are never modified while a dashboard is reading them.
    """
    spark = processed.spark
    refresh_id = max(Folder(spark, output).numbers("refresh="), default=0) + 1
    df, source = load_rows(processed, report_csv)
    if source != "live":
        df = _cast_to_store_types(df)

    def write_panel(
        name: str, build: Callable[[DataFrame], DataFrame], input_df: DataFrame
    ) -> tuple:
        panel = build(input_df).withColumn("data_source", lit(source))
        path = f"{output}/refresh={refresh_id}/{name}"
        panel.write.parquet(path)
        return name, spark.read.schema(panel.schema).parquet(path)

    def write_totals_panels(
        builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> list[tuple]:
        totals = materialize(serving.compute_ticker_totals(df), "ticker-totals")
        return run_concurrently(
            spark, *[partial(write_panel, *item, totals) for item in builders.items()]
        )

    totals_builders = {
        "overview": serving.overview_panel,
        "tickers": serving.ticker_list,
        "ticker_summary": serving.summary_panel,
        "snapshot": serving.snapshot_panel,
    }
    with scratch_scope():
        totals_panels, trends_panel = run_concurrently(
            spark,
            partial(write_totals_panels, totals_builders),
            partial(write_panel, "recent_trends", serving.recent_trends, df),
        )
    return dict([*totals_panels, trends_panel])


def summarize_source(processed: BatchTable, report_csv: str) -> DataFrame:
    """Summarize the active source per ticker: bar counts by trend, date range and max return."""
    df, source = load_rows(processed, report_csv)
    date = utc_date("date") if source == "live" else col("date")
    return df.groupBy("ticker", lit(source).alias("data_source")).agg(
        count("*").alias("bars"),
        *label_counts()[:2],
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.max("daily_return_pct").alias("max_return_pct"),
    )


def build_ticker_page(
    store: BarStore,
    ticker: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    raw_row_limit: int = 50,
) -> dict[str, DataFrame]:
    """Build one ticker's panels for an inclusive UTC date range and return them by name.

    Defaults to the first ticker in sorted order and all dates. ``recent_raw`` holds the latest
    stored bars regardless of the range. If no bars match, a warning is logged and the other
    panels are empty.
    """
    if ticker is None:
        ticker = store.raw.read().agg(F.min("ticker")).first()[0]
    ticker_filter = col("ticker") == lit(ticker)
    predicate = ticker_filter & within_dates(col("date_time"), start, end)
    if start is not None:
        predicate &= col(MONTH_COLUMN) >= utc_month(utc_midnight(start))
    if end is not None:
        predicate &= col(MONTH_COLUMN) <= utc_month(utc_midnight(end))
    report_rows = serving.to_report_format(
        store.processed.read(only=lambda df: df.filter(predicate))
    )
    numbered = with_global_row_number(report_rows, ["date"])
    if numbered.isEmpty():
        logger.warning(
            "no bars of %s from %s to %s", ticker, start or "first", end or "last"
        )
    history = numbered.withColumnRenamed("date", "date_time")
    latest_first = [desc("date_time")]
    return {
        "history": history,
        "kpi": top_n_overall(history, latest_first, 1),
        "recent_raw": top_n_overall(
            store.raw.read().filter(ticker_filter), latest_first, raw_row_limit
        ),
        "trend_counts": serving.trend_counts(numbered).drop("range_bars"),
        "recent_trends": serving.recent_trends(numbered),
    }


def _cast_to_store_types(csv_df: DataFrame) -> DataFrame:
    """Cast dates to midnight UTC and prices to decimals so panel schemas match across sources."""
    midnight = timestamp_seconds(unix_date("date").cast("bigint") * SECONDS_PER_DAY)
    prices = {
        name: col(name).try_cast(PRICE) for name in (*PRICE_COLUMNS, "ma_7", "ma_30")
    }
    return csv_df.withColumns({"date": midnight, **prices})
