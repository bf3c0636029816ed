"""Command-line interface with one subcommand per job and one for the built-in queries."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlewick.jobs import dashboard
from candlewick.jobs.backfill import backfill
from candlewick.jobs.backtest import run_backtest
from candlewick.jobs.publish import PUBLISHED_FEED_RANK, publish_cycle
from candlewick.jobs.report import run_report
from candlewick.operators import daily, vendor
from candlewick.operators.views import VIEW_INDICATORS, register_views
from candlewick.plans.catalog import Query, all_queries
from candlewick.schemas import MINUTE_BAR
from candlewick.session import create_session
from candlewick.sources.csv_files import write_csv
from candlewick.sources.database import Database
from candlewick.sources.store import BarStore
from candlewick.sources.tables import read_table
from candlewick.sources.topics import open_topic
from candlewick.streaming.consumer import (
    BarConsumer,
    DatabaseLander,
    MessageLander,
    TrendLoggingConsumer,
)
from candlewick.streaming.job import StreamJob
from candlewick.streaming.minutes import TickFeed

_DATA_HELP = "the folder of input tables"
_STORE_HELP = "the folder that ingest writes"
_TOPIC_HELP = "a folder, or kafka://host:port/name"
_EVERY_HELP = (
    "keep running at an interval like '60 seconds' (default: stop when caught up)"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    options.run(options)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = all_queries()[options.name]
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    _output_result(query(create_session(), options.data_dir, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    """Run SQL against the store tables and the report's daily bar views."""
    spark = create_session()
    if options.store:
        BarStore(spark, options.store).register_views()
    if options.data_dir:
        register_views(daily.enrich(read_table(spark, options.data_dir, "daily_bars")))
    _output_result(spark.sql(options.text), options)


def _report(options: argparse.Namespace) -> None:
    """Write the batch report from the vendor bars."""
    bars, tickers = _read_vendor_inputs(create_session(), options)
    run_report(bars, tickers, options.as_of, options.output, options.lookback_days)


def _publish(options: argparse.Namespace) -> None:
    """Publish one cycle of vendor bar messages and output the message count per ticker."""
    spark = create_session()
    bars, tickers = _read_vendor_inputs(spark, options)
    topic = open_topic(spark, options.topic)
    counts = publish_cycle(
        bars, tickers, options.as_of, topic, options.lookback_days, options.feed
    )
    _output_result(counts.orderBy("messages", "ticker"), options)


def _ingest(options: argparse.Namespace) -> None:
    """Ingest the bar topic into a store's raw, processed, price point and audit tables."""
    spark = create_session()
    job = (TrendLoggingConsumer if options.log_trends else BarConsumer)(
        spark, options.store
    )
    if options.seed_from:
        job.store.seed_from(options.seed_from)
    _run_consumer(job, options)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill a store's missing bars from vendor files and list the invalid files."""
    spark = create_session()
    files = read_table(spark, options.data_dir, "vendor_files")
    _, invalid_files = backfill(files, BarStore(spark, options.store))
    _output_result(invalid_files, options)


def _backtest(options: argparse.Namespace) -> None:
    """Backtest the daily bar signals and write the equity curves, trades and summary."""
    bars = read_table(create_session(), options.data_dir, "daily_bars")
    run_backtest(bars, options.output).show()


def _land(options: argparse.Namespace) -> None:
    """Append all decoded bar messages to a Parquet or JDBC table without validation."""
    spark = create_session()
    if options.jdbc_url:
        job = DatabaseLander(
            options.folder, Database.at(spark, options.jdbc_url), options.table
        )
    else:
        job = MessageLander(spark, options.folder)
    _run_consumer(job, options)


def _ticks(options: argparse.Namespace) -> None:
    """Stream one-minute bars from a directory and publish each symbol's latest close."""
    spark = create_session()
    minute_bars = spark.readStream.schema(MINUTE_BAR).parquet(options.minutes)
    job = TickFeed(spark, options.folder, open_topic(spark, options.topic))
    job.start(minute_bars, options.every).awaitTermination()


def _dashboard(options: argparse.Namespace) -> None:
    """Refresh the dashboard panels from a store, falling back to the report CSV."""
    processed = BarStore(create_session(), options.store).processed
    dashboard.refresh_panels(processed, options.report_csv, options.output)[
        "overview"
    ].show()


def _page(options: argparse.Namespace) -> None:
    """Output one ticker's history, KPIs, trends and latest raw bars from a store."""
    store = BarStore(create_session(), options.store)
    panels = dashboard.build_ticker_page(
        store, options.ticker, options.start, options.end
    )
    for name, panel in panels.items():
        _output_result(panel, options, name)


def _output_result(df: DataFrame, options: argparse.Namespace, name: str = "") -> None:
    if options.output is None:
        if name:
            print(name)
        df.show(truncate=False)
    elif options.format == "csv":
        write_csv(df, f"{options.output}/{name}")
    else:
        df.write.parquet(f"{options.output}/{name}")


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` parameter of ``query``, converting it to the type of its default."""
    name, _, text = setting.partition("=")
    _, _, *optional_params = inspect.signature(query).parameters.values()
    types = {parameter.name: type(parameter.default) for parameter in optional_params}
    if name not in types:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has {list(types)}"
        )
    return name, (
        dt.date.fromisoformat(text) if types[name] is dt.date else types[name](text)
    )


def _read_vendor_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.tickers is None:
        watchlists = read_table(spark, options.data_dir, "watchlists")
    else:
        watchlists = spark.range(1).select(lit(options.tickers).alias("tickers"))
    return read_table(
        spark, options.data_dir, "vendor_bars"
    ), vendor.get_watched_tickers(watchlists)


def _run_consumer(job: StreamJob, options: argparse.Namespace) -> None:
    topic = open_topic(job.spark, options.topic, options.batch_limit)
    stream = (
        topic.subscribe_from_end(job.folder)
        if options.from_latest
        else topic.subscribe()
    )
    job.start(stream, options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candlewick", description="Price bar analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument("--data-dir", required=True, help=_DATA_HELP)
    query_cmd.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    _add_result_options(query_cmd)

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("text")
    sql_cmd.add_argument(
        "--store", help="gives the views raw, processed, points and audit"
    )
    sql_cmd.add_argument(
        "--data-dir", help=f"gives the views {', '.join(VIEW_INDICATORS)}"
    )
    _add_result_options(sql_cmd)

    report_cmd = add_command("report", _report)
    _add_vendor_options(report_cmd, vendor.REPORT_LOOKBACK_DAYS)
    report_cmd.add_argument(
        "--output", required=True, help="a new folder or an earlier report"
    )

    publish_cmd = add_command("publish", _publish)
    _add_vendor_options(publish_cmd, vendor.PUBLISH_LOOKBACK_DAYS)
    publish_cmd.add_argument("--topic", required=True, help=_TOPIC_HELP)
    publish_cmd.add_argument(
        "--feed", type=int, default=PUBLISHED_FEED_RANK, help="the feed rank to send"
    )
    _add_result_options(publish_cmd)

    ingest_cmd = add_command("ingest", _ingest)
    _add_consumer_options(ingest_cmd)
    ingest_cmd.add_argument(
        "--store", required=True, help="the folder of the tables and checkpoint"
    )
    ingest_cmd.add_argument(
        "--seed-from", help="a folder of input tables to start a new store from"
    )
    ingest_cmd.add_argument(
        "--log-trends", action="store_true", help="audit each bar's trend too"
    )

    backfill_cmd = add_command("backfill", _backfill)
    backfill_cmd.add_argument("--data-dir", required=True, help=_DATA_HELP)
    backfill_cmd.add_argument(
        "--store", required=True, help=f"{_STORE_HELP}; stop ingest first"
    )
    _add_result_options(backfill_cmd)

    backtest_cmd = add_command("backtest", _backtest)
    backtest_cmd.add_argument("--data-dir", required=True, help=_DATA_HELP)
    backtest_cmd.add_argument("--output", required=True, help="a new folder")

    land_cmd = add_command("land", _land)
    _add_consumer_options(land_cmd)
    land_cmd.add_argument(
        "--folder", required=True, help="the folder of the table and checkpoint"
    )
    land_cmd.add_argument("--jdbc-url", help="land in this database instead")
    land_cmd.add_argument(
        "--table", default="landed_messages", help="the table in that database"
    )

    ticks_cmd = add_command("ticks", _ticks)
    ticks_cmd.add_argument(
        "--minutes", required=True, help="the folder that Parquet files arrive in"
    )
    ticks_cmd.add_argument("--topic", required=True, help=_TOPIC_HELP)
    ticks_cmd.add_argument(
        "--folder", required=True, help="the folder of the state and checkpoint"
    )
    ticks_cmd.add_argument("--every", help=_EVERY_HELP)

    dashboard_cmd = add_command("dashboard", _dashboard)
    dashboard_cmd.add_argument("--store", required=True, help=_STORE_HELP)
    dashboard_cmd.add_argument(
        "--report-csv", required=True, help="the report's enriched CSV export"
    )
    dashboard_cmd.add_argument(
        "--output", required=True, help="the folder of the numbered refreshes"
    )

    page_cmd = add_command("page", _page)
    page_cmd.add_argument("--store", required=True, help=_STORE_HELP)
    page_cmd.add_argument("--ticker", help="default: the first in sorted order")
    page_cmd.add_argument(
        "--start", type=dt.date.fromisoformat, help="the first UTC date, yyyy-mm-dd"
    )
    page_cmd.add_argument(
        "--end", type=dt.date.fromisoformat, help="the last UTC date, yyyy-mm-dd"
    )
    _add_result_options(page_cmd)
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for all rows (default: show the first)"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def _add_vendor_options(parser: argparse.ArgumentParser, lookback_days: int) -> None:
    today = dt.datetime.now(dt.UTC).date()
    parser.add_argument("--data-dir", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--tickers", help="comma-separated (default: those of all watchlists)"
    )
    parser.add_argument("--lookback-days", type=int, default=lookback_days)
    parser.add_argument(
        "--as-of", type=dt.date.fromisoformat, default=today, help="yyyy-mm-dd"
    )


def _add_consumer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    parser.add_argument(
        "--from-latest", action="store_true", help="skip the backlog at first"
    )
    parser.add_argument("--every", help=_EVERY_HELP)
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most Kafka messages, or files of a folder, that one micro-batch takes",
    )
