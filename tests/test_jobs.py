"""Test the batch jobs and the CLI by checking their output on disk."""

import csv
import datetime as dt
import logging
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlewick.cli import main
from candlewick.jobs import dashboard, load
from candlewick.jobs.report import IncrementalReport
from candlewick.operators import daily, merge, stored
from candlewick.plans.catalog import all_queries
from candlewick.schemas import BAR_KEY, POINT_KEY, PRICE_POINT, RAW_BAR
from candlewick.sources.batches import BatchTable, UpsertTable
from candlewick.sources.topics import FolderTopic
from tests.brute_force import daily_bars, make_stored_bars
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_ordered_by,
    to_price,
    table,
    collect_sorted_tuples,
    parse_utc,
    write_dataset,
)


def run(command: str, **options: object) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])


def read_csv_rows(folder: Path) -> list[dict]:
    texts = (file.read_text() for file in sorted(folder.glob("*.csv")))
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def read_panel(output: Path, name: str, refresh: int = 1):
    return pq.read_table(output / f"refresh={refresh}" / name, partitioning=None)


def create_landed_bars_df(spark, *bars: tuple[int, float | None]):
    rows = [
        {"ticker": "A", "date_time": parse_utc(f"2023-01-0{day}"), "close": close}
        | {"created_at": parse_utc(f"2024-12-0{created_day}")}
        for created_day, (day, close) in enumerate(bars, 1)
    ]
    return table(spark, "landed_bars", rows)


@pytest.fixture
def vendor_dir(tmp_path) -> str:
    """Write data where 007 has five recent bars in feed 2 (newest first) and an old one in feed 1."""
    bars = [
        {
            "ticker": ticker,
            "feed_rank": 2,
            "bar_time": f"2024-12-0{day}",
            "close": float(day),
        }
        | {"volume": 1000.0 if day == 3 else 10.5}
        for ticker in ("007", "A=F", "OTHER")
        for day in range(5, 0, -1)
    ]
    bars.append(
        {"ticker": "007", "feed_rank": 1, "bar_time": "2023-01-02", "close": 1.0}
    )
    return write_dataset(
        tmp_path, vendor_bars=bars, watchlists=[{"tickers": "007, silent"}]
    )


def test_report_is_written_overwritten_and_served_offline(
    spark, tmp_path, vendor_dir, caplog
):
    output = tmp_path / "report"
    caplog.set_level(logging.INFO, "candlewick")
    for tickers in ("other", "007, a=f"):
        run(
            "report",
            data_dir=vendor_dir,
            tickers=tickers,
            as_of="2024-12-05",
            output=output,
        )

    assert len(list(output.glob("enriched/ticker=*"))) == 2
    files = sorted(output.glob("enriched/ticker=007/*.parquet"))
    dates = [
        date
        for file in files
        for date in pq.ParquetFile(file).read()["date"].to_pylist()
    ]
    assert dates == [dt.date(2024, 12, day) for day in range(1, 5)]
    summary = [
        (row["ticker"], row["avg_close"]) for row in read_csv_rows(output / "summary")
    ]
    assert summary == [("007", "2.5"), ("A=F", "2.5")]
    assert [row["volume_ratio"] for row in read_csv_rows(output / "volume_spikes")] == [
        "3.88"
    ] * 2
    assert len(read_csv_rows(output / "trend_share")) == 4
    assert len(read_csv_rows(output / "return_vs_volatility")) == 2
    assert "best day 1: 007 on 2024-12-02 closed at 2.00, +100.0000%" in caplog.messages
    assert spark.sql("SELECT open, volume, ma_7 FROM bars_with_returns").count() == 8

    panels_dir = tmp_path / "panels"
    run(
        "dashboard",
        store=tmp_path / "absent",
        report_csv=output / "enriched_csv",
        output=panels_dir,
    )
    assert collect_sorted_tuples(read_panel(panels_dir, "overview")) == [
        (8, 2, dates[0], dates[-1], "csv")
    ]
    assert collect_sorted_tuples(read_panel(panels_dir, "tickers")) == [
        ("007", 1, "csv"),
        ("A=F", 2, "csv"),
    ]


def test_report_does_not_overwrite_unrelated_files(spark, tmp_path, vendor_dir):
    (tmp_path / "summary").write_text("not a report")
    with pytest.raises(FileExistsError):
        run("report", data_dir=vendor_dir, output=tmp_path)
    assert (tmp_path / "summary").read_text() == "not a report"


def test_page_filters_store_by_ticker_and_date_range(
    spark, tmp_path, vendor_dir, caplog
):
    topic = tmp_path / "topic"
    store = tmp_path / "store"
    run(
        "publish",
        data_dir=vendor_dir,
        tickers="007,a=f",
        as_of="2024-12-31",
        topic=topic,
    )
    run("ingest --log-trends", topic=topic, store=store, batch_limit=5)

    def run_page(name: str, **filters: str) -> dict[str, list[tuple]]:
        run("page", store=store, output=tmp_path / name, **filters)
        panel_columns = {"trend_counts": ["ticker", "trend_label", "bars"]}
        return {
            path.name: collect_sorted_tuples(
                pq.read_table(
                    path, columns=panel_columns.get(path.name, ["place", "close"])
                )
            )
            for path in (tmp_path / name).iterdir()
        }

    assert run_page("chosen", ticker="A=F", start="2024-12-02", end="2024-12-03") == {
        "history": [(1, 2), (2, 3)],
        "kpi": [(1, 3)],
        "recent_raw": [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1)],
        "trend_counts": [("A=F", "UP", 2)],
        "recent_trends": [(1, 3), (2, 2)],
    }
    assert run_page("default")["trend_counts"] == [
        ("007", "NEUTRAL", 1),
        ("007", "UP", 4),
    ]
    assert not any(run_page("unknown", ticker="7").values())
    assert "no bars of 7 from first to last" in caplog.messages


def test_backtest_writes_equity_curves_trades_and_summary(spark, tmp_path):
    bars = daily_bars("A", [4.0, 8.0, 16.0, 0.0, 2.0, 32.0, 64.0])
    run(
        "backtest",
        data_dir=write_dataset(tmp_path, daily_bars=bars),
        output=tmp_path / "out",
    )
    assert collect_sorted_tuples(pq.read_table(tmp_path / "out" / "summary")) == [
        ("A", "crossover", 0, 0, 0, 1.0, 0.0),
        ("A", "hold", 5, 1, 1, 16.0, 0.875),
        ("A", "trend", 3, 2, 1, 0.5, 0.875),
    ]
    trades = pq.read_table(
        tmp_path / "out" / "trades", columns=["entry_close", "exit_close"]
    )
    assert collect_sorted_tuples(trades) == [(4.0, 64.0), (8.0, 2.0), (32.0, 64.0)]
    assert pq.read_table(tmp_path / "out" / "equity").num_rows == 3 * 6


def test_ticks_command_publishes_minute_bars_from_folder(spark, tmp_path):
    (tmp_path / "minutes").mkdir()
    now = parse_utc("2024-12-02")
    bar = {"symbol": "A", "bar_time": now, "polled_at": now, "close": 1.5}
    pq.write_table(
        create_arrow_table("minute_bars", [bar]), tmp_path / "minutes" / "first.parquet"
    )
    run(
        "ticks",
        minutes=tmp_path / "minutes",
        topic=tmp_path / "topic",
        folder=tmp_path / "state",
    )
    published_df = FolderTopic(spark, str(tmp_path / "topic")).read()
    assert collect_sorted_tuples(published_df.select("payload")) == [
        ('{"symbol":"A","price":1.5}',)
    ]


def test_queries_are_listed_and_run_by_name(spark, tmp_path, vendor_dir, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    run("query watchlist_coverage", data_dir=vendor_dir, output=tmp_path / "result")
    actual = collect_sorted_tuples(pq.read_table(tmp_path / "result"))
    assert actual == [("007", 1, 6, 5, 5), ("SILENT", 1, 0, 0, 0)]

    earlier_output = tmp_path / "earlier"
    run(
        "query watchlist_coverage",
        data_dir=vendor_dir,
        set="as_of=2024-12-03",
        output=earlier_output,
    )
    assert collect_sorted_tuples(pq.read_table(earlier_output))[0] == (
        "007",
        1,
        6,
        2,
        2,
    )
    with pytest.raises(SystemExit, match="no parameter 'ticker'"):
        run("query watchlist_coverage", data_dir=vendor_dir, set="ticker=A")


def test_incremental_report_matches_full_recompute(spark, tmp_path, either_scale):
    closes = [None if n % 11 == 0 else 10.0 + n % 7 for n in range(150)]
    rows = daily_bars("A", closes, per_date=2) + daily_bars("LATER", closes[:40])
    bars_df = table(spark, "daily_bars", rows)
    report = IncrementalReport(spark, str(tmp_path))
    report.extend(bars_df.filter("bar_id < 101"))
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    report.extend(bars_df.filter("bar_id >= 90"))
    assert report.extend(bars_df).isEmpty()
    assert_same_rows(report.read(), daily.enrich(bars_df))
    assert initial_mtimes == {file: file.stat().st_mtime_ns for file in initial_mtimes}


def test_incremental_report_rejects_and_logs_late_bars(spark, tmp_path, caplog):
    bars_df = table(spark, "daily_bars", daily_bars("A", [1.0, 2.0, 3.0]))
    report = IncrementalReport(spark, str(tmp_path))
    report.extend(bars_df.filter("close != 2"))
    assert collect_sorted_tuples(report.extend(bars_df).select("close")) == [(2.0,)]
    assert "1 bars came too late" in caplog.text and report.read().count() == 2


def test_insert_raw_is_idempotent(spark, tmp_path, either_scale):
    raw_table = BatchTable(spark, str(tmp_path), RAW_BAR)
    raw_table.seed(table(spark, "raw_bars", make_stored_bars("A", [None])))
    for batch_id in (0, 0, 1):
        load.insert_raw(
            create_landed_bars_df(spark, (1, 5.0), (2, -1.0), (2, 2.0), (2, 3.0)),
            raw_table,
            batch_id,
        )
    assert collect_sorted_tuples(raw_table.read().select("close", "source")) == [
        (None, None),
        (2, "vendor"),
    ]


def test_upsert_takes_latest_price_even_if_null_and_preserves_created_at(
    spark, tmp_path, either_scale
):
    points_table = UpsertTable(spark, str(tmp_path), PRICE_POINT, POINT_KEY)
    seed_time = parse_utc("2023-01-01")
    point = {
        "symbol": "A",
        "price_time": seed_time,
        "price": to_price(1),
        "created_at": seed_time,
    }
    points_table.seed(table(spark, "price_points", [point]))
    for batch_id in (0, 1):
        load.upsert_points(
            create_landed_bars_df(spark, (1, 5.0), (2, 2.0), (1, None), (2, 3.0)),
            points_table,
            batch_id,
        )
    actual = collect_sorted_tuples(points_table.read().select("price", "created_at"))
    assert actual == [(None, seed_time), (3, parse_utc("2024-12-02"))]
    assert collect_sorted_tuples(
        points_table.read_with_actions(0).select("action")
    ) == [("inserted",), ("updated",)]


def test_upsert_keeps_existing_row_when_return_overflows_decimal(spark, tmp_path):
    raw_df = table(
        spark,
        "raw_bars",
        make_stored_bars("A", [to_price(5), to_price(5), to_price(5)])[::2],
    )
    processed_table = UpsertTable(
        spark, str(tmp_path), load.DECIMAL_PROCESSED_BAR, BAR_KEY
    )
    processed_table.seed(merge.filter_decimal_compatible(stored.enrich(raw_df)))
    load.upsert_processed_bars(
        create_landed_bars_df(spark, (1, 9.0), (2, 0.0001), (3, 5.0)),
        raw_df,
        processed_table,
        0,
    )
    actual = collect_ordered_by(
        processed_table.read_with_actions(0), ["date_time"], ["daily_return", "action"]
    )
    assert actual == [(None, "updated"), (Decimal("-0.99998"), "inserted"), (0, "kept")]
