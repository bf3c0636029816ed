import datetime as dt
import math
import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from candlewick import workspace
from candlewick.operators.lookup import filter_by_keys
from candlewick.schemas import BAR_KEY, LANDED_BAR, STORED_BAR
from candlewick.sources import batches, topics
from candlewick.sources.batches import BatchTable, UpsertTable
from candlewick.sources.csv_files import read_csv, write_csv
from candlewick.sources.database import Database
from candlewick.sources.folders import Folder, TemporaryFolder
from tests.brute_force import make_stored_bars
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    to_price,
    settings,
    table,
    collect_sorted_tuples,
    parse_utc,
)

PAIR = "key STRING, value INT"


def create_key_value_df(spark, **values):
    return create_df(spark, PAIR, values.items())


def test_batch_writes_are_idempotent_and_earlier_snapshots_stay_readable(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path / "new"), StructType.fromDDL(PAIR))
    assert (
        collect_sorted_tuples(batch_table.read()) == []
        and batch_table.next_batch_id() == 0
    )
    batch_table.seed(create_key_value_df(spark, a=1))
    batch_table.write(create_key_value_df(spark, b=2), 0)
    batch_table.write(create_key_value_df(spark, ignored=3), 0)
    batch_table.seed(create_key_value_df(spark, ignored=4))
    assert collect_sorted_tuples(batch_table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(batch_table.read(before=0)) == [("a", 1)]
    assert collect_sorted_tuples(batch_table.batch(0)) == [("b", 2)]


def test_uncommitted_and_duplicate_write_attempts_are_ignored(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), StructType.fromDDL(PAIR))
    batch_table.write(create_key_value_df(spark, partial=0), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert not batch_table.has(0) and collect_sorted_tuples(batch_table.read()) == []
    batch_table.write(create_key_value_df(spark, a=1), 0)
    shutil.copytree(
        next(tmp_path.glob("*/_SUCCESS")).parent, tmp_path / "batch_0_0_ffff"
    )
    assert collect_sorted_tuples(batch_table.read()) == [("a", 1)]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_WIDTH", 3)
    rng = random.Random(2)
    upsert_table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(PAIR), ["key"])
    expected = dict.fromkeys("abcdefghijklmnop", 0)
    upsert_table.seed(create_key_value_df(spark, **expected))
    for batch_id in range(13):
        changes = [
            (key, rng.choice([None, batch_id]), rng.choice(["updated", "deleted"]))
            for key in rng.sample("abcdefghijklmnopqrst", 3)
        ]
        upsert_table.write(
            create_df(spark, f"{PAIR}, action STRING", changes), batch_id
        )
        expected |= {key: value for key, value, _ in changes}
        for key in (key for key, _, action in changes if action == "deleted"):
            del expected[key]
    assert dict(collect_sorted_tuples(upsert_table.read())) == expected

    for folder in upsert_table.folded_folders():
        shutil.rmtree(folder)
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_sorted_tuples(upsert_table.read()) == sorted(expected.items())


def test_lookup_prunes_month_partitions_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_WIDTH", 2)
    bars = make_stored_bars("A", [to_price(n) for n in range(90)])
    raw_table = BatchTable(spark, str(tmp_path), STORED_BAR, BAR_KEY)
    # Spark's default timestamp encoding (INT96) has no statistics for data skipping.
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.parquet.outputTimestampType": "INT96"}
    ):
        for batch_id in range(3):
            raw_table.write(table(spark, "raw_bars", bars[batch_id::3]), batch_id)
        assert len(raw_table.folded_folders()) == 2
        for file in tmp_path.glob("*/utc_month=20230[13]/*.parquet"):
            file.write_text("made-up damage, which no scan may meet")
        for before in (1, None):
            keys_df = table(spark, "raw_bars", [bars[45]])
            matched_df = filter_by_keys(
                raw_table.read_by_month(before), keys_df, BAR_KEY
            )
            assert collect_sorted_tuples(matched_df.select("close")) == [(45,)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = ["007", "1e3", " padded ", "", None, 'a,"b"']
    texts += ["two\nlines", "cr\r\nlf", "#x", "Ö😀\\", "NaN"]
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, None, 16777217.0]
    rows = [
        (text, number, dt.date(1, 1, 1), parse_utc("2024-03-10T02:30:00.000001"))
        for text in texts
        for number in numbers
    ]
    source_df = create_df(
        spark, "text STRING, number DOUBLE, date DATE, time TIMESTAMP", rows
    )
    write_csv(source_df, str(tmp_path / "export"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "export"), source_df.schema)
    ) == collect_sorted_tuples(source_df)


def test_missing_csv_reads_as_empty_dataframe(spark, tmp_path):
    result_df = read_csv(spark, str(tmp_path / "missing"), STORED_BAR)
    assert result_df.isEmpty() and result_df.schema == STORED_BAR


def test_database_append_preserves_existing_rows_and_values(spark):
    times = [
        parse_utc("2024-03-10T02:30:00.000001"),
        parse_utc("2024-11-03T06:30"),
        parse_utc("1500-01-01"),
        None,
    ]
    tickers = [" a ", "😀" * 10, "", None]
    rows = [
        {"ticker": t, "date_time": time, "close": 0.1 + 0.2}
        for t, time in zip(tickers, times)
    ]
    landed_df = table(spark, "landed_bars", rows)
    database = Database.embedded(spark)
    database.append(landed_df, "landing")
    database.append(landed_df, "landing")
    assert_same_rows(
        database.read("landing", LANDED_BAR, "date_time"), landed_df.union(landed_df)
    )


def test_ticker_history_pushes_down_exact_match_filter(spark):
    # The last ticker is a synthetic SQL injection attempt.
    tickers = ["A", "A ", "a", "x' OR '1'='1"]
    bars = [
        bar
        for ticker in tickers
        for bar in make_stored_bars(ticker, [to_price("1.0001"), None])
    ]
    database = Database.embedded(spark)
    database.append(table(spark, "raw_bars", bars), "bars", text_keys=["ticker"])
    for ticker in tickers:
        history_df = database.ticker_history("bars", ticker)
        assert "*EqualTo(ticker" in get_physical_plan(history_df)
        actual = collect_sorted_tuples(history_df.select("ticker", "close"))
        assert actual == [(ticker, None), (ticker, to_price("1.0001"))]
    assert database.ticker_history("bars", "unknown").isEmpty()


def test_publish_with_explicit_segment_is_idempotent(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    message_df = table(spark, "bar_messages", [{"payload": "{}"}])
    for segment in (0, 0, None):
        topic.publish(message_df, segment)
    assert collect_sorted_tuples(topic.read().select("segment")) == [(0,), (1,)]


def test_messages_round_trip_through_kafka_records(spark):
    # The broker addresses are placeholders; no connection is made.
    topic = topics.open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/bars")
    assert (topic.servers, topic.name) == ("one.invalid:9092,two.invalid:9092", "bars")
    messages = [("A", 9, '"Ö"'), ("A", 2, "{}")]
    sent_df = create_df(spark, "key STRING, msg_id LONG, payload STRING", messages)
    kafka_df = topics.to_kafka_records(sent_df).selectExpr(
        "*",
        "3 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    )
    received_df = topics.from_kafka_records(kafka_df).orderBy(*topics.MESSAGE_ORDER)
    assert [(row.segment, row.payload) for row in received_df.collect()] == [
        (3, "{}"),
        (3, '"Ö"'),
    ]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_is_required_outside_local_mode():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(
        workspace.get_shared_folder(make_stub_session("local[2]", None))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(create_key_value_df(spark, a=1), "test")
    assert collect_sorted_tuples(materialized_df) == [("a", 1)]
    assert all(
        workspace.get_shared_folder(spark) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder():
        return Folder(spark, workspace.create_scratch_folder(spark, "test"))

    existing_folder = create_folder()
    with workspace.scratch_scope():
        scoped_folders = [
            create_folder(),
            *workspace.run_concurrently(spark, create_folder, create_folder),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
