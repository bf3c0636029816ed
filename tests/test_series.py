"""Test that splitting a series into blocks distributes the work without changing results."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, last, lit

from candlewick import tuning
from candlewick.operators.frames import cumulative_frame, trailing_frame
from candlewick.operators.lookup import filter_by_keys, lookup_join
from candlewick.operators.ranking import with_global_row_number
from candlewick.operators.series import Series
from candlewick.planning import should_prefilter
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    create_df,
    collect_ordered_by,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    parse_utc,
)

SCHEMA = "key STRING, day INT, id INT, value INT, label STRING"
UNBLOCKED_SERIES = Series("key", ("day", "id"))


def make_skewed_rows() -> list[tuple]:
    """Build rows skewed to key ``hot``, half on one day, with long runs of nulls and labels."""
    rng = random.Random(3)
    key_days = [("hot", 50 if n % 2 else rng.randrange(100)) for n in range(1500)]
    key_days += [(f"calm{n % 9}", rng.randrange(100)) for n in range(90)] + [
        ("single", 1)
    ]
    sort_keys = sorted((key, day, n) for n, (key, day) in enumerate(key_days))
    return [
        (
            *sort_key,
            None if 200 < n < 420 or rng.random() < 0.2 else rng.randrange(-50, n + 1),
            "long" if 600 < n < 900 else rng.choice("aaab"),
        )
        for n, sort_key in enumerate(sort_keys)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, SCHEMA, random.Random(4).sample(make_skewed_rows(), 1591))


@pytest.fixture(scope="module", params=[1, 7, 100])
def series(request, spark, rows):
    with settings(
        spark, {**LARGE_INPUT_CONF, tuning.BLOCK_ROWS.name: str(request.param)}
    ):
        return Series.of(rows, "key", ["day", "id"])


def test_rolling_window_spans_block_boundaries(rows, series):
    def add_window_columns(df, window):
        return df.withColumns(
            {
                "sum": F.sum("value").over(trailing_frame(window, 12)),
                "back": lag("id", 11).over(window),
                "known": last("value", ignorenulls=True).over(cumulative_frame(window)),
            }
        )

    result_df = series.rolling(rows, add_window_columns, 11, [isnull("value")])
    assert_same_rows(result_df, UNBLOCKED_SERIES.rolling(rows, add_window_columns, 11))


def test_rolling_window_handles_blocks_emptied_by_filter(rows, series):
    def add_lag(df, window):
        return df.withColumn("back", lag("id", 3).over(window))

    sparse_df = rows.filter("id % 97 = 0")
    assert_same_rows(
        series.rolling(sparse_df, add_lag, 3),
        UNBLOCKED_SERIES.rolling(sparse_df, add_lag, 3),
    )


@pytest.mark.parametrize("running", [Series.running_max, Series.running_sum])
def test_running_aggregates_carry_across_blocks(rows, series, running):
    value = col("value")
    assert_same_rows(
        running(series, rows, "total", value),
        running(UNBLOCKED_SERIES, rows, "total", value),
    )


def test_runs_are_merged_across_blocks(rows, series):
    expected, seen = [], set()
    for (key, label), run in groupby(
        make_skewed_rows(), key=lambda row: (row[0], row[4])
    ):
        run = list(run)
        expected.append(
            (key, label, len(run), run[0][3], run[-1][3], run[-1][2], key in seen)
        )
        seen.add(key)
    runs_df = series.runs(rows, lambda df, _: df, 1, "label", ["value"])
    columns = [
        "key",
        "label",
        "length",
        "first_value",
        "last_value",
        "last_id",
        "follows_another",
    ]
    assert (
        collect_ordered_by(runs_df, ["key", "first_day", "first_id"], columns)
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_blockwise_join_matches_regular_join(spark, rows, series, how):
    lookup_df = create_df(
        spark, "key STRING, fact INT", [("hot", 1), ("calm1", 2), ("unknown", 3)]
    )
    assert_same_rows(
        series.join(rows, lookup_df, how), rows.join(lookup_df, "key", how)
    )


def test_window_partitions_stay_under_twice_the_block_size(spark, rows):
    with settings(spark, {**LARGE_INPUT_CONF, tuning.BLOCK_ROWS.name: "100"}):
        series = Series.of(rows, "key", ["day", "id"])
    numbered_df = series.rolling(
        rows, lambda df, w: df.withColumn("n", F.row_number().over(w)), 5
    )
    assert numbered_df.agg(F.max("n")).first()[0] < 200
    assert [key for key, _ in collect_sorted_tuples(series.cuts)] == ["hot"]


def test_join_planning_scales_to_many_block_boundaries(spark):
    rows = spark.range(90_000).selectExpr("string(id div 89000) AS key", "id")
    with settings(spark, {**LARGE_INPUT_CONF, tuning.BLOCK_ROWS.name: "1"}):
        series = Series.of(rows, "key", ["id"])
        joined_df = series.join(rows, rows.groupBy("key").count())
        numbered_df = series.running_sum(joined_df, "place", lit(1))
        assert series.most_cuts == 89_000
        assert collect_sorted_tuples(
            numbered_df.filter("place = count").select("id")
        ) == [(88_999,), (89_999,)]


def test_small_inputs_are_not_split(rows):
    assert Series.of(rows, "key", ["day", "id"]).cuts is None


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("100", False)])
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, rows, limit, is_broadcast
):
    lookup_df = rows.groupBy("key").count()
    with settings(spark, {**LARGE_INPUT_CONF, tuning.BROADCAST_BYTES.name: limit}):
        joined_df = lookup_join(rows, lookup_df, "key", spread_by="id")
        assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, rows.join(lookup_df, "key"))


@pytest.mark.parametrize(
    "wanted_days", [[], [-3], [day * day - 40 for day in range(25)]]
)
def test_sparse_key_lookup_pushes_down_filters_and_keeps_all_matches(
    spark, tmp_path, wanted_days
):
    def create_bars_df(days, hours):
        times = [
            parse_utc("1970-01-01") + dt.timedelta(days=d, hours=h)
            for d in days
            for h in hours
        ]
        return create_df(
            spark, "name STRING, time TIMESTAMP", [("A", time) for time in times]
        )

    create_bars_df(range(-50, 600), [0, 23]).write.parquet(str(tmp_path / "bars"))
    stored_df = spark.read.parquet(str(tmp_path / "bars"))
    keys_df = create_bars_df(wanted_days, [23])
    with settings(spark, {tuning.SMALL_INPUT_BYTES.name: "0"}):
        exact_match_df = filter_by_keys(stored_df, keys_df, ["name", "time"])
        same_day_df = filter_by_keys(
            stored_df, keys_df, ["name", "time"], slot_seconds=86_400
        )
    assert_same_rows(exact_match_df, keys_df)
    assert_same_rows(same_day_df, create_bars_df(wanted_days, [0, 23]))
    assert ("GreaterThanOrEqual(time" in get_physical_plan(same_day_df)) == bool(
        wanted_days
    )


def test_batch_of_unknown_size_is_counted_before_prefiltering(spark):
    def create_df_without_stats(num_rows):
        return spark.createDataFrame(spark.range(num_rows).rdd, "id LONG")

    with settings(spark, {tuning.SMALL_INPUT_BYTES.name: "0"}):
        assert should_prefilter(spark.range(10_000), create_df_without_stats(10))
        assert not should_prefilter(spark.range(10_000), create_df_without_stats(5_000))
    assert not should_prefilter(spark.range(10_000), spark.range(1))


def test_global_row_number_spans_range_partitions_in_code_point_order(spark):
    names = [f"T{n}" for n in range(300)] + ["", " A", "a", "^X", "007", "Ö", "￿", "😀"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            create_df(spark, "name STRING", [(name,) for name in names]), ["name"]
        )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert collect_sorted_tuples(numbered_df) == [
        (name, row_number) for row_number, name in enumerate(sorted(names), 1)
    ]
