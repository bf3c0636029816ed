"""Test edge cases and physical plans for report tables and dashboard panels."""

import datetime as dt

import pytest

from candlewick.operators import daily, reports, serving, stored
from candlewick.plans import report
from candlewick.plans import serving as serving_plans
from tests.brute_force import daily_bars, make_stored_bars
from tests.support import (
    get_dataset_path,
    collect_ordered_by,
    get_physical_plan,
    to_price,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


def create_bars_with_volumes(spark, **volumes_by_ticker):
    rows = [
        bar | {"volume": volume}
        for ticker, volumes in volumes_by_ticker.items()
        for bar, volume in zip(daily_bars(ticker, [1.0] * len(volumes)), volumes)
    ]
    return table(spark, "daily_bars", rows)


def test_volume_spikes_use_rounded_ratio(spark):
    bars_df = create_bars_with_volumes(
        spark, UNDER=[2004, 498, 498], TIE=[2005, 498, 497], OVER=[2006, 497, 497]
    )
    spikes_df = reports.volume_spikes(bars_df).select("place", "ticker", "volume_ratio")
    assert collect_sorted_tuples(spikes_df) == [(1, "OVER", 2.01), (2, "TIE", 2.01)]


def test_volume_ratio_handles_edge_case_volumes(spark):
    max_long = 2**63 - 1
    bars_df = create_bars_with_volumes(
        spark,
        HUGE=[max_long, max_long],
        NONE=[None],
        ZERO=[5, -5],
        MINUS=[-1, -2, None],
    )
    actual = collect_ordered_by(
        reports.with_volume_ratio(bars_df), ["bar_id"], ["avg_volume", "volume_ratio"]
    )
    assert actual == [
        *[(max_long, 1.0)] * 2,
        (None, None),
        *[(0, None)] * 2,
        (-2, 0.67),
        (-2, 1.33),
        (-2, None),
    ]


def test_tied_returns_rank_by_ticker_and_can_be_both_best_and_worst(spark):
    rows = (
        daily_bars("b", [1.0, 2.0])
        + daily_bars("Z", [2.0, 4.0])
        + daily_bars("ONE", [1.0])
    )
    ranked_df = reports.get_best_and_worst_days(
        daily.enrich(table(spark, "daily_bars", rows))
    )
    assert collect_sorted_tuples(ranked_df.select("side", "place", "ticker")) == [
        ("best", 1, "Z"),
        ("best", 2, "b"),
        ("worst", 1, "Z"),
        ("worst", 2, "b"),
    ]


def test_latest_prices_keep_nulls_while_snapshot_uses_last_non_null(spark):
    enriched_df = stored.enrich(
        table(spark, "raw_bars", make_stored_bars("A", [to_price("1.125"), None]))
    )
    assert collect_dicts(serving.get_latest_prices(enriched_df))[0]["close"] is None
    assert (
        collect_dicts(
            serving.get_latest_snapshot(serving.to_report_format(enriched_df))
        )[0]["close"]
        == 1.12
    )


def test_price_history_ends_at_midnight_while_date_range_includes_full_day(spark):
    enriched_df = stored.enrich(
        table(spark, "raw_bars", make_stored_bars("A", [to_price(1)] * 6, hours=12))
    )
    day = dt.date(2023, 1, 2)
    assert serving.get_price_history(enriched_df, "A", day, day).count() == 1
    assert serving.get_price_history(enriched_df, "A", start=day).count() == 4
    assert serving.get_price_history(enriched_df, "A", end=day).count() == 3
    assert serving.get_price_history(enriched_df, "a").count() == 0
    assert (
        serving.filter_date_range(
            serving.to_report_format(enriched_df), day, day
        ).count()
        == 2
    )


def test_unused_indicators_and_columns_are_pruned(spark):
    plan = get_physical_plan(report.moving_averages(spark, get_dataset_path("sf0.001")))
    assert "stddev" not in plan and "volume" not in plan


def test_ticker_and_time_filters_are_pushed_down(spark):
    scans = get_physical_plan(
        serving_plans.price_history(spark, get_dataset_path("sf0.001"))
    ).split("FileScan")
    assert len(scans) > 1
    for scan in scans[1:]:
        pushed_filters = scan.split("PushedFilters")[1].split("ReadSchema")[0]
        assert (
            "EqualTo(ticker,ZQVX)" in pushed_filters and "date_time" in pushed_filters
        )


def test_latest_prices_apply_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        serving_plans.latest_prices(spark, get_dataset_path("sf0.001"))
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]
