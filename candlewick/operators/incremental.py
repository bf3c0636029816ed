"""Incremental indicator computation whose cost scales with the batch size, not the history size.

New bars may arrive arbitrarily late. Each depends on the bars just before it and invalidates the
indicators of those just after it. The rest of its ticker's history, and all other tickers, are
neither shuffled nor rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    reverse,
    sort_array,
    struct,
    when,
)

from candlewick.functions.times import SECONDS_PER_DAY, time_bucket_start
from candlewick.operators import stored
from candlewick.operators.frames import (
    LONG_AVERAGE_ROWS,
    SHORT_AVERAGE_ROWS,
    cumulative_frame,
    trailing_frame,
)
from candlewick.operators.lookup import filter_by_keys, filter_by_names, lookup_join
from candlewick.operators.series import Series
from candlewick.planning import should_prefilter, is_small
from candlewick.schemas import BAR_KEY, MONTH_COLUMN, STORED_INDICATORS
from candlewick.workspace import materialize

PERIOD_SECONDS = 14 * SECONDS_PER_DAY
# Number of bars searched first when rebuilding a window frame as of arrival. Any value at least as
# large as the frame gives the same results.
LOOK_BACK_ROWS = 2 * SHORT_AVERAGE_ROWS


def compute_period_totals(bars: DataFrame) -> DataFrame:
    """Return the count of ``closes`` and ``newest`` bar time per ticker and two-week ``period``.

    Totals of disjoint sets of bars can be combined with a plain union.
    """
    return bars.groupBy("ticker", _period_start()).agg(
        count("close").alias("closes"), F.max("date_time").alias("newest")
    )


def prune_history(history: DataFrame, totals: DataFrame, bars: DataFrame) -> DataFrame:
    """Prune ``history`` to the periods within lookback range of ``bars``, in either direction.

    Uses the history's period ``totals``, whose size per ticker is bounded by the date range. A
    period is kept if fewer than ``stored.LOOKBACK_ROWS`` closes separate it from a period that
    contains any of ``bars``.
    """
    marked_periods = bars.select(
        "ticker", _period_start(), lit(True).alias("is_marked")
    )
    periods = (
        totals.unionByName(marked_periods, allowMissingColumns=True)
        .groupBy("ticker", "period")
        .agg(
            expr("coalesce(sum(closes), 0) AS closes"),
            F.max("is_marked").alias("is_marked"),
        )
    )

    def count_closes_since_marked(sort_order: Column) -> Column:
        frame = cumulative_frame(Window.partitionBy("ticker").orderBy(sort_order))
        total = F.sum("closes").over(frame)
        return total - col("closes") - F.max(when(col("is_marked"), total)).over(frame)

    closes_between = least(
        count_closes_since_marked(asc("period")),
        count_closes_since_marked(desc("period")),
    )
    nearby_periods = periods.withColumn("between", closes_between).filter(
        col("between") < stored.LOOKBACK_ROWS
    )
    nearby_periods = materialize(
        nearby_periods.select("ticker", col("period").alias("date_time")), "periods"
    )
    return materialize(
        filter_by_keys(history, nearby_periods, BAR_KEY, PERIOD_SECONDS),
        "neighbourhood",
    )


def compute_refreshed_rows(
    history: DataFrame, new_bars: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return the rows to write: ``new_bars`` and the ``history`` rows whose lookback includes them.

    Each row has its indicators, ``is_new``, and the preceding bar's label as ``previous_label``.
    Columns missing from either input are filled with nulls. Pass the history's period ``totals``
    if they are already available.
    """

    def add_indicators_and_flags(bars: DataFrame, window: WindowSpec) -> DataFrame:
        is_new = col("is_new")
        last_close_is_new = last(when(stored.has_close(), is_new), True).over(
            cumulative_frame(window)
        )
        flagged = bars.withColumn("_changed", is_new | last_close_is_new)
        return stored.with_indicators(flagged, window).withColumns(
            {
                "_changed": F.max("_changed").over(
                    trailing_frame(window, LONG_AVERAGE_ROWS)
                ),
                "previous_label": lag("trend_label").over(window),
            }
        )

    bars, series = _union_with_history(history, new_bars, totals=totals)
    enriched = series.rolling(
        bars, add_indicators_and_flags, stored.LOOKBACK_ROWS, [stored.has_close()]
    )
    return enriched.filter("_changed").drop("_changed")


def enrich_new(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return ``new_bars`` with indicators computed in event-time order alongside ``history``."""
    return (
        stored.enrich(*_union_with_history(history, new_bars))
        .filter("is_new")
        .drop("is_new")
    )


def enrich_keys(history: DataFrame, new_bars: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored or new bar for each key, with indicators computed over both inputs.

    ``keys`` must be distinct. Its extra columns are passed through.
    """
    enriched = stored.enrich(*_union_with_history(history, new_bars, keys))
    return enriched.drop("is_new").join(keys, list(BAR_KEY))


def recompute_stale_rows(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return stored bars whose indicators ``new_bars`` change, with new values and the old label.

    Old and new values are computed on the same sorted partitions, which avoids a join.
    """
    indicator_cols = STORED_INDICATORS.names

    def compute_before_and_after(bars: DataFrame, window: WindowSpec) -> DataFrame:
        after = stored.with_indicators(bars, window).filter("NOT is_new")
        packed = after.select(*bars.columns, struct(*indicator_cols).alias("_after"))
        return stored.with_indicators(packed, window)

    bars, series = _union_with_history(
        history.select(*BAR_KEY, "close"), new_bars.select(*BAR_KEY, "close")
    )
    comparison = series.rolling(
        bars,
        compute_before_and_after,
        stored.LOOKBACK_ROWS,
        [stored.has_close(), col("is_new")],
    )
    is_unchanged = " AND ".join(f"{name} <=> _after.{name}" for name in indicator_cols)
    changed = comparison.filter(f"NOT ({is_unchanged})")
    return changed.selectExpr(*BAR_KEY, "_after.*", "trend_label AS old_trend_label")


def with_lateness(
    new_bars: DataFrame, totals: DataFrame, arrival_col: str
) -> DataFrame:
    """Add ``seconds_behind``, the bar's lag behind its ticker's high-water mark; null if not late.

    The high-water mark is the latest event time in the history's period ``totals`` or in any
    earlier arrival.
    """
    if not is_small(totals):
        totals = filter_by_names(totals, new_bars, "ticker", spread_by="period")
    high_water_marks = totals.groupBy("ticker").agg(
        F.max("newest").alias("_stored_until")
    )
    joined = lookup_join(
        new_bars, high_water_marks, "ticker", spread_by=arrival_col, how="left"
    )
    series = Series.of(new_bars, "ticker", [arrival_col])
    with_running_max = series.running_max(
        joined, "_until", greatest("date_time", "_stored_until")
    )
    return with_running_max.selectExpr(
        *new_bars.columns,
        "if(_until > date_time, (unix_micros(_until) - unix_micros(date_time)) div 1000000, NULL)"
        " AS seconds_behind",
    )


def with_labels_at_arrival(
    history: DataFrame,
    messages: DataFrame,
    first_arrivals: DataFrame,
    arrival_cols: Sequence[str],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add each message's bar ``close`` and ``trend_label`` as of just after the message arrived.

    ``first_arrivals`` is a materialized table of each key's first message and close, where
    ``is_new`` flags those that insert a bar into ``history``. Each bar is labelled once over all
    bars, and that label applies to messages that arrived once its window frame was complete. For
    earlier messages, bars that had not yet arrived are excluded from the lookback. The rest of the
    series is searched only if too few bars remain.
    """
    arrival_order = struct(*arrival_cols)
    new_bars = first_arrivals.filter("is_new").select(
        *BAR_KEY, "close", arrival_order.alias("came")
    )
    required_cols = [
        name for name in history.columns if name in (*BAR_KEY, "close", MONTH_COLUMN)
    ]
    bars, series = _union_with_history(
        history.select(*required_cols),
        new_bars,
        first_arrivals.select(*BAR_KEY),
        totals,
    )
    frames = series.rolling(bars, _with_look_back, LOOK_BACK_ROWS)
    frames = frames.select(*BAR_KEY, "close", "trend_label", "_complete", "_near")

    arrived_bars = F.filter(
        "_near", lambda bar: isnull(bar["came"]) | (bar["came"] <= arrival_order)
    )
    closes_at_arrival = F.slice(reverse(arrived_bars), 1, SHORT_AVERAGE_ROWS)["close"]
    joined = messages.join(frames, list(BAR_KEY))
    joined = joined.withColumn(
        "_closes", when(arrival_order < col("_complete"), closes_at_arrival)
    )
    early_label = when(
        isnotnull("_closes"), stored.trend_label_from_closes(col("_closes"))
    )
    needs_full_search = f"array_size(_closes) < {SHORT_AVERAGE_ROWS} AND array_size(_near) = {LOOK_BACK_ROWS}"
    label = when(
        expr(f"({needs_full_search}) IS NOT TRUE"), coalesce(early_label, "trend_label")
    )
    labelled = joined.select(*messages.columns, "close", label.alias("trend_label"))
    labelled = materialize(labelled, "labelled")

    unresolved = labelled.filter("trend_label IS NULL").drop("trend_label")
    if unresolved.isEmpty():
        return labelled
    resolved = unresolved.join(
        _labels_from_runs(bars, unresolved, arrival_cols), list(arrival_cols)
    )
    return labelled.filter("trend_label IS NOT NULL").unionByName(resolved)


def _with_look_back(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Return one bar per key with indicators and ``_complete``, the last arrival in its frame.

    ``_near`` holds the lookback bars, oldest first and including the bar itself. It is null if the
    bar's own arrival completed the frame.
    """
    window = window.orderBy("date_time", "close")
    lookback_bars = collect_list(struct("came", "close")).over(
        trailing_frame(window, LOOK_BACK_ROWS)
    )
    enriched = stored.with_indicators(bars, window).withColumns(
        {
            "_complete": F.max("came").over(trailing_frame(window, SHORT_AVERAGE_ROWS)),
            "_near": lookback_bars,
            "_next": lead("date_time").over(window),
        }
    )
    deduplicated = enriched.filter("NOT _next <=> date_time").drop("_next")
    return deduplicated.withColumn("_near", expr("if(_complete <=> came, NULL, _near)"))


def _labels_from_runs(
    bars: DataFrame, messages: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Return each message's ``arrival_cols`` and ``trend_label`` using an unbounded lookback.

    A message's label depends on the history and the n bars received for its ticker so far. As in a
    Fenwick tree, those bars are split into one *run* per set bit of n. Each run is queried for its
    latest bars up to the message's event time, and the latest across all runs form the window
    frame. The work therefore grows logarithmically with n, regardless of arrival order.
    """
    bars = filter_by_names(bars, messages, "ticker", spread_by="date_time")
    arrivals = bars.filter("is_new").select("came.*", *BAR_KEY, "close", "is_new")
    arrivals = arrivals.unionByName(
        messages.select(*arrival_cols, *BAR_KEY), allowMissingColumns=True
    )
    arrivals = arrivals.withColumn("asks", isnull("is_new"))
    arrival_series = Series.of(arrivals, "ticker", [*arrival_cols, "asks"])
    arrivals = materialize(
        arrival_series.running_sum(arrivals, "n", expr("if(asks, 0, 1)")), "arrivals"
    )
    new_bars = arrivals.filter("is_new").selectExpr(
        *BAR_KEY, "close", "is_new", "n - 1 AS n"
    )
    bars = bars.filter("NOT is_new").unionByName(new_bars, allowMissingColumns=True)
    num_levels = arrivals.agg(F.max("n")).first()[0].bit_length()

    def assign_runs(df: DataFrame, condition: str, position_expr: str) -> DataFrame:
        """Explode each row into its matching runs. Level -1 is the run for the history."""
        levels = df.selectExpr("*", f"explode(sequence(-1, {num_levels - 1})) AS level")
        matched = levels.selectExpr("*", "shiftright(n, level) AS upper_digits").filter(
            condition
        )
        run_key = (
            f"struct(ticker, level, if(level < 0, 0, {position_expr}) AS position)"
        )
        return matched.withColumn("run", expr(run_key))

    queries = assign_runs(
        arrivals.filter("asks"), "level < 0 OR upper_digits % 2 = 1", "upper_digits - 1"
    )
    queries = queries.selectExpr("run", "date_time", "true AS asks", *arrival_cols)
    run_bars = assign_runs(
        bars, "if(level < 0, NOT is_new, upper_digits % 2 = 0)", "upper_digits"
    )
    run_bars = run_bars.selectExpr("run", "date_time", "false AS asks", "close")

    def with_frame(df: DataFrame, window: WindowSpec) -> DataFrame:
        row_type_window = trailing_frame(series.window("asks"), SHORT_AVERAGE_ROWS)
        frame = collect_list(struct("date_time", "close")).over(row_type_window)
        with_bar_frames = df.withColumn("frame", when(~col("asks"), frame))
        return with_bar_frames.withColumn(
            "frame", last("frame", True).over(cumulative_frame(window))
        )

    timeline = run_bars.unionByName(queries, allowMissingColumns=True)
    series = Series.of(timeline, "run", ["date_time", "asks"])
    run_frames = series.rolling(timeline, with_frame, SHORT_AVERAGE_ROWS, [col("asks")])
    latest_first = sort_array(flatten(collect_list("frame")), asc=False)
    closes = F.slice(latest_first, 1, SHORT_AVERAGE_ROWS)["close"].alias("closes")
    frames = run_frames.filter("asks").groupBy(*arrival_cols).agg(closes)
    return frames.select(
        *arrival_cols,
        stored.trend_label_from_closes(col("closes")).alias("trend_label"),
    )


def _period_start() -> Column:
    return time_bucket_start("date_time", PERIOD_SECONDS).alias("period")


def _union_with_history(
    history: DataFrame,
    new_bars: DataFrame,
    keys: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> tuple[DataFrame, Series]:
    """Union both inputs with an ``is_new`` flag, pruning ``history`` first if it is large."""
    if not (is_small(new_bars) and is_small(history)):
        new_bars = materialize(new_bars, "new-bars")
    target_keys = new_bars if keys is None else keys
    if not is_small(history):
        should_prune = should_prefilter(history, target_keys)
        history = filter_by_names(history, target_keys, "ticker", spread_by="date_time")
        if should_prune and totals is None:
            history = prune_history(
                history, compute_period_totals(history), target_keys
            )
        elif should_prune:
            target_totals = filter_by_names(
                totals, target_keys, "ticker", spread_by="period"
            )
            history = prune_history(history, target_totals, target_keys)
    bars = history.withColumn("is_new", lit(False)).unionByName(
        new_bars.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return bars, stored.build_stored_series(bars)
