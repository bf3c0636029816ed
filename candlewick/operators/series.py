"""Skew-resistant window operations over keyed series, where one key may hold most of the rows.

``Window.partitionBy(key)`` sends each key to a single task. :class:`Series` samples the input,
splits every long series into consecutive *blocks* of roughly equal size and evaluates windows per
block. The small amount of state a block needs from earlier blocks is supplied separately: a few
overlap rows for a sliding frame, or one value for a running total. Split points affect only how
work is distributed, never the results. Short series are not split, and if there are no long series
the plan uses a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    product,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from candlewick.operators.frames import preceding_frame, cumulative_frame
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.recurrence import LinearRecurrence, scan_recurrences
from candlewick.planning import is_small
from candlewick.tuning import BLOCK_ROWS, SHUFFLE_PARTITIONS

MIN_BLOCK_ROWS = 50_000
BLOCKS_PER_PARTITION = 16
SAMPLES_PER_BLOCK = 20
# A series that spans only a few blocks is not worth splitting.
MIN_SPLIT_POINTS = 4
# Block size grows with the input to keep the block count within this limit. This bounds the sample,
# the split points and every per-block table below, making them safe to broadcast.
MAX_BLOCKS = 100_000

# Blocks of a split series are numbered from 1; an unsplit series is block 0.
_BLOCK = "_block"
_LAST_BLOCK = "_last_block"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``key`` and sorted ascending by ``order``. Create with :meth:`of`."""

    key: str
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def of(cls, df: DataFrame, key_col: str, order_cols: Sequence[str]) -> Series:
        """Create a series with split points chosen by sampling ``df``.

        The result applies to any DataFrame with the key and order columns, so pass the cheapest
        one with a representative distribution.
        """
        split_points = (
            None if is_small(df) else _choose_split_points(df, key_col, order_cols)
        )
        if split_points is None:
            return cls(key_col, tuple(order_cols))
        # Collect the split points as literal data so they stay the same across task retries.
        split_table = split_points.toArrow()
        if not split_table.num_rows:
            return cls(key_col, tuple(order_cols))
        max_splits = max(len(positions) for positions in split_table["_cuts"])
        return cls(
            key_col,
            tuple(order_cols),
            df.sparkSession.createDataFrame(split_table),
            max_splits,
        )

    def window(self, *subgroup_cols: str) -> WindowSpec:
        """Return a window partitioned by block and ``subgroup_cols``, for use in :meth:`rolling`."""
        return Window.partitionBy(*self._groups, *subgroup_cols).orderBy(*self.order)

    def rolling(
        self,
        df: DataFrame,
        transform: WindowTransform,
        reach: int,
        subgroup_cols: Sequence[Column] = (),
    ) -> DataFrame:
        """Apply ``transform(df, window)``, which may look back at most ``reach`` rows.

        With ``subgroup_cols``, the lookback applies within each subgroup, for example the rows
        with a non-null close. ``transform`` may drop rows but must preserve all columns.
        """
        return self._rolling(df, transform, reach, subgroup_cols).drop(
            _BLOCK, _LAST_BLOCK
        )

    def runs(
        self,
        df: DataFrame,
        transform: WindowTransform,
        reach: int,
        label_col: str,
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Find the maximal runs of consecutive rows with the same ``label_col`` (gaps and islands).

        ``transform`` computes the label, as in :meth:`rolling`. Each run has a ``length``, a
        ``follows_another`` flag, and the order columns and ``value_cols`` of its first and last
        rows as ``first_<name>`` and ``last_<name>``.
        """
        boundary_cols = [*self.order, *value_cols]
        window = self.window()
        segments = self._rolling(df, transform, reach, ()).withColumns(
            {
                "_place": F.row_number().over(window),
                "_opens": ~col(label_col).eqNullSafe(lag(label_col).over(window)),
                "length": lit(1),
                **{
                    f"{prefix}_{name}": col(name)
                    for prefix in ("first", "last")
                    for name in boundary_cols
                },
            }
        )
        runs = _merge_runs(segments, self._groups, window, label_col, boundary_cols)
        if self.cuts is None:
            return runs.withColumn("follows_another", col("_run") > 1).drop("_run")

        # Only a block's first and last runs can continue into an adjacent block. Merge those in one
        # window partition per key (_lane = 0); interior runs stay partitioned by block.
        is_boundary_run = col("_run").isin(
            1, F.max("_run").over(Window.partitionBy(*self._groups))
        )
        merge_window = Window.partitionBy(self.key, "_lane").orderBy(_BLOCK, "_run")
        segments = runs.withColumn(
            "_lane", when(is_boundary_run, 0).otherwise(col(_BLOCK))
        ).withColumns(
            {
                "_place": F.row_number().over(merge_window),
                "_opens": (col("_run") > 1)
                | ~col(label_col).eqNullSafe(lag(label_col).over(merge_window)),
            }
        )
        merged_runs = _merge_runs(
            segments, [self.key, "_lane"], merge_window, label_col, boundary_cols
        )
        has_previous_run = expr("_lane > 0 OR _run > 1")
        return merged_runs.withColumn("follows_another", has_previous_run).drop(
            "_lane", "_run"
        )

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the maximum non-null ``value`` up to and including each row."""
        return self.running(df, sums={}, maxima={output_col: value})

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the sum of ``value`` up to and including each row."""
        return self.running(df, sums={output_col: value}, maxima={})

    def running(
        self, df: DataFrame, sums: Mapping[str, Column], maxima: Mapping[str, Column]
    ) -> DataFrame:
        """Add several running sums and maxima in one pass."""
        values = {**sums, **maxima}

        def aggregate(name: str, value: Column | str) -> Column:
            return F.sum(value) if name in sums else F.max(value)

        def merge_carryover(name: str) -> Column:
            local = col(name)
            carryover = col(f"_carried_{name}")
            merged = local + carryover if name in sums else greatest(local, carryover)
            return coalesce(merged, local, carryover).alias(name)

        cumulative_window = cumulative_frame(self.window())
        running_exprs = {
            name: aggregate(name, value).over(cumulative_window)
            for name, value in values.items()
        }
        if self.cuts is None:
            return df.withColumns(running_exprs)
        blocks = self._with_blocks(df)
        block_totals = (
            blocks.filter(isnotnull(_LAST_BLOCK))
            .groupBy(*self._groups)
            .agg(
                *[aggregate(name, value).alias(name) for name, value in values.items()]
            )
        )
        preceding_window = preceding_frame(Window.partitionBy(self.key).orderBy(_BLOCK))
        carryover_exprs = [
            aggregate(name, name).over(preceding_window).alias(f"_carried_{name}")
            for name in values
        ]
        return (
            blocks.withColumns(running_exprs)
            .join(
                broadcast(block_totals.select(*self._groups, *carryover_exprs)),
                self._groups,
                "left",
            )
            .select(*df.columns, *map(merge_carryover, values))
        )

    def recurrences(
        self, df: DataFrame, recurrences: Mapping[str, LinearRecurrence]
    ) -> DataFrame:
        """Add one column per linear recurrence, evaluated over each full series starting from 0.

        The steps within a block compose into a single affine step. Scanning those per-block steps
        gives the initial value of each block.
        """
        if self.cuts is None:
            return scan_recurrences(df, self._groups, self.order, recurrences)
        blocks = self._with_blocks(df)
        local_scans = scan_recurrences(
            blocks.filter(isnotnull(_LAST_BLOCK)), self._groups, self.order, recurrences
        )
        block_coefficients = local_scans.groupBy(*self._groups).agg(
            *[
                product(recurrence.factor).alias(f"_decay_{name}")
                for name, recurrence in recurrences.items()
            ],
            *[
                max_by(name, struct(*self.order)).alias(f"_gain_{name}")
                for name in recurrences
            ],
        )
        block_recurrences = {
            name: LinearRecurrence(col(f"_decay_{name}"), col(f"_gain_{name}"))
            for name in recurrences
        }
        key_window = Window.partitionBy(self.key).orderBy(_BLOCK)
        initial_exprs = [
            lag(name, 1, 0.0).over(key_window).alias(f"_entry_{name}")
            for name in recurrences
        ]
        initial_values = scan_recurrences(
            block_coefficients, [self.key], [_BLOCK], block_recurrences
        ).select(*self._groups, *initial_exprs)
        is_first = F.row_number().over(self.window()) == 1
        seeded_recurrences = {}
        for name, (factor, term) in recurrences.items():
            initial_value = zeroifnull(when(is_first, col(f"_entry_{name}")))
            seeded_recurrences[name] = LinearRecurrence(
                factor, factor * initial_value + term
            )
        seeded_blocks = blocks.join(broadcast(initial_values), self._groups, "left")
        return scan_recurrences(
            seeded_blocks, self._groups, self.order, seeded_recurrences
        ).select(*df.columns, *recurrences)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` (one row per key), replicated per block to avoid skew."""
        if self.cuts is None:
            return df.join(lookup_df, self.key, how)
        replicated = lookup_df.join(
            broadcast(self._numbered_blocks()), self.key, "left"
        )
        replicated = replicated.fillna(0, [_BLOCK])
        joined = self._with_blocks(df).join(replicated, [self.key, _BLOCK], how)
        return joined.drop(_BLOCK, _LAST_BLOCK)

    @property
    def _groups(self) -> list[str]:
        return [self.key] if self.cuts is None else [self.key, _BLOCK]

    def _rolling(
        self,
        df: DataFrame,
        transform: WindowTransform,
        reach: int,
        subgroup_cols: Sequence[Column],
    ) -> DataFrame:
        if self.cuts is None:
            return transform(df, self.window())
        blocks = self._with_blocks(df)
        overlap_rows = self._lead_in(blocks, reach, subgroup_cols).withColumn(
            "_lead_in", lit(True)
        )
        padded = blocks.withColumn("_lead_in", lit(False)).unionByName(overlap_rows)
        return transform(padded, self.window()).filter("NOT _lead_in").drop("_lead_in")

    def _numbered_blocks(self) -> DataFrame:
        """Return one row per block of every split series."""
        return self.cuts.selectExpr(
            self.key, f"explode(sequence(1, size(_cuts) + 1)) AS {_BLOCK}"
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Assign blocks by binary search over each key's split points, one projection per step."""
        search_df = df.join(broadcast(self.cuts), self.key, "left").withColumns(
            {"_position": struct(*self.order), "_passed": lit(0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe_expr = f"_passed + {1 << bit}"
            search_df = search_df.withColumn(
                "_passed",
                expr(
                    f"if(get(_cuts, {probe_expr} - 1) <= _position, {probe_expr}, _passed)"
                ),
            )
        blocks = search_df.select(
            *df.columns,
            expr(f"if(_cuts IS NULL, 0, _passed + 1) AS {_BLOCK}"),
            expr(f"array_size(_cuts) + 1 AS {_LAST_BLOCK}"),
        )
        # The optimizer inlines aliases to trace a join key's lineage, which would triple the
        # expression size at every search step. A generator acts as an optimization barrier.
        return blocks.withColumn(_BLOCK, explode_outer(array(_BLOCK)))

    def _lead_in(
        self, blocks: DataFrame, reach: int, subgroup_cols: Sequence[Column]
    ) -> DataFrame:
        """Replicate each block's trailing rows to every later block whose lookback includes them."""
        tail_rows = top_n_per_group(
            blocks.filter(f"{_LAST_BLOCK} IS NOT NULL"),
            [self.key, _BLOCK, *subgroup_cols],
            [desc(column) for column in self.order],
            reach,
        )
        # A row is needed up to and including the block that holds the row ``reach`` positions later.
        tail_window = Window.partitionBy(self.key, *subgroup_cols).orderBy(*self.order)
        last_target_block = coalesce(lead(_BLOCK, reach).over(tail_window), _LAST_BLOCK)
        return (
            tail_rows.withColumn("_until", last_target_block)
            .filter(f"_until > {_BLOCK}")
            .withColumn(_BLOCK, explode(expr(f"sequence({_BLOCK} + 1, _until)")))
            .drop("_until")
        )


def _merge_runs(
    segments: DataFrame,
    group_cols: Sequence[str],
    window: WindowSpec,
    label_col: str,
    boundary_cols: Sequence[str],
) -> DataFrame:
    """Merge consecutive segments into runs numbered from 1. ``_opens`` marks the start of a run."""
    run_id = count_if("_opens").over(cumulative_frame(window))
    return (
        segments.withColumn("_run", run_id)
        .groupBy(*group_cols, "_run", label_col)
        .agg(
            expr("sum(length) AS length"),
            *[
                expr(f"min_by(first_{name}, _place) AS first_{name}")
                for name in boundary_cols
            ],
            *[
                expr(f"max_by(last_{name}, _place) AS last_{name}")
                for name in boundary_cols
            ],
        )
    )


def _choose_split_points(
    df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame | None:
    """Return the sorted split points of each long series, or None if ``df`` is too small to split."""
    row_count = df.count()
    balanced_size = row_count // (BLOCKS_PER_PARTITION * SHUFFLE_PARTITIONS.of(df))
    target_size = BLOCK_ROWS.of(df) or max(balanced_size, MIN_BLOCK_ROWS)
    block_size = max(target_size, row_count // MAX_BLOCKS + 1)
    if row_count < MIN_SPLIT_POINTS * block_size:
        return None
    stride = min(SAMPLES_PER_BLOCK, block_size)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(*order_cols))
    return (
        df.select(key_col, *order_cols)
        .sample(fraction=stride / block_size, seed=0)
        .withColumn("_place", row_number)
        .filter(f"_place % {stride} = 0")
        .limit(MAX_BLOCKS)
        .groupBy(key_col)
        .agg(sort_array(collect_set(struct(*order_cols))).alias("_cuts"))
        .filter(f"size(_cuts) >= {MIN_SPLIT_POINTS}")
    )
