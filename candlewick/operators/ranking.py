"""Top-N selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from candlewick.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_cols``, ranked from 1 in ``rank_col`` if given.

    Spark also applies the limit within each input partition before the shuffle, so a skewed group
    sends only ``n`` rows per partition to the task that ranks it.
    """
    row_number_col = rank_col or "_place"
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    top_rows = df.withColumn(row_number_col, row_number().over(window)).filter(
        f"{row_number_col} <= {n:d}"
    )
    return top_rows if rank_col else top_rows.drop(row_number_col)


def top_n_overall(
    df: DataFrame, order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, ranked from 1 in ``place``."""
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_cols)))


def with_global_row_number(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, a 1-based global row number by ``order_cols``. Ties are broken arbitrarily.

    Rows are range-partitioned and sorted. The global row number is the row number within the
    partition plus the sizes of all preceding partitions. The partitions are materialized first
    because Spark chooses range boundaries by random sampling.
    """
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # The lower 33 bits of this ID hold the row index within the partition.
    local_row_number = monotonically_increasing_id() % (1 << 33) + 1
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "place": local_row_number}
    )
    partitioned = materialize(partitioned, "ranges")
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn("place", partition_offset + col("place")).drop(
        "_range"
    )
