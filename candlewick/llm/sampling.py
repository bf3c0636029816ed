"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, shiftrightunsigned, xxhash64

from candlewick.operators.lookup import lookup_join_salted
from candlewick.operators.ranking import top_n_per_group
from candlewick.workspace import materialize


def sample_per_label(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest hashes for each non-null label.

    Adds a ``population`` column with the label's distinct row count. The sample is independent of
    row order and partitioning. A hash threshold first downsamples each label to about twice the
    sample size, so ranking never sends all rows of a large label to one task.
    """
    distinct_rows = materialize(df.distinct(), "examples")
    label_counts = distinct_rows.groupBy(label_col).agg(count("*").alias("population"))
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    with_population = lookup_join_salted(
        distinct_rows,
        materialize(label_counts, "labels"),
        label_col,
        spread_by=uniform_hash,
    )
    candidates = with_population.filter(
        uniform_hash * col("population") < 2 * sample_size + 30
    )
    return top_n_per_group(
        candidates, [label_col], [uniform_hash, *df.columns], sample_size
    )
