"""Mix sources to target weights with hash-based sampling, without sorting or shuffling any text.

Each document gets a deterministic sampling hash, ``draw``. A source is repeated for as many full
epochs as its target allows, and documents whose hash is below a threshold are included once more.
The hashes do not depend on the budget, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from candlewick.llm.texts import TextBatch, map_texts, row_as_struct
from candlewick.operators.lookup import lookup_join_salted
from candlewick.operators.ranking import with_global_row_number
from candlewick.workspace import materialize

_SAMPLE_HASH_BITS = 62


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, sampled or repeated according to :func:`plan_mix`."""
    sized_docs = with_sizes(
        docs.select(row_as_struct(), "doc_id", "text", "source"), seed
    )
    sizes_df = materialize(sized_docs.select("source", "size", "draw"), "sizes")
    copies_df = with_copies(sized_docs, plan_mix(sizes_df, weights, budget, max_epochs))
    return copies_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def with_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the number of words (0 for a null text), and ``draw``, a hash of id and text.

    Duplicate rows have the same hash. They are all counted, and are included or excluded together.
    """
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    return docs.withColumns(
        {"size": map_texts(_count_words, "size BIGINT")["size"], "draw": sample_hash}
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return with_global_row_number(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    buckets: int = 1024,
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and ``threshold`` for each ``source``.

    ``sized_docs`` is a materialized table with the columns of :func:`with_sizes`. A total of
    ``budget`` times the corpus size is allocated to sources by their ``weight`` in ``weights``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Null is treated as a regular source. A source without a positive weight gets a target of
    0, and multiple weights for the same source are summed.

    The threshold is chosen to get closest to the target, so the error is at most half the size of
    one document and its duplicate rows. On a tie, that document is included.
    """
    targets = _allocate_targets(sized_docs, weights, budget, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", epochs)
    remainders = targets.selectExpr(
        "group", "target - epochs * source_size AS need"
    ).filter("need > 0")
    joined = targets.join(
        _find_sampling_thresholds(sized_docs, remainders, buckets), "group", "left"
    )
    threshold = coalesce("threshold", lit(0)).alias("threshold")
    plan = joined.select("group.source", "source_size", "target", "epochs", threshold)
    return materialize(plan, "mix")


def with_copies(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times a row appears in the mix.

    Documents with no words, or whose source is missing from the plan, get zero copies.
    """
    plan_lookup = plan.select(_source_join_key(), struct("*").alias("plan"))
    rows = sized_docs.select(row_as_struct(), _source_join_key())
    joined = lookup_join_salted(
        rows, plan_lookup, "group", spread_by="row.draw", how="left"
    )
    copies_expr = "if(row.size > 0, nvl(plan.epochs + int(row.draw < plan.threshold), 0), 0) AS copies"
    pruned = joined.withColumn(
        "row", col("row").dropFields("source_size", "target", "copies")
    )
    return pruned.selectExpr("row.*", "plan.source_size", "plan.target", copies_expr)


def _count_words(texts: TextBatch) -> dict:
    return {"size": texts.tally(texts.words().text)}


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return struct("source").alias("group")


def _allocate_targets(
    sized_docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    source_sizes = sized_docs.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "group", "left").fillna(0), "sources"
    )
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _find_sampling_thresholds(
    sized_docs: DataFrame, remainders: DataFrame, buckets: int
) -> DataFrame:
    """Find each group's hash threshold, below which its documents total about ``need`` words.

    Each pass builds a word count histogram over the current hash range and narrows the range to the
    bucket where the running total reaches ``need``, until one hash remains. A billion documents
    take three or four passes.
    """
    rows = sized_docs.filter("size > 0").select(_source_join_key(), "size", "draw")
    max_hash = (1 << _SAMPLE_HASH_BITS) - 1
    ranges = remainders.withColumns({"low": lit(0).cast("long"), "high": lit(max_hash)})
    bucket = expr(f"(draw - low) div ((high - low) div {buckets:d} + 1)").alias(
        "bucket"
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - col("words")
    while True:
        rows_in_range = lookup_join_salted(rows, ranges, "group", "draw").filter(
            "draw BETWEEN low AND high"
        )
        histogram = rows_in_range.groupBy("group", "need", bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        boundary = histogram.withColumn("need", col("need") - preceding_words)
        boundary = materialize(
            boundary.filter("need > 0 AND need <= words"), "boundaries"
        )
        if boundary.filter("low < high").isEmpty():
            return boundary.selectExpr(
                "group", "low + int(2 * need >= words) AS threshold"
            )
        ranges = boundary.select("group", "need", "low", "high")
