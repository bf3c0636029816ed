import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.arrays import hash_ranges, rebatch_by_group
from candlewick.llm.sampling import sample_per_label
from candlewick.llm.texts import TextBatch
from tests.llm import brute_force
from tests.support import create_df, collect_sorted_tuples

text_batches = st.lists(
    st.none() | st.text("ab é\n\t\0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(text_batches)
def test_word_and_line_spans_do_not_cross_text_boundaries(texts):
    batch = TextBatch(pa.array(["skipped", *texts], pa.string())[1:])

    def decode_spans(spans):
        return [
            (n, bytes(batch.data[start:end]).decode()) for n, start, end in zip(*spans)
        ]

    indexed_texts = list(enumerate(texts))
    assert decode_spans(batch.words()) == [
        (n, word) for n, text in indexed_texts for word in brute_force.words(text)
    ]
    assert decode_spans(batch.lines()) == [
        (n, line) for n, text in indexed_texts for line in (text or "").split("\n")
    ]


def test_range_hashes_are_equal_iff_bytes_are_equal():
    data = np.random.default_rng(0).integers(0, 2, 300, dtype=np.uint8)
    data = np.tile(data, 2)
    starts, lengths = (grid.ravel() for grid in np.indices([500, 70]))
    hashes = hash_ranges(data, starts, starts + lengths)
    contents = [bytes(data[start : start + n]) for start, n in zip(starts, lengths)]
    assert len(set(zip(hashes, contents))) == len(set(hashes)) == len(set(contents))


def test_rebatch_splits_only_at_group_boundaries():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 6, 6]
    batches = pa.table({"key": keys, "text": ["x" * 84] * len(keys)}).to_batches(
        max_chunksize=2
    )
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, "key", size=300)
    ]
    assert keys_per_table == [[1, 1, 2], [3] * 5, [4, 5, 6, 6]]


def test_sample_is_capped_per_label_and_ignores_order_and_duplicates(spark):
    rows = [("hot", n) for n in range(3000)] + [("rare", 1), ("rare", 1), (None, 2)]
    df = create_df(spark, "label STRING, value INT", rows)
    sample = collect_sorted_tuples(sample_per_label(df, "label", 50))
    assert [(label, size) for label, _, size in sample] == [("hot", 3000)] * 50 + [
        ("rare", 1)
    ]
    assert sample == collect_sorted_tuples(
        sample_per_label(df.union(df).repartition(5), "label", 50)
    )
