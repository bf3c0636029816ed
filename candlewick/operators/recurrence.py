"""Linear recurrences, which window functions cannot express without truncating history."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, when
from pyspark.sql.types import DoubleType, StructField, StructType

# Pickle by value so executors can run the Arrow helpers below without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LinearRecurrence(NamedTuple):
    """The recurrence ``y[i] = factor[i] * y[i - 1] + term[i]``. Neither column may be null."""

    factor: Column
    term: Column


def scan_recurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    recurrences: Mapping[str, LinearRecurrence],
) -> DataFrame:
    """Add one column per recurrence, evaluated over each group from an initial value of 0.

    Rows are streamed in Arrow batches.
    """
    is_first = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) == 1
    )
    coefficients = {}
    for name, (factor, term) in recurrences.items():
        coefficients[f"_factor_{name}"] = (
            when(is_first, 0).otherwise(factor).cast("double")
        )
        coefficients[f"_term_{name}"] = term.cast("double")
    sorted_df = df.withColumns(coefficients).sortWithinPartitions(
        *group_cols, *order_cols
    )
    output_cols = list(recurrences)
    passthrough_cols = df.columns
    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    return sorted_df.mapInArrow(
        lambda batches: _scan(batches, passthrough_cols, output_cols), schema
    )


def _scan(
    batches: Iterator[pa.RecordBatch],
    passthrough_cols: list[str],
    output_cols: list[str],
) -> Iterator[pa.RecordBatch]:
    last_values = dict.fromkeys(output_cols, 0.0)
    for batch in filter(len, batches):
        result = batch.select(passthrough_cols)
        for name in output_cols:
            factors, terms = (
                np.array(batch[f"_{field}_{name}"])
                for field in LinearRecurrence._fields
            )
            terms[0] += factors[0] * last_values[name]
            # Prefix scan: two affine steps compose into one, so each pass doubles the lookback.
            for offset in (1 << bit for bit in range((len(batch) - 1).bit_length())):
                terms[offset:] += factors[offset:] * terms[:-offset]
                factors[offset:] = factors[offset:] * factors[:-offset]
            result, last_values[name] = (
                result.append_column(name, pa.array(terms)),
                terms[-1],
            )
        yield result
