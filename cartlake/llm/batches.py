"""Helpers for running NumPy code over texts in bounded-size slices, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cartlake.llm.ragged import find_run_starts

# Maps a slice of input rows to a list of output columns.
RowMapper = Callable[[pa.RecordBatch], list]

SLICE_BYTES = 2**20

# Per-row overhead added to the text size. Caps the row count of a slice when texts are very short.
ROW_BYTES = 256

_CELLS_PER_TASK = 64


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges, each exceeding ``slice_bytes`` by at most one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    for start, end in pairwise(
        [*find_run_starts(end_offsets // slice_bytes).tolist(), len(texts)]
    ):
        yield slice(start, end)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array | list], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to ``sanitize_text(text)`` as an Arrow UDF, one slice at a time, with one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer inlines it into each filter on its result and evaluates it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(sanitize_text(text))


def map_texts(
    df: DataFrame, func: RowMapper, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice of ``df`` to any number of output rows. The ``text`` column must not contain nulls."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(df: DataFrame, key: str, func: RowMapper, schema: str) -> DataFrame:
    """Like ``map_texts``, but each slice holds complete groups sorted by key. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many small groups to ``func`` in a single call.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            yield pa.record_batch(func(batch), schema=arrow_schema)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        last_group_start = int(find_run_starts(rows[key].to_numpy())[-1])
        if last_group_start:
            yield pa.concat_batches([*buffered, rows[:last_group_start]])
            buffered = []
        buffered.append(rows[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for each batch of ``df``. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": partial_sum[nonzero_indices]}
        )

    result = np.zeros(shape)
    totals_df = (
        df.mapInArrow(sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    totals = totals_df.coalesce(result.size // _CELLS_PER_TASK + 1).toArrow()
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result
