"""Apply vectorised functions to DataFrame rows in slices with a bounded vertex count."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.functions.names import schema_ddl
from tallyward.functions.shapes import BOUNDS

# Small enough for the working arrays to fit in the CPU cache.
VERTICES_PER_SLICE = 40_000

SliceFunction = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, list]]]


def map_slices(
    df: DataFrame,
    func: SliceFunction,
    keep_cols: Sequence[str],
    new_cols: Mapping[str, str],
) -> DataFrame:
    """Return ``keep_cols`` of the rows that ``func`` selects, plus the ``new_cols`` it computes.

    ``func`` receives a slice of rows, sized by the ``vertices`` column. It yields tuples of row
    indices, which may repeat, and a list with one array per new column.
    """
    dtypes = dict(df.dtypes)
    output_cols = [*keep_cols, *new_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = np.cumsum(batch["vertices"].to_numpy()) // VERTICES_PER_SLICE
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                rows = batch.slice(start, end - start)
                for indices, arrays in func(rows):
                    yield pa.record_batch(
                        [*rows.select(keep_cols).take(indices).columns, *arrays],
                        output_cols,
                    )

    return df.mapInArrow(
        process_batches,
        schema_ddl({**{name: dtypes[name] for name in keep_cols}, **new_cols}),
    )


def to_numeric_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a 2D array. The columns must not contain nulls."""
    return np.column_stack([batch[name].to_numpy() for name in columns])


def get_bounding_boxes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the bounding box of each row."""
    return to_numeric_matrix(batch, BOUNDS)
