"""Apply NumPy functions to batches of small groups in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Repartition by integer ``keys`` and apply ``func`` to sorted tables of complete groups.

    Each table holds one Arrow batch plus at most one group. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, keys):
            yield from func(table.combine_chunks()).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def slice_by_group(table: pa.Table, keys: Sequence[str]) -> list[slice]:
    """Return one row slice per group of a table sorted by ``keys``."""
    return [
        slice(*bounds)
        for bounds in pairwise([*_find_group_starts(table, keys), len(table)])
    ]


def slice_by_size(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _find_group_starts(table: pa.Table, keys: Sequence[str]) -> list[int]:
    is_group_start = np.arange(len(table)) == 0
    for key in keys:
        column = table[key].to_numpy()
        is_group_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_group_start).tolist()


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        last_group_start = _find_group_starts(table, keys)[-1]
        if last_group_start:
            yield table[:last_group_start]
        pending_batches = table[last_group_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
