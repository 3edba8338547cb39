"""Small helpers that move lists of integers between Arrow and numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def list_array(rows: list[np.ndarray], dtype=np.int32) -> pa.ListArray:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def numpy_lists(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """One numpy array per Arrow list; a null list gives an empty one."""
    lists = lists.fill_null([]) if lists.null_count else lists
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)) if len(lists) else []
    start = 0
    for end in ends:
        yield values[start:end]
        start = end


def _little_endian(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in batches:
        yield pa.array([ids.astype("<u4").tobytes() for ids in numpy_lists(lists)], pa.binary())


def ids_as_bytes(ids: Column) -> Column:
    """Token ids as consecutive little-endian unsigned 32-bit integers."""
    return F.arrow_udf(_little_endian, BinaryType())(ids)
