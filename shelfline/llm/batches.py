"""Utilities for running vectorized code over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Conversion = Callable[[pa.Array], pa.Array]


def spans(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices. A slice may exceed ``target_size`` by less than its first item's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return each value's size: bytes for strings and string lists, elements for numeric lists, and 0 for null."""
    if not pa.types.is_nested(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    if pa.types.is_primitive(values.type.value_type):
        return lengths
    return np.diff(
        sizes_to_offsets(value_sizes(values.flatten()))[sizes_to_offsets(lengths)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def convert_in_slices(
    values: Column,
    factory: Callable[[], Conversion],
    result_type: str,
    target_size: int = 2**20,
) -> Column:
    """Convert a string or array column in slices of about ``target_size`` bytes or elements.

    ``factory`` is called once per task to create the conversion function.
    """

    def convert_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for batch in batches:
            convert = convert or factory()
            yield from (
                convert(batch[span]) for span in spans(value_sizes(batch), target_size)
            )

    return arrow_udf(convert_all, result_type)(values)
