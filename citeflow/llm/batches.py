"""Running array code over text columns inside Spark's tasks, a bounded slice at a time."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working arrays are a small multiple of a slice, which holds about this much text, or one text that is longer.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array of texts, binaries or lists into runs of whole rows of about ``slice_bytes`` bytes or elements."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = length(values).fill_null(0).to_numpy() + _BYTES_PER_ROW
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *cuts.tolist(), len(values)])
    )


def sliced_udf(
    function: Callable[..., object], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of one that takes Arrow arrays and gives a value of the type ``returns`` for each row.

    The first argument, a text, binary or list column, decides where a batch is sliced. The results of a whole batch
    are held at once and may be many times its size, so a session that has not chosen a batch size is given a small one.
    """
    settings = SparkSession.active().conf
    settings.set(_BATCH_SETTING, settings.get(_BATCH_SETTING, _BATCH_SIZE))
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*(column[part] for column in columns))
            for part in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([pa.array(values, arrow_type) for values in parts])

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position in the given ranges, the number of its range and the position itself."""
    ranges = np.repeat(np.arange(len(sizes)), sizes)
    return (
        ranges,
        np.arange(len(ranges)) + (starts - sizes_to_offsets(sizes)[:-1])[ranges],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that each bit of the result depends on all of theirs (SplitMix64's finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
